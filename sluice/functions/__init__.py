"""Column-level functions: Avro decoding and text handling."""
