"""Table sinks: create, append, partition overwrite and key merges."""
