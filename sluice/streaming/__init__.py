"""Streaming ingest: run identity, the table writer and bounded runs."""
