"""sluice: turn topic message streams into queryable tables with Spark.

Messages (from Kafka or staged files) are decoded from bare Avro records,
transformed with ordinary DataFrame functions and appended to Parquet, ORC or
Hive tables, with checkpointed restart, per-batch preview and bad-message
handling.  The audits in ``sluice.operators`` check offsets, commit logs and
payloads before and after an ingest.
"""

__version__ = "0.1.0"
