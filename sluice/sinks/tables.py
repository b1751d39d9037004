"""Catalog tables that ingests write to: creation, appends, replacement and merges.

Tables are created from a schema before any data arrives, and rows are
inserted by position, with the table's own schema from the catalog, as a
column-binding sink expects.  Parquet and ORC are Spark data source tables;
``rcfile`` is a Hive table with the text columnar SerDe and needs a session
with Hive support.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATASOURCE_FORMATS = {"parquet", "orc"}
HIVE_FORMATS = {"rcfile"}


class HiveSupportRequired(RuntimeError):
    """The requested table format is a Hive format and the session has no Hive catalog."""


def has_hive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def quote(name: str) -> str:
    """Backquote each part of a possibly qualified name."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def ensure_database(spark: SparkSession, table: str) -> None:
    if "." in table:
        db = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    fmt: str = "parquet",
    replace: bool = False,
    if_not_exists: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Create an empty table with ``schema``.

    An existing table of that name is dropped first only when ``replace`` is
    set; with ``if_not_exists`` it is kept as it is; otherwise creation fails.
    Columns named in ``partition_by`` must be part of ``schema``.
    """
    fmt = fmt.lower()
    ensure_database(spark, table)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    exists_clause = "IF NOT EXISTS " if if_not_exists and not replace else ""
    parts = partition_by or []
    if fmt in HIVE_FORMATS:
        if not has_hive(spark):
            raise HiveSupportRequired(
                f"table format {fmt!r} needs a SparkSession built with enableHiveSupport()"
            )
        data_cols = T.StructType([f for f in schema.fields if f.name not in parts])
        part_cols = T.StructType([f for f in schema.fields if f.name in parts])
        partition_clause = f"PARTITIONED BY ({_columns_ddl(part_cols)}) " if parts else ""
        spark.sql(
            f"CREATE TABLE {exists_clause}{quote(table)} ({_columns_ddl(data_cols)}) "
            f"{partition_clause}"
            "ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.columnar.ColumnarSerDe' "
            "WITH SERDEPROPERTIES ('serialization.format' = '1') "
            "STORED AS RCFILE"
        )
    elif fmt in DATASOURCE_FORMATS:
        partition_clause = f" PARTITIONED BY ({', '.join(quote(p) for p in parts)})" if parts else ""
        spark.sql(
            f"CREATE TABLE {exists_clause}{quote(table)} ({_columns_ddl(schema)}) USING {fmt}"
            f"{partition_clause}"
        )
    else:
        raise ValueError(f"unsupported table format {fmt!r}")


def append_rows(df: DataFrame, table: str) -> None:
    """Append by position into an existing table (its schema comes from the catalog)."""
    df.write.insertInto(table, overwrite=False)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


# Offsets per partition directory of a merge table keyed by offset.
OFFSET_BLOCK = 1 << 24


def with_offset_block(df: DataFrame, offset_col: str = "offset", block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``offset_block``, the partition column of offset-keyed merge tables."""
    return df.withColumn("offset_block", F.floor(F.col(offset_col) / block).cast("long"))


def merge_new_keys(
    incoming: DataFrame, table: str, keys: list[str], prune_cols: list[str] | None = None
) -> DataFrame:
    """Rows of ``incoming`` whose key is new to ``table``, one per key.

    Merging such rows makes re-running the same input, or a batch twice, a
    no-op.  Copies of a key are identical (same topic, partition and offset), so any copy may stand
    for the key; the choice is made with a map-side combine.

    ``prune_cols`` are partition columns of ``table`` that ``incoming`` also
    carries.  Only table rows in the partitions that ``incoming`` touches are
    compared; a semi join picks them, which lets Spark prune the others.
    """
    existing = incoming.sparkSession.read.table(table)
    one_per_key = incoming.dropDuplicates(keys)
    if prune_cols:
        touched = incoming.select(*prune_cols).distinct()
        existing = existing.join(touched, prune_cols, "left_semi")
    cols = incoming.columns
    return one_per_key.join(existing.select(*keys), keys, "left_anti").select(*cols)


def merge_by_key(
    incoming: DataFrame, table: str, keys: list[str], prune_cols: list[str] | None = None
) -> int:
    """Insert the rows of ``incoming`` whose key is not yet in ``table``; returns how many.

    The new rows are cached, counted and then appended in the table's column
    order.  Should cached blocks be lost, they are recomputed against the
    table as it was, because the append only becomes visible when its write
    job commits.
    """
    new_rows = merge_new_keys(incoming, table, keys, prune_cols).persist()
    try:
        n = new_rows.count()
        if n:
            order = incoming.sparkSession.read.table(table).columns
            append_rows(new_rows.select(*order), table)
        return n
    finally:
        new_rows.unpersist()


class ContentChanged(RuntimeError):
    """A rewritten table that would not hold the same rows as before."""


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the files of a table lie."""
    described = spark.sql(f"DESCRIBE FORMATTED {quote(table)}")
    return described.where(F.col("col_name") == "Location").first()["data_type"]


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def content_digest(df: DataFrame) -> tuple:
    """Number of rows and sums of their hashes: equal for the same rows in any order."""
    digests = [F.sum(F.xxhash64(*df.columns, F.lit(seed)).cast("decimal(38,0)")) for seed in (0, 1)]
    return tuple(df.agg(F.count(F.lit(1)), *digests).first())


def replace_rows(rows: DataFrame, table: str, same_rows: bool = False, remove_old: bool = False) -> None:
    """Let ``table`` hold ``rows`` instead of its own; they may be computed from it.

    The rows are written to a new folder beside the old one, and the table is then pointed at it in
    one change of the catalog: a failure before leaves the table as it was.  With ``same_rows`` the
    new files must hold the same rows as the table, or ``ContentChanged`` is raised.  The old
    files stay, for readers that still use them, unless ``remove_old`` says that the caller made
    them in this run and nothing reads them any more.  Not for partitioned tables.
    """
    spark = rows.sparkSession
    spark.catalog.refreshTable(table)
    current = spark.read.table(table)
    fmt = spark.sql(f"DESCRIBE FORMATTED {quote(table)}").where(F.col("col_name") == "Provider").first()["data_type"]
    old = table_folder(spark, table)
    new = f"{old.rstrip('/').split('__v')[0]}__v{uuid.uuid4().hex}"
    rows.select(*current.columns).write.format(fmt).save(new)
    if same_rows:
        written = spark.read.schema(current.schema).format(fmt).load(new)
        if content_digest(written) != content_digest(current):
            raise ContentChanged(f"{new} does not hold the rows of {table}; the table stays as it is")
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    if remove_old:
        folder, files = _folder(spark, old)
        files.delete(folder, True)


def change_schema(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Give a Parquet table new columns without rewriting its files.

    Files are read by column name: moved columns are found, missing ones are null, left out ones
    are skipped, and int and float values are read as long and double.  A column that comes back
    later shows its old values again.  Only the catalog changes, and at every step the files
    belong to ``table`` or to ``<table>__next``.  Afterwards the table is an external one, so
    dropping it leaves its files.  Not for partitioned tables.
    """
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE FORMATTED {quote(table)}").collect()}
    if described["Provider"].lower() != "parquet" or "# Partition Information" in described:
        raise ValueError(f"{table} is not an unpartitioned Parquet table")
    files, following = described["Location"], f"{table}__next"
    spark.sql(f"CREATE TABLE {quote(following)} ({_columns_ddl(schema)}) USING parquet LOCATION '{files}'")
    # dropping a managed table deletes its folder, so it is given one that does not exist
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{files.rstrip('/')}__left{uuid.uuid4().hex}'")
    spark.sql(f"DROP TABLE {quote(table)}")
    spark.sql(f"ALTER TABLE {quote(following)} RENAME TO {quote(table)}")
    spark.catalog.refreshTable(table)


def compact_table(spark: SparkSession, table: str, file_bytes: int = 256 << 20, remove_old: bool = False) -> int:
    """Rewrite a table's small files as few files of about ``file_bytes``; returns how many.

    Rows are not shuffled: each task reads as many small files as make up one large file.  See
    ``replace_rows`` for failures and for ``remove_old``.
    """
    folder, files = _folder(spark, table_folder(spark, table))
    n = max(1, -(-files.getContentSummary(folder).getLength() // file_bytes))
    spark.catalog.refreshTable(table)
    replace_rows(spark.read.table(table).coalesce(n), table, same_rows=True, remove_old=remove_old)
    return n


def merge_latest(incoming: DataFrame, table: str, keys: list[str], order: list[str], remove_old: bool = False) -> None:
    """Keep, for every key, the row of ``table`` or ``incoming`` that is last by ``order``.

    Rows of both have the table's columns.  The result does not depend on which rows come first or
    come again, as long as deletions stay in the table as rows.  Each merge writes the table anew:
    it suits states that are small beside the changes that make them.
    """
    current = incoming.sparkSession.read.table(table)
    rest = [c for c in current.columns if c not in keys]
    both = current.unionByName(incoming.select(*current.columns))
    last = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("last"))
    replace_rows(last.select(*keys, "last.*"), table, remove_old=remove_old)
