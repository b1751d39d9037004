"""Joining offsets to offset ranges without a per-partition hot spot.

A commit log states ranges ``[start_offset, end_offset)`` per topic partition.
Joining messages to ranges on (topic, partition) alone would send every
message of a Kafka partition to one task, and one partition may hold a large
share of a topic.  Instead each range is split into fixed-size offset buckets
and the join key is (topic, partition, bucket): a bucket holds at most
``bucket_size`` offsets, so the work spreads evenly, and the range side grows
only by ``range length / bucket_size`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096


def join_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    keys: tuple[str, ...] = ("topic", "partition"),
    offset_col: str = "offset",
    start_col: str = "start_offset",
    end_col: str = "end_offset",
    bucket_size: int = DEFAULT_BUCKET,
    how: str = "inner",
) -> DataFrame:
    """Pair each row with every range of its keys that holds its offset.

    Empty ranges (end <= start) hold nothing.  ``how`` may be ``inner``,
    ``left_semi`` or ``left_anti`` (rows with / without a range).
    """
    b = F.lit(bucket_size)
    spread = ranges.where(F.col(end_col) > F.col(start_col)).withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(F.col(start_col) / b), F.floor((F.col(end_col) - 1) / b))),
    )
    bucketed = rows.withColumn("__bucket", F.floor(F.col(offset_col) / b))
    on = [bucketed[k] == spread[k] for k in keys]
    on += [
        bucketed["__bucket"] == spread["__bucket"],
        bucketed[offset_col] >= spread[start_col],
        bucketed[offset_col] < spread[end_col],
    ]
    joined = bucketed.join(spread, on=on, how=how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("__bucket")
    keep_right = [c for c in spread.columns if c not in keys and c != "__bucket"]
    return joined.select(*[bucketed[c] for c in rows.columns], *[spread[c] for c in keep_right])
