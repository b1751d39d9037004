"""Plan shapes: decoding stays in the JVM without shuffles, filters reach the scan."""

import re

import pytest
from pyspark.sql import functions as F

from sluice.functions.avro import decode_avro
from sluice.operators.ranges import join_ranges
from sluice.plans import decoding, inputs, runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_has_no_shuffle_and_no_python(spark, sf_small):
    plan = _plan(decoding.tag_records(spark, sf_small))
    assert "Exchange" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user-tags)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(decoding.tag_records(spark, sf_small))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "key" not in read_schema and "headers" not in read_schema and "timestamp" not in read_schema


def test_filter_after_decode_does_not_grow_the_plan(spark, sf_small):
    src = inputs.topic(spark, sf_small, "telemetry").select("partition", "offset", F.col("value").alias("p"))
    spec = "reading_id:long,sensor:string,value:double,scale:float,count:int,ok:boolean,raw:bytes"
    decoded = decode_avro(src, spec, value_col="p", keep=["partition", "offset"])
    filtered = decoded.where(F.col("decode_error").isNull() & (F.col("reading_id") > 0))
    assert len(_plan(filtered)) < 3 * len(_plan(decoded)) + 2000


def test_range_join_uses_offset_buckets(spark):
    rows = spark.createDataFrame([("t", 0, i) for i in range(50)], "topic string, partition int, offset bigint")
    ranges = spark.createDataFrame([("t", 0, 0, 10, 1), ("t", 0, 10, 30, 2)], "topic string, partition int, start_offset bigint, end_offset bigint, batch_id int")
    joined = join_ranges(rows, ranges, bucket_size=8)
    got = {(r.offset, r.batch_id) for r in joined.collect()}
    assert got == {(i, 1) for i in range(10)} | {(i, 2) for i in range(10, 30)}
    assert "__bucket" in joined._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [runs.batch_ingest_metrics, runs.run_table_reconcile])
def test_messages_of_batches_are_counted_without_a_group_per_offset(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [" in plan
    assert not re.search(r"Aggregate \[[^\]]*\boffset#", plan)


def test_plan_grows_linearly_with_fields(spark):
    df = spark.createDataFrame([(1, b"\x00")], "id int, value binary")

    def plan_size(n):
        spec = ",".join(f"f{i}:{k}" for i, k in enumerate((["string", "long", "double"] * n)[:n]))
        return len(_plan(decode_avro(df, spec, keep=["id"])))

    small, large = plan_size(4), plan_size(12)
    assert large < 4 * small
