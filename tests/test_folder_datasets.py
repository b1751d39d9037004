"""Ingests over messages that are stored as a folder of part files, and damaged lengths."""

import os

import pytest

from sluice.functions.avro import decode_avro
from sluice.plans import ingests, runs


@pytest.fixture(scope="module")
def parts(spark, sf_small, scratch):
    """The small data set with its messages rewritten as several part files."""
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    for name in os.listdir(sf_small):
        if name != "messages.parquet":
            os.symlink(os.path.join(sf_small, name), os.path.join(folder, name))
    spark.read.parquet(f"{sf_small}/messages.parquet").repartition(5).write.parquet(f"{folder}/messages.parquet")
    return folder


@pytest.mark.parametrize("job", [ingests.tag_topic_ingest, ingests.topic_message_read])
def test_one_file_and_many_give_the_same_rows(spark, sf_small, parts, job):
    whole, split = job(spark, sf_small), job(spark, parts)
    assert whole.count() == split.count() > 0
    assert whole.exceptAll(split.select(whole.columns)).count() == 0


def test_replays_can_be_repeated(spark, sf_small):
    first = runs.stream_to_table(spark, sf_small).count()
    assert runs.stream_to_table(spark, sf_small).count() == first > 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_huge_lengths_are_bad_rows(spark, ansi):
    """Made-up payloads whose first string claims up to 2^31 - 1 bytes, beside a good one."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        payloads = [bytes.fromhex("FEFFFFFF0F616263"), bytes.fromhex("FCFFFFFF0F61"), b"\x02a\x02b"]
        df = spark.createDataFrame([(p,) for p in payloads], "value binary")
        rows = decode_avro(df, "name:string,type:string").collect()
        good = [r for r in rows if r["name"] == "a"]
        assert len(rows) == 3 and len(good) == 1 and good[0]["type"] == "b"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
