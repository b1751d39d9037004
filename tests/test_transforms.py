"""Row stages and text functions on rows the tests build, odd ones included."""

import math
import random

from pyspark.sql import functions as F

from sluice.functions.numbers import shortest_text
from sluice.functions.text import lower_unicode
from sluice.operators.transforms import (
    apply_schema,
    chain,
    lowercase_column,
    project_positional,
    stringify_fields,
    trim_upper,
)


def test_lower_is_per_character_without_locale(spark):
    cases = [
        ("ALICE", "alice"), ("ÉCOLE", "école"), ("STRAßE", "straße"), ("中文ABC", "中文abc"),
        ("", ""), (None, None), ("İ", "i̇"), ("ΟΔΟΣ", "οδοσ"), ("Σ", "σ"), ("ＡＢＣ", "ａｂｃ"),
        ("\\N", "\\n"), ("A\tB\nC\x01", "a\tb\nc\x01"),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", lower_unicode("s").alias("t")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_lowercase_column_touches_only_the_first_column(spark):
    df = spark.createDataFrame([("ABC", " Tag ", "BRAND"), ("ΣΑΣ", "X", None)], "name string, type string, brand string")
    out = lowercase_column(df)
    assert out.columns == df.columns
    assert [tuple(r) for r in out.collect()] == [("abc", " Tag ", "BRAND"), ("σασ", "X", None)]
    twice = lowercase_column(out)
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in out.collect()]


def test_trim_upper_and_chain(spark):
    df = spark.createDataFrame([("N", "  tag\t "), ("M", "straße")], "name string, type string")
    out = chain(lowercase_column, trim_upper)(df)
    assert [tuple(r) for r in out.collect()] == [("n", "TAG\t"), ("m", "STRASSE")]


def test_project_positional_binds_by_position(spark):
    df = spark.createDataFrame([("a", "b", "c")], "type string, name string, brand string")
    out = project_positional(df, [0, 1], ["name", "type"])
    assert out.columns == ["name", "type"] and tuple(out.first()) == ("a", "b")


def test_stringify_and_back(spark):
    rows = [
        (1, -5, 1e7, 0.1, True, b"\x00\xff"),
        (2, 0, float("nan"), float("-inf"), False, b""),
        (3, 2**62, -0.0, 3.4028234663852886e38, True, None),
        (4, -(2**63), 1e-4, 1.5e-45, False, b"A"),
        (5, 7, 1e23, 123456.78125, True, b"z"),
    ]
    df = spark.createDataFrame(rows, "i int, n long, d double, f float, b boolean, raw binary")
    text = stringify_fields(df).orderBy("i").collect()
    assert [r.d for r in text] == ["1.0E7", "NaN", "-0.0", "1.0E-4", "1.0E23"]
    # the smallest float reads back from a single digit, so 1.0E-45 is its shortest text
    assert [r.f for r in text] == ["0.1", "-Infinity", "3.4028235E38", "1.0E-45", "123456.78"]
    assert [r.n for r in text] == ["-5", "0", str(2**62), str(-(2**63)), "7"]
    assert [r.b for r in text] == ["true", "false", "true", "false", "true"]
    assert [r.raw for r in text] == ["00ff", "", None, "41", "7a"]
    back = apply_schema(stringify_fields(df).drop("raw"), "i:int,n:long,d:double,f:float,b:boolean").orderBy("i").collect()
    for orig, r in zip(rows, back):
        assert r.n == orig[1] and r.b == orig[4]
        assert (math.isnan(r.d) and math.isnan(orig[2])) or (r.d == orig[2] and math.copysign(1, r.d) == math.copysign(1, orig[2]))


def test_apply_schema_gives_null_for_unparsable_text(spark):
    df = spark.createDataFrame([("12", "x", "true"), ("abc", "y", "maybe")], "a string, b string, c string")
    out = apply_schema(df, "id:long,label:string,flag:boolean").collect()
    assert [tuple(r) for r in out] == [(12, "x", True), (None, "y", None)]


def test_shortest_text_prefers_fewest_digits(spark):
    df = spark.createDataFrame([(2.82879384806159e17, 8.41e21), (1.0 / 3, 100.0)], "a double, b double")
    out = shortest_text(df, {"a": False, "b": False}).collect()
    assert [tuple(r) for r in out] == [("2.82879384806159E17", "8.41E21"), ("0.3333333333333333", "100.0")]
    assert F is not None


def test_long_doubles_get_the_fewest_digits(spark):
    rng = random.Random(5)
    values = [rng.choice((-1, 1)) * rng.random() * 10.0 ** rng.randint(7, 25) for _ in range(20_000)] + [2e23, 9.5e15, 2.0**63]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = shortest_text(df.select("x", F.col("x").alias("text")), {"text": False}).collect()
    digits = lambda t: len(t.lower().split("e")[0].replace(".", "").strip("-0"))
    assert all(float(r.text) == r.x for r in texts)
    assert [r for r in texts if digits(r.text) > digits(repr(r.x))] == []
