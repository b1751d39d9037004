"""The JVM-side Avro decoder against fixed byte vectors, random records and the Avro library."""

import json
import math
import random
import struct

import avro_reference as ref
import pytest
from pyspark.sql import functions as F

from sluice.functions.avro import SpecError, decode_avro, parse_spec
from sluice.sources.messages import read_messages

TWO = "name:string,type:string"
TELEMETRY = "reading_id:long,sensor:string,value:double,scale:float,count:int,ok:boolean,raw:bytes"

# Made-up payloads for the tests, good and deliberately broken:
# (payload hex or None, name, type, reason)
VECTORS = [
    ("0A416C6963650241", "Alice", "A", None),
    ("06424F420242", "BOB", "B", None),
    ("0000", "", "", None),
    ("0CC389434F4C450243", "ÉCOLE", "C", None),
    ("12E4B8ADE696874142430244", "中文ABC", "D", None),
    ("8001" + "58" * 64 + "0245", "X" * 64, "E", None),
    ("0A416C6963650241FFFF", "Alice", "A", None),
    ("04FF410241", "�A", "A", None),
    ("00000000010A416C6963650241", "", "", None),
    ("0A416C", None, None, "end_of_input"),
    ("0A416C696365", None, None, "end_of_input"),
    ("", None, None, "end_of_input"),
    ("01", None, None, "malformed"),
    ("FFFFFFFFFF01", None, None, "malformed"),
    ("8080", None, None, "end_of_input"),
    (None, None, None, "null_payload"),
]


def _decode_rows(spark, payloads, spec, **kw):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, value binary")
    return sorted(decode_avro(df, spec, keep=["id"], **kw).collect(), key=lambda r: r.id)


def test_byte_vectors(spark):
    payloads = [None if h is None else bytes.fromhex(h) for h, *_ in VECTORS]
    rows = _decode_rows(spark, payloads, TWO, end_col="end")
    for (h, name, typ, reason), row in zip(VECTORS, rows):
        assert (row.name, row.type, row.decode_error) == (name, typ, reason), h
        if reason is None:
            _, end = ref.read_record(bytes.fromhex(h), ["string", "string"])
            assert row.end == end


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a):
            return math.isnan(b)
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    if isinstance(a, (bytes, bytearray)) and isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


def _random_value(rng, kind):
    if kind == "int":
        return rng.choice([0, -1, 1, 63, -64, 64, 2**31 - 1, -(2**31), rng.randint(-(2**31), 2**31 - 1)])
    if kind == "long":
        return rng.choice([0, -1, 2**63 - 1, -(2**63), rng.randint(-(2**63), 2**63 - 1)])
    if kind == "string":
        alphabet = "aZ \t\n\x01\\Nİσ中😀ß"
        return "".join(rng.choice(alphabet) for _ in range(rng.choice([0, 1, 5, 70, 300])))
    if kind == "bytes":
        return bytes(rng.getrandbits(8) for _ in range(rng.choice([0, 3, 200])))
    if kind == "float":
        return struct.unpack("<f", struct.pack("<I", rng.getrandbits(32)))[0]
    if kind == "double":
        return rng.choice([float("nan"), float("inf"), -0.0, 1e7, struct.unpack("<d", rng.getrandbits(64).to_bytes(8, "little"))[0]])
    if kind == "boolean":
        return rng.random() < 0.5
    raise ValueError(kind)


def test_random_records_round_trip(spark):
    rng = random.Random(11)
    specs = [TWO, TELEMETRY, "a:int,b:long,c:int,d:boolean,e:double", "a:bytes,b:string,c:float"]
    for spec in specs:
        kinds = [f.kind for f in parse_spec(spec)]
        records = [[_random_value(rng, k) for k in kinds] for _ in range(300)]
        payloads = [ref.encode_record(kinds, r) + bytes(rng.getrandbits(8) for _ in range(rng.choice([0, 0, 3]))) for r in records]
        # cut some payloads short: they must be reported, never decoded
        cut = [p[: rng.randrange(len(p))] if p and i % 7 == 0 else p for i, p in enumerate(payloads)]
        rows = _decode_rows(spark, cut, spec, end_col="end")
        names = [f.name for f in parse_spec(spec)]
        for payload, row in zip(cut, rows):
            try:
                want, end = ref.read_record(payload, kinds)
                reason = None
            except ref.Problem as p:
                want, end, reason = [None] * len(kinds), None, p.reason
            assert row.decode_error == reason
            assert row.end == end
            got = [row[n] for n in names]
            assert all(_same(w, g) for w, g in zip(want, got)), (spec, payload.hex())


def test_agrees_with_avro_library(spark):
    """Good payloads decode to what the Avro Java library reads from them."""
    jvm = spark.sparkContext._jvm
    schema_json = json.dumps({
        "type": "record", "name": "reading",
        "fields": [{"name": f.name, "type": f.kind} for f in parse_spec(TELEMETRY)],
    })
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    factory = jvm.org.apache.avro.io.DecoderFactory.get()
    rng = random.Random(5)
    kinds = [f.kind for f in parse_spec(TELEMETRY)]
    payloads = [ref.encode_record(kinds, [_random_value(rng, k) for k in kinds]) for _ in range(60)]
    rows = _decode_rows(spark, payloads, TELEMETRY)
    for payload, row in zip(payloads, rows):
        record = reader.read(None, factory.binaryDecoder(bytearray(payload), None))
        assert row.reading_id == record.get("reading_id")
        assert row.sensor == record.get("sensor").toString()
        assert row["count"] == record.get("count")
        assert row.ok == record.get("ok")
        lib_value = record.get("value")
        assert _same(float(row.value), float(lib_value))
        # py4j hands floats over as text; compare the bit patterns instead
        lib_bits = jvm.java.lang.Float.floatToRawIntBits(record.get("scale")) & 0xFFFFFFFF
        ours_bits = struct.unpack("<I", struct.pack("<f", row.scale))[0]
        assert ours_bits == lib_bits or (math.isnan(row.scale) and lib_bits & 0x7F800000 == 0x7F800000)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_topics_match_reference_reader(spark, request, folder):
    path = request.getfixturevalue(folder)
    msgs = read_messages(spark, f"{path}/messages.parquet")
    specs = {"user-tags": TWO, "catalog-attrs": "name:string,type:string,brand:string", "telemetry": TELEMETRY}
    for topic, spec in specs.items():
        fields = parse_spec(spec)
        kinds = [f.kind for f in fields]
        src = msgs.where(F.col("topic") == topic).select("partition", "offset", F.col("value").alias("payload"))
        rows = decode_avro(src, fields, value_col="payload").collect()
        assert rows, topic
        for r in rows:
            buf = None if r.payload is None else bytes(r.payload)
            try:
                want, _ = ref.read_record(buf, kinds)
                reason = None
            except ref.Problem as p:
                want, reason = [None] * len(kinds), p.reason
            assert r.decode_error == reason, (topic, r.partition, r.offset)
            assert all(_same(w, r[f.name]) for w, f in zip(want, fields)), (topic, r.partition, r.offset)


def test_spec_parsing():
    assert [(f.name, f.kind) for f in parse_spec("name:String,type:String")] == [("name", "string"), ("type", "string")]
    assert [f.kind for f in parse_spec("a:bigint,b:binary,c:long:extra")] == ["long", "bytes", "long"]
    assert parse_spec("a:int, b:int")[1].name == " b"
    with pytest.raises(SpecError):
        parse_spec("url:string,ref")
    with pytest.raises(SpecError):
        parse_spec("event_id:long, actor:string,tags:array")
