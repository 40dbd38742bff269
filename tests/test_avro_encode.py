"""Values encoded under any schema, compared with golden bytes and with the Avro library that Spark brings along."""

import json
import struct

import pytest

from conftest import data_dir
from tidewater.functions.avro_encode import Unfit, encode, encode_json, resolver_of
from tidewater.functions.avro_rows import Malformed
from tidewater.functions.avro_schema import parse_schema
from tidewater.plans import profiles


def _schema(text):
    return parse_schema(json.dumps(text))


ENUM = {"type": "enum", "name": "E", "symbols": ["A", "B"]}
FIXED = {"type": "fixed", "name": "F", "size": 2}


@pytest.mark.parametrize("avro, value, golden", [
    ("null", None, ""), ("boolean", True, "01"), ("int", -1, "01"), ("int", 64, "8001"), ("long", -(1 << 63), "ffffffffffffffffff01"),
    ("float", 1.5, "0000c03f"), ("double", 1, "000000000000f03f"), ("bytes", "\x00ÿ", "0400ff"), ("string", "Å", "04c385"),
    (ENUM, "B", "02"), (FIXED, "ab", "6162"), ({"type": "array", "items": "int"}, [], "00"), ({"type": "array", "items": "int"}, [1, 2], "04020400"),
    ({"type": "map", "values": "int"}, {"b": 1, "a": 2}, "040261040262" + "0200"), (["null", "string"], None, "00"), (["null", "string"], "a", "020261"),
    ({"type": "record", "name": "R", "fields": [{"name": "x", "type": "int"}, {"name": "y", "type": "string", "default": "d"}]}, {"x": 3, "z": 0}, "060264"),
])
def test_golden_bytes(avro, value, golden):
    assert encode(_schema(avro), value).hex() == golden


@pytest.mark.parametrize("avro, value", [
    ("int", 1 << 31), ("int", True), ("int", "1"), ("string", 1), (ENUM, "C"), (FIXED, "abc"), (["null", "int"], "a"), ("bytes", "漢"),
    ({"type": "record", "name": "R", "fields": [{"name": "x", "type": "int"}]}, {}),
])
def test_values_that_do_not_fit(avro, value):
    with pytest.raises(Unfit):
        encode(_schema(avro), value)


def test_resolution_follows_the_writers_schema():
    record = lambda *fields: {"type": "record", "name": "R", "fields": [dict(zip(("name", "type", "default"), f)) for f in fields]}
    writer = _schema(record(("a", "int"), ("gone", {"type": "array", "items": "string"}), ("b", ["int", "string"]), ("m", {"type": "map", "values": "int"}), ("e", ENUM)))
    target = _schema(record(("new", ["null", "int"], None), ("m", {"type": "map", "values": "double"}), ("b", ["null", "string", "long"]), ("a", "double"),
                            ("e", {"type": "enum", "name": "E", "symbols": ["X", "B"], "default": "X"})))
    # The map comes in two blocks, the first with its size in bytes, and has "b" twice.
    data = bytes.fromhex("02" + "040261026200" + "0006" + "0106026202" + "0402610402620600" + "00")
    double = lambda x: struct.pack("<d", x)
    want = b"\0" + b"\x04\x02a" + double(2) + b"\x02b" + double(3) + b"\0" + b"\x04\x06" + double(1) + b"\0"
    assert resolver_of(writer, target)(data + b"more", 0) == (want, len(data))
    with pytest.raises(Malformed):
        resolver_of(writer, target)(data[:-1], 0)
    for old, new in (("string", "int"), ("long", "int"), (record(("a", "int")), record(("a", "int"), ("b", "int"))), ({"type": "array", "items": "int"}, "int")):
        with pytest.raises(Unfit):
            resolver_of(_schema(old), _schema(new))
    tree = _schema({"type": "record", "name": "T", "fields": [{"name": "x", "type": "int"}, {"name": "below", "type": {"type": "array", "items": "T"}}]})
    nested = encode(tree, {"x": 1, "below": [{"x": 2, "below": []}, {"x": 3, "below": [{"x": 4, "below": []}]}]})
    assert resolver_of(tree, tree)(nested, 0) == (nested, len(nested))


def test_json_under_any_schema(spark):
    schema = json.dumps({"type": "record", "name": "R", "fields": [{"name": "tags", "type": {"type": "array", "items": "string"}}, {"name": "n", "type": ["null", "long"], "default": None}]})
    rows = [(1, '{"tags": ["a"], "n": 5}'), (2, '{"n": null, "tags": []}'), (3, '{"tags": [1]}'), (4, "[]"), (5, None), (6, '{"tags": []} x'), (7, '{"n": NaN, "tags": []}')]
    got = {r["i"]: r["new_value"] and bytes(r["new_value"]).hex() for r in encode_json(spark.createDataFrame(rows, "i int, json string"), schema, 70).collect()}
    assert got == {1: "0000000046" + "02026100" + "020a", 2: "0000000046" + "00" + "00", 3: None, 4: None, 5: None, 6: None, 7: None}


def test_upgraded_topic_equals_what_the_avro_library_resolves(spark, tmp_path):
    """Every odd message, read with the writer's and the target's schema by the Avro library, gives the same record as the new value."""
    root, jvm = data_dir("odd"), spark._jvm
    got = {(r["partition"], r["offset"]): r for r in profiles.topic_schema_upgrade(spark, root, target=str(tmp_path / "topic")).collect()}
    left = spark.read.parquet(str(tmp_path / "topic/left_out")).collect()
    schemas = {r["schema_id"]: jvm.org.apache.avro.Schema.Parser().parse(r["schema_str"]) for r in spark.read.parquet(f"{root}/profile_schemas.parquet").collect() if r["schema_id"] != 47}
    factory = jvm.org.apache.avro.io.DecoderFactory.get()

    def read(raw, writer, target):
        reader = jvm.org.apache.avro.generic.GenericDatumReader(writer, target)
        return json.loads(str(reader.read(None, factory.binaryDecoder(bytearray(raw[5:]), None)).toString()))

    log = spark.read.parquet(f"{root}/profile_messages.parquet").orderBy("landed_at", "value", "key").collect()
    first = {}
    for r in log:
        first.setdefault((r["partition"], r["offset"]), r)
    assert len(got) + len(left) == len(first) and left and all(r["reason"] for r in left)
    checked = 0
    for place, r in got.items():
        old = first[place]["value"]
        assert r["key"] == first[place]["key"] and (r["value"] is None) == (old is None)
        if old is not None and checked < 400:
            assert r["value"][:5] == b"\0\0\0\0\x2b"
            assert read(r["value"], schemas[43], schemas[43]) == read(old, schemas[int.from_bytes(old[1:5], "big")], schemas[43])
            checked += 1
    assert checked > 100
