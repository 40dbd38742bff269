from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plain_avro import decode as ref_decode
from plain_avro import encode_string
from tidewater.functions import wire
from tidewater.functions.avro_decode import decode
from tidewater.functions.avro_schema import parse_schema

V1 = parse_schema(
    '{"type":"record","name":"R","fields":[{"name":"email","type":"string"},'
    '{"name":"firstName","type":"string"},{"name":"lastName","type":"string"}]}'
)
V2 = parse_schema(
    '{"type":"record","name":"R","fields":[{"name":"email","type":"string"},{"name":"firstName","type":"string"},'
    '{"name":"lastName","type":"string"},{"name":"age","type":["null","int"],"default":null}]}'
)
V3 = parse_schema(
    '{"type":"record","name":"R","fields":[{"name":"firstName","type":"string"},'
    '{"name":"email","type":"string"},{"name":"lastName","type":"string"}]}'
)
G = bytes.fromhex("1e656d61696c40656d61696c2e636f6d06426f620a4a6f6e6573")
SAMPLE = ("email@email.com", "Bob", "Jones")


def _decode_rows(spark, schema, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    out = decode(df, "v", 1, {"s": schema}).result()
    return {r.i: r for r in out.collect()}


def test_golden_datums(spark):
    rows = _decode_rows(spark, V1, [G, bytes.fromhex("000000"), bytes.fromhex("0c7a40782e696f085a6fc3ab06e69d8e")])
    assert (rows[0].email, rows[0].firstName, rows[0].lastName) == SAMPLE
    assert (rows[1].email, rows[1].firstName, rows[1].lastName) == ("", "", "")
    assert (rows[2].email, rows[2].firstName, rows[2].lastName) == ("z@x.io", "Zoë", "李")


def test_odd_datums_are_permissive(spark):
    rows = _decode_rows(spark, V1, [G[:-2], bytes.fromhex("01"), G + b"\xff", bytes.fromhex("02ff0000"), None, b""])
    assert not rows[0].ok and rows[0].email is None
    assert not rows[1].ok
    assert rows[2].ok and rows[2].lastName == "Jones"
    assert rows[3].ok and rows[3].email == "�"
    assert not rows[4].ok and not rows[5].ok


def test_union_field_and_reordered_schema(spark):
    rows = _decode_rows(spark, V2, [G + bytes.fromhex("023c"), G + b"\x00", G])
    assert rows[0].ok and rows[0].age == 30
    assert rows[1].ok and rows[1].age is None
    assert not rows[2].ok
    swapped = _decode_rows(spark, V3, [G])
    assert swapped[0].firstName == "email@email.com" and swapped[0].email == "Bob"


def test_encoder_golden_bytes(spark):
    df = spark.createDataFrame([SAMPLE, ("", "", ""), ("z@x.io", "Zoë", "李")], "e string, f string, l string")
    enc = df.select(F.hex(F.concat(*[wire.avro_string(F.col(c)) for c in ("e", "f", "l")])).alias("h")).collect()
    assert [r.h.lower() for r in enc] == [G.hex(), "000000", "0c7a40782e696f085a6fc3ab06e69d8e"]


def test_length_prefixes(spark):
    df = spark.createDataFrame([("a" * n,) for n in (63, 64, 8191, 8192)], "s string")
    out = [r.h[:6].lower() for r in df.select(F.hex(wire.avro_string(F.col("s"))).alias("h")).collect()]
    assert [out[0][:2], out[1][:4], out[2][:4], out[3][:6]] == ["7e", "8001", "fe7f", "808001"]


def test_header_schema_id(spark):
    df = spark.createDataFrame([(bytes.fromhex("000000000b00"),), (bytes.fromhex("00ffffffff"),), (b"\x00\x00",), (None,)], "v binary")
    got = [r.sid for r in df.select(wire.header_schema_id("v").alias("sid")).collect()]
    assert got == [11, -1, None, None]


record = st.tuples(st.text(max_size=80), st.text(max_size=80), st.text(max_size=300))


@settings(max_examples=25, deadline=None)
@given(st.lists(record, min_size=1, max_size=20))
def test_round_trip_of_random_records(spark, recs):
    df = spark.createDataFrame(recs, "email string, firstName string, lastName string")
    framed = df.select("*", F.concat(*[wire.avro_string(F.col(c)) for c in ("email", "firstName", "lastName")]).alias("v"))
    out = decode(framed.select(F.col("email").alias("e0"), F.col("firstName").alias("f0"), F.col("lastName").alias("l0"), "v"), "v", 1, {"s": V1}).result()
    for r in out.collect():
        assert r.ok and (r.email, r.firstName, r.lastName) == (r.e0, r.f0, r.l0)
        assert encode_string(r.e0) == bytes(r.v)[: len(encode_string(r.e0))]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=30))
def test_random_bytes_match_plain_reader(spark, blobs):
    # Arbitrary bytes, made up for the test: the decoder must never throw and
    # must agree with the plain-Python reader on success and on values.
    rows = _decode_rows(spark, V2, blobs)
    for i, blob in enumerate(blobs):
        want = ref_decode(V2, blob)
        got = rows[i]
        assert got.ok == (want is not None)
        if want is not None:
            assert (got.email, got.firstName, got.lastName, got.age) == (want["email"], want["firstName"], want["lastName"], want["age"])
