"""Hand-made messages for every status, reason and key format, flat and nested."""

import datetime
import decimal
import json

from pyspark.sql import functions as F

from tidewater.functions.avro_rows import decode_nested
from tidewater.operators.decoding import decode_by_header, decode_key
from tidewater.plans import profiles
from tidewater.sources.registry import load_registry

USER = json.dumps({"type": "record", "name": "User", "fields": [{"name": n, "type": "string"} for n in ("email", "firstName", "lastName")]})
AGED = json.dumps({"type": "record", "name": "User", "fields": [{"name": "email", "type": "string"}, {"name": "age", "type": ["null", "int"]}]})
LIST = json.dumps({"type": "record", "name": "Many", "fields": [{"name": "emails", "type": {"type": "array", "items": "string"}}]})
TREE = json.dumps({"type": "record", "name": "Tree", "fields": [{"name": "under", "type": {"type": "array", "items": "Tree"}}]})


def framed(schema_id: int, datum: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + datum


def text(value: str) -> bytes:
    raw = value.encode()
    assert len(raw) < 64
    return bytes([2 * len(raw)]) + raw


def registry(spark):
    rows = [(3, "AVRO", '"string"'), (11, "AVRO", USER), (12, "AVRO", AGED), (13, "AVRO", USER), (20, "AVRO", LIST), (21, "AVRO", TREE), (22, "AVRO", "{broken"), (30, "JSON", "{}")]
    return load_registry(spark.createDataFrame(rows, "schema_id int, schema_type string, schema_str string"))


def test_values_by_header(spark):
    ann = text("a@b.test") + text("Åsa") + text("Li")
    cases = {
        "plain": (framed(11, ann), "decoded", None, "a@b.test", None), "same schema, other id": (framed(13, ann), "decoded", None, "a@b.test", None),
        "trailing byte": (framed(11, ann + b"\xff"), "decoded", None, "a@b.test", None), "union": (framed(12, text("x") + b"\x02\x54"), "decoded", None, "x", 42),
        "null branch": (framed(12, text("x") + b"\x00"), "decoded", None, "x", None), "tombstone": (None, "tombstone", None, None, None),
        "short": (b"\0\0\0", "rejected", "short_frame", None, None), "empty": (b"", "rejected", "short_frame", None, None),
        "magic": (b"\x01" + framed(11, ann)[1:], "rejected", "bad_magic", None, None), "unknown": (framed(999, ann), "rejected", "unknown_schema", None, None),
        "cut": (framed(11, ann[:-2]), "rejected", "malformed", None, None), "bad branch": (framed(12, text("x") + b"\x06"), "rejected", "malformed", None, None),
        "array schema": (framed(20, b"\0"), "rejected", "unsupported_schema", None, None), "recursive schema": (framed(21, b"\0"), "rejected", "unsupported_schema", None, None),
        "JSON schema": (framed(30, b"{}"), "rejected", "unsupported_schema", None, None), "bad UTF-8": (framed(12, b"\x04a\xff\x00"), "decoded", None, "a�", None),
    }
    df = spark.createDataFrame([(name, value) for name, (value, *_) in cases.items()], "name string, value binary")
    got = {r["name"]: (r["status"], r["reason"], r["email"], r["age"]) for r in decode_by_header(df, registry(spark)).collect()}
    assert got == {name: tuple(want) for name, (_, *want) in cases.items()}


def test_keys(spark):
    cases = {
        framed(3, text("k1")): ("avro", "k1"), framed(3, text("k1") + b"more"): ("avro", "k1"), framed(3, text("")): ("avro", ""), framed(3, b"\x08ab"): ("invalid", None),
        framed(11, text("k1")): ("invalid", None), b"k1-plain": ("invalid", None), b"\0\0": ("invalid", None), None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "key binary")
    got = {None if r["key"] is None else bytes(r["key"]): (r["key_format"], r["msg_key"]) for r in decode_key(df, registry(spark)).collect()}
    assert got == cases


NESTED = {
    "type": "record", "name": "Profile", "fields": [
        {"name": "updatedAt", "type": {"type": "long", "logicalType": "timestamp-millis"}}, {"name": "birthDate", "type": ["null", {"type": "int", "logicalType": "date"}]},
        {"name": "emails", "type": {"type": "array", "items": "string"}}, {"name": "settings", "type": {"type": "map", "values": "string"}},
        {"name": "plan", "type": {"type": "enum", "name": "Plan", "symbols": ["FREE", "PRO"]}}, {"name": "balance", "type": {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}},
        {"name": "addresses", "type": {"type": "array", "items": {"type": "record", "name": "Address", "fields": [{"name": "city", "type": "string"}]}}},
    ],
}


def test_nested_values(spark):
    head = b"\xd0\x0f" + b"\x02\x04"  # 1000 ms, then the second branch with day 2
    emails = b"\x02" + text("a") + b"\x01\x04" + text("b") + b"\0"  # one block of one, one of one with its size
    settings = b"\x04" + text("k") + text("old") + text("k") + text("new") + b"\0"
    rest = b"\x02" + b"\x04\xff\x85" + b"\x02" + text("Oslo") + b"\0"  # PRO, -1.23, one address
    whole = head + emails + settings + rest
    rows = [
        (1, framed(50, whole)), (2, framed(50, b"\0\0\0\0\0\0\0")), (3, framed(50, whole[:-1])), (4, None), (5, framed(21, b"\x02\0\0")), (6, framed(22, b"")), (7, framed(50, b"\0\x06")), (8, framed(51, text("x"))),
    ]
    texts = {50: json.dumps(NESTED), 21: TREE, 22: "{broken", 51: json.dumps({"type": "record", "name": "P", "fields": [{"name": "emails", "type": "string"}]})}
    df = decode_nested(spark.createDataFrame(rows, "n int, value binary").repartition(2), texts, profiles.PROFILE)
    got = {r["n"]: r for r in df.withColumn("at", F.unix_millis("updatedAt")).collect()}
    assert {n: (r["status"], r["reason"]) for n, r in got.items()} == {
        1: ("decoded", None), 2: ("decoded", None), 3: ("rejected", "malformed"), 4: ("tombstone", None), 5: ("decoded", None), 6: ("rejected", "unsupported_schema"), 7: ("rejected", "malformed"), 8: ("decoded", None),
    }
    one = got[1]
    assert (one["at"], one["birthDate"], one["emails"], one["settings"], one["plan"]) == (1000, datetime.date(1970, 1, 3), ["a", "b"], {"k": "new"}, "PRO")
    assert one["balance"] == decimal.Decimal("-1.23") and [tuple(a) for a in one["addresses"]] == [(None, "Oslo", None, None)] and one["accountId"] is None
    assert (got[2]["emails"], got[2]["settings"], got[2]["balance"], got[8]["emails"]) == ([], {}, decimal.Decimal(0), None)


def test_newest_profile_decides_in_any_order(spark, tmp_path):
    """Invented accounts; a deletion that lands first still wins over an older profile."""
    schema = json.dumps({"type": "record", "name": "P", "fields": [{"name": "accountId", "type": "string"}]})
    spark.createDataFrame([(3, "AVRO", '"string"'), (41, "AVRO", schema)], "schema_id int, schema_type string, schema_str string").write.parquet(f"{tmp_path}/in/profile_schemas.parquet")
    at = lambda n: datetime.datetime(2026, 5, 4, n)
    message = lambda key, value, offset, hour: (framed(3, text(key)), value, "account-profiles", 0, offset, at(hour), 0, at(hour))
    value = lambda name: framed(41, text(name))
    batches = [
        [message("gone", None, 9, 9), message("back", None, 2, 2), message("kept", value("k1"), 3, 3)],
        [message("gone", value("g"), 1, 1), message("back", value("b"), 4, 4), message("kept", b"\x01junk!", 5, 5), (b"raw", value("r"), "account-profiles", 0, 6, at(6), 0, at(6))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, landed_at timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/profile_messages.parquet")
        table = profiles.profile_table_sync(spark, f"{tmp_path}/in", work=f"{tmp_path}/work", max_files_per_trigger=1)
    assert sorted((r["account_key"], r["accountId"]) for r in table.collect()) == [("back", "b"), ("kept", "k1")]
    assert [r["reason"] for r in spark.read.parquet(f"{tmp_path}/work/quarantine").collect()] == ["bad_magic"]
    assert {r["account_key"]: r["status"] for r in profiles.current_profiles(spark, f"{tmp_path}/in").collect()} == {"gone": "tombstone", "back": "decoded", "kept": "decoded"}
