"""Days of signups that reach the user table only once they are found sound."""

import collections
import datetime as dt
import json
import shutil
from fractions import Fraction

from conftest import data_dir
from plain_avro import decode, encode_string

from tidewater.functions.avro_schema import parse_schema
from tidewater.plans import audits

DAY = dt.datetime(2026, 5, 4, 23, 59, 59)
LOG = "topic string, partition int, offset long, timestamp timestamp, value binary"
USER = {"type": "record", "name": "User", "fields": [{"name": n, "type": "string"} for n in ("email", "firstName", "lastName")]}


def _user(number, schema_id=11, tail=b""):
    return bytearray(b"\0" + schema_id.to_bytes(4, "big") + b"".join(map(encode_string, (f"u{number}@example.org", "A", "B"))) + tail)


def _bag(frame):
    return sorted(map(repr, frame.collect()))


def _registry(spark, root, schemas):
    rows = [("s", number, number, "AVRO", json.dumps(schema), False) for number, schema in schemas.items()]
    spark.createDataFrame(rows, "subject string, version int, schema_id int, schema_type string, schema_str string, deleted boolean").write.parquet(f"{root}/schema_versions.parquet")


def test_result_equals_a_plain_reading(spark):
    schemas = {r["schema_id"]: r["schema_str"] for r in spark.read.parquet(f"{data_dir('odd')}/schema_versions.parquet").where("schema_type = 'AVRO'").collect()}
    users = {}
    for number, text in schemas.items():
        record = json.loads(text)
        types = {f["name"]: f["type"] for f in record.get("fields", [])}
        if all(types.get(name) == "string" for name in ("email", "firstName", "lastName")):
            users[number] = parse_schema(text)
    days, seen = collections.defaultdict(dict), {}
    for r in spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet").collect():
        value = r["value"] and bytes(r["value"])
        schema = users.get(int.from_bytes(value[1:5], "big")) if value and len(value) >= 5 and value[0] == 0 else None
        user = decode(schema, value[5:]) if schema else None
        fields = tuple(user[name] for name in ("email", "firstName", "lastName")) if user else (None,) * 3
        days[r["topic"], r["timestamp"].date()][r["partition"], r["offset"]] = fields, r["value"] is not None and user is None
    for limit in ("0.02", "0.05"):
        sound = {day: rows for day, rows in days.items() if sum(bad for _, bad in rows.values()) <= Fraction(limit) * len(rows)}
        seen[limit] = len(sound)
        expected = sorted((topic, *place, *fields) for (topic, _), rows in sound.items() for place, (fields, _) in rows.items())
        got = audits.signup_audited_publish(spark, data_dir("odd"), limit).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert 0 < seen["0.02"] < len(days), "some days pass and some don't"


def test_share_is_exact_and_late_messages_reopen_their_day(spark, tmp_path):
    root, work = tmp_path / "tables", str(tmp_path / "work")
    _registry(spark, root, {11: USER})
    first = [("t", 0, n, DAY, _user(n)) for n in range(48)] + [("t", 0, 48, DAY, None), ("t", 0, 49, DAY, bytearray(b"\1broken"))]
    first += [("t", 1, 0, DAY + dt.timedelta(seconds=1), bytearray(b"")), ("u", 0, 0, DAY, _user(0))]
    write = lambda rows, mode="append": spark.createDataFrame(rows, LOG).write.mode(mode).parquet(f"{root}/topic_messages.parquet")
    run = lambda: audits.signup_audited_publish(spark, str(root), work=work)
    files = lambda: sorted(str(p) for p in (tmp_path / "work").rglob("*"))
    write(first + first[:3])
    table = run().collect()
    assert len(table) == 51, "one in fifty is sound, the next day is not"
    assert {(r["_topic"], r["_offset"]) for r in table if r["email"] is None} == {("t", 48), ("t", 49)}
    assert audits.loaded_refs(spark, work).count() == 52
    before = files()
    assert _bag(run()) == sorted(map(repr, table)) and files() == before
    write([("t", 0, 50, DAY, bytearray(b"\0\0\0\0\x63"))])
    assert [r["_topic"] for r in run().collect()] == ["u"]
    write([("t", 2, n, DAY, _user(n)) for n in range(49)])
    assert run().count() == 101


def test_an_unfinished_load_or_audit_is_made_again(spark, tmp_path):
    root, work = tmp_path / "tables", tmp_path / "work"
    _registry(spark, root, {11: USER})
    spark.createDataFrame([("t", 0, 0, DAY, _user(0))], LOG).write.parquet(f"{root}/topic_messages.parquet")
    assert audits.main_table(spark, str(work)).count() == 0
    whole = _bag(audits.signup_audited_publish(spark, str(root), work=str(work)))
    for number, parts in enumerate([("main",), ("main", "loads")]):
        again = tmp_path / f"stopped-{number}"
        shutil.copytree(work, again, ignore=lambda folder, names: [n for n in names if n == "_SUCCESS" and any(f"/{part}/" in folder for part in parts)])
        assert audits.main_table(spark, str(again)).count() == 0
        assert _bag(audits.signup_audited_publish(spark, str(root), work=str(again))) == whole


def test_schemas_with_lists_count_too(spark, tmp_path):
    tagged = USER | {"fields": [*USER["fields"], {"name": "tags", "type": {"type": "array", "items": "string"}}]}
    optional = USER | {"fields": [{"name": "email", "type": ["null", "string"]}, *USER["fields"][1:]]}
    _registry(spark, tmp_path, {11: USER, 12: tagged, 13: optional})
    rows = [("t", 0, 0, DAY, _user(0)), ("t", 0, 1, DAY, _user(1, 12, b"\0")), ("t", 0, 2, DAY, _user(2, 12)), ("t", 0, 3, DAY, _user(3, 13))]
    spark.createDataFrame(rows, LOG).write.parquet(f"{tmp_path}/topic_messages.parquet")
    assert audits.signup_audited_publish(spark, str(tmp_path)).count() == 0
    got = audits.signup_audited_publish(spark, str(tmp_path), 0.5).select("_offset", "email").collect()
    assert sorted(map(tuple, got)) == [(0, "u0@example.org"), (1, "u1@example.org"), (2, None), (3, None)]
