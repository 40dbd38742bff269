"""Whole topics written anew, against plain-Python readings of the same tables."""

import collections
import json
import struct
import zlib

import pytest
from conftest import data_dir
from plain_avro import encode_string, zigzag_varint
from pyspark.sql import functions as F

from tidewater.functions import avro_schema
from tidewater.operators.publishing import remembered
from tidewater.operators.repair import repair_values
from tidewater.plans import publish, topics


def _table(spark, name):
    return spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")


def _bag(frame):
    return sorted(map(repr, frame.collect()))


def test_repartitioned_topic_keeps_order_and_positions(spark, tmp_path):
    moved = topics.topic_repartition(spark, data_dir("odd"), work=str(tmp_path)).collect()
    old = {(r["partition"], r["offset"]): r for r in _table(spark, "topic_messages").where("topic = 'account-requests'").collect()}
    assert len(moved) == len(old)
    places, last = collections.defaultdict(list), {}
    for row in sorted(moved, key=lambda r: (r["partition"], r["offset"])):
        before = old[row["partition"], row["offset"]]
        assert (row["key"], row["value"]) == (before["key"], before["value"])
        assert row["new_partition"] == (zlib.crc32(row["key"]) % 24 if row["key"] else row["partition"])
        pair = row["partition"], row["new_partition"]
        assert row["new_offset"] > last.get(pair, -1)
        last[pair] = row["new_offset"]
        places[row["new_partition"]].append(row["new_offset"])
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())

    latest = {}
    for r in _table(spark, "offset_commits").where("topic = 'account-requests'").collect():
        group = latest.setdefault(r["group_id"], {})
        group[r["partition"]] = max(group.get(r["partition"], (r["committed_at"], 0)), (r["committed_at"], r["next_offset"]))
    carried = {(r["group_id"], r["partition"]): r["next_offset"] for r in spark.read.parquet(f"{tmp_path}/commits/*").collect()}
    assert len(carried) == 24 * len(latest)
    for (group, partition), position in carried.items():
        unread = [r["new_offset"] for r in moved if r["new_partition"] == partition and r["offset"] >= latest[group].get(r["partition"], (None, 0))[1]]
        assert position == min(unread, default=len(places[partition]))


def test_repairs(spark):
    """Made-up values, each broken in one way."""
    person = b"".join(map(encode_string, ("a@example.org", "A", "B")))
    fields = [{"name": n, "type": "string"} for n in ("email", "firstName", "lastName")]
    texts = {number: json.dumps({"type": "record", "name": "U", "fields": extra}) for number, extra in {11: fields, 12: [*fields, {"name": "age", "type": "int"}]}.items()}
    head = lambda number, magic=b"\0": magic + number.to_bytes(4, "big")
    cases = {
        b'{"email": "x", "email": "a@example.org", "firstName": "A", "lastName": "B", "n": 1}': ("json", head(11) + person),
        b'{"email": 1, "firstName": "A", "lastName": "B"}': ("none", None), b'{"email": NaN}': ("none", None), b"": ("none", None),
        head(11, b"\1") + person: ("magic", head(11) + person), head(11, b"\1") + person + b"\0": ("none", None),
        head(99) + person: ("schema_id", head(11) + person), head(99) + person + b"\2": ("schema_id", head(12) + person + b"\2"),
        head(99, b"\1") + person: ("none", None), head(11) + person[:-1]: ("none", None), head(99) + b"\xff": ("none", None),
    }
    rows = spark.createDataFrame([("t", bytearray(value)) for value in cases], "topic string, value binary")
    got = {bytes(r["value"]): (r["repair"], r["new_value"] and bytes(r["new_value"])) for r in repair_values(rows, texts, {"t": [11, 12]}, 11).collect()}
    assert got == cases
    both = repair_values(rows.where(F.col("value") == head(99) + person), texts | {13: texts[11]}, {"t": [11, 13]}, 11).first()
    assert both["repair"] == "none", "two schemas read it"


def test_repaired_messages_follow_their_partition_once(spark, tmp_path):
    run = lambda: topics.rejected_message_repair(spark, data_dir("odd"), work=str(tmp_path))
    first = run()
    ends = {(r[0], r[1]): r[2] for r in _table(spark, "topic_messages").groupBy("topic", "partition").agg(F.max("offset")).collect()}
    repaired = collections.defaultdict(list)
    for row in sorted(first.collect(), key=lambda r: r["offset"]):
        assert (row["repair"] == "none") == (row["new_value"] is None) == (row["new_offset"] is None)
        if row["new_value"] is not None:
            repaired[row["topic"], row["partition"]].append(row["new_offset"])
    assert repaired and all(offsets == list(range(ends[place] + 1, ends[place] + 1 + len(offsets))) for place, offsets in repaired.items())
    assert _bag(run()) == _bag(first)
    assert spark.read.parquet(f"{tmp_path}/messages").count() == sum(map(len, repaired.values()))


def _datum(row, names, required=()):
    out = b""
    for name in names:
        value = row[name]
        if name not in required:
            out += b"\0" if value is None else b"\2"
        if value is not None:
            out += encode_string(value) if isinstance(value, str) else struct.pack("<d", value) if isinstance(value, float) else zigzag_varint(value)
    return out


def test_orders_are_published_once_with_their_lines(spark, tmp_path):
    run = lambda: topics.order_topic_publish(spark, data_dir("odd"), work=str(tmp_path))
    published = run()
    micros = lambda table, name: table.withColumn(name, F.unix_micros(F.col(name).cast("timestamp")))
    orders, lines = micros(_table(spark, "orders"), "o_orderdate"), micros(_table(spark, "lineitem"), "l_shipdate")
    per_order = collections.defaultdict(list)
    for r in lines.collect():
        per_order[r["l_orderkey"]].append((r["l_linenumber"] is not None, r["l_linenumber"] or 0, _datum(r, lines.columns[1:])))
    got = {r["o_orderkey"]: r for r in published.collect()}
    assert len(got) == orders.count()
    for r in orders.collect():
        items = sorted(per_order[r["o_orderkey"]])
        block = zigzag_varint(len(items)) + b"".join(i[2] for i in items) if items else b""
        assert got[r["o_orderkey"]]["key"] == b"\0\0\0\0\3" + encode_string(str(r["o_orderkey"]))
        assert got[r["o_orderkey"]]["value"] == b"\0\0\0\0\x3c" + _datum(r, orders.columns, ("o_orderkey",)) + block + b"\0"
    assert _bag(run()) == _bag(published)
    log, schemas = spark.read.parquet(f"{tmp_path}/messages"), spark.read.parquet(f"{tmp_path}/schemas").collect()
    assert log.count() == log.select("partition", "offset").distinct().count() == len(got)
    assert len(schemas) == 1 and avro_schema.parse_schema(schemas[0]["schema_str"])["fields"][-1]["name"] == "lines"


def test_orders_are_encoded_once_and_numbered_by_key(spark, tmp_path, monkeypatch):
    made = []

    def kept(spark, folder, make):
        made.append(make())
        return remembered(spark, folder, lambda: made[0])

    monkeypatch.setattr(topics, "remembered", kept)
    topics.order_topic_publish(spark, data_dir("odd"), partitions=3, work=str(tmp_path))
    plan = made[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2, "one for the orders, one for their lines"
    places = collections.defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/messages").collect():
        assert r["partition"] == zlib.crc32(r["key"]) % 3
        places[r["partition"]].append((r["offset"], int(r["key"][5:].decode()[1:])))
    assert sum(map(len, places.values())) == _table(spark, "orders").count()
    for messages in places.values():
        offsets, keys = zip(*sorted(messages))
        assert offsets == tuple(range(len(messages))) and list(keys) == sorted(keys)


def test_failed_attempts_are_not_read(spark, tmp_path):
    def broken():
        return spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))

    with pytest.raises(Exception, match="stopped"):
        remembered(spark, str(tmp_path), broken)
    assert remembered(spark, str(tmp_path), lambda: spark.range(2)).count() == 2
    assert remembered(spark, str(tmp_path), lambda: spark.range(9)).count() == 2


def test_repeated_publish_keeps_keys_and_appends_nothing(spark, tmp_path):
    run = lambda: publish.signup_bulk_publish(spark, data_dir("odd"), target=f"{tmp_path}/log", batch=f"{tmp_path}/batch")
    first = _bag(run())
    sent = spark.read.parquet(f"{tmp_path}/log").count()
    assert _bag(run()) == first and sent == sum("status='published'" in row for row in first)
    assert spark.read.parquet(f"{tmp_path}/log").count() == sent
