"""Keyed tables updated in part, against a dictionary; names and profiles are made up."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from plain_avro import encode_string
from tidewater.operators.buckets import read_keyed, upsert
from tidewater.plans import profiles


def newest(rows):
    kept = [c for c in rows.columns if c != "k"]
    return rows.groupBy("k").agg(F.max_by(F.struct(*kept), "at").alias("r")).select("k", "r.*")


def files(path):
    return {str(p): p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_batches_touch_only_their_own_buckets(spark, tmp_path):
    rng, held, path = random.Random(5), {}, str(tmp_path)
    assert read_keyed(spark, path, newest) is None
    for number in range(9):
        keys = range(200) if number == 0 else rng.sample(range(220), rng.choice([0, 1, 3, 40]))
        rows = [(f"k{k}", rng.randrange(10**9), number) for k in keys for _ in range(2)]
        for key, at, value in rows:
            held[key] = max(held.get(key, (-1,)), (at, value))
        before = files(tmp_path)
        for _ in range(2):
            upsert(spark.createDataFrame(rows, "k string, at long, value int"), path, "k", newest, number, buckets=8, most_batches=3)
        after = files(tmp_path)
        assert before.items() <= after.items(), "no file changes once it is written"
        added = {p.split("bucket=")[1].split("/")[0] for p in after.keys() - before.keys() if "bucket=" in p}
        assert len(added) <= len(keys)
        assert {r["k"]: (r["at"], r["value"]) for r in read_keyed(spark, path, newest).collect()} == held
    states = sorted(tmp_path.glob("states/*"), key=lambda p: int(p.name.split("=")[1]))
    last = spark.read.parquet(str(states[-1])).collect()
    assert len(last) == 8 and all(len(s["batches"]) <= 3 for s in last)


def test_profile_table_gains_the_fields_that_messages_bring(spark, tmp_path):
    plain = {"type": "record", "name": "P", "fields": [{"name": "accountId", "type": "string"}]}
    born = {"type": "long", "logicalType": "timestamp-millis"}
    place = {"type": "record", "name": "Place", "fields": [{"name": "city", "type": "string"}, {"name": "floor", "type": "int"}]}
    wide = plain | {"fields": [*plain["fields"], {"name": "seenAt", "type": born}, {"name": "addresses", "type": {"type": "array", "items": place}}]}
    schemas = [(3, "AVRO", '"string"'), (41, "AVRO", json.dumps(plain)), (42, "AVRO", json.dumps(wide))]
    spark.createDataFrame(schemas, "schema_id int, schema_type string, schema_str string").write.parquet(f"{tmp_path}/in/profile_schemas.parquet")
    values = [("a", b"\0\0\0\0\x29" + encode_string("one")), ("b", b"\0\0\0\0\x2a" + encode_string("two") + b"\xd0\x0f" + b"\x02" + encode_string("Oslo") + b"\x06\0"), ("c", None)]
    tables = []
    for offset, (key, value) in enumerate(values):
        at = dt.datetime(2026, 5, 4, offset)
        row = (b"\0\0\0\0\3" + encode_string(key), value, "account-profiles", 0, offset, at, 0, at)
        spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, landed_at timestamp").write.mode("append").parquet(f"{tmp_path}/in/profile_messages.parquet")
        tables.append(profiles.profile_table_sync(spark, f"{tmp_path}/in", work=f"{tmp_path}/work"))
    assert [t.columns for t in tables] == [["account_key", *profiles.PROFILE.names, *more] for more in ([], ["seenAt"], ["seenAt"])]
    got = {r["account_key"]: r for r in tables[-1].collect()}
    assert got.keys() == {"a", "b"} and got["a"]["seenAt"] is None and got["b"]["seenAt"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert (got["b"]["addresses"][0]["city"], got["b"]["addresses"][0]["floor"], got["b"]["addresses"][0]["tags"]) == ("Oslo", 3, None)
