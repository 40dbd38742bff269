"""Jobs over account profiles, against plain-Python readings of the same tables."""

import bisect
import collections
import datetime
import os
import shutil

from conftest import data_dir
from plain_avro import Fail, read
from pyspark.sql import functions as F

from tidewater.operators.keyed import first_at_or_after
from tidewater.plans import profiles

ORDER = ("timestamp", "partition", "offset", "landed_at", "value")


def _key(raw):
    """The text of a framed Avro string, or None."""
    try:
        return read({"type": "string"}, bytes(raw), 5)[0] if raw and raw[:5] == b"\0\0\0\0\3" else None
    except Fail:
        return None


def test_change_feed_leads_from_one_state_to_the_other(spark):
    since, until = datetime.datetime(2026, 5, 11), datetime.datetime(2026, 5, 13)
    messages = profiles.decoded_profiles(spark, data_dir("odd")).where("status <> 'rejected'").collect()

    def state(moment):
        newest = {}
        for m in messages:
            account = _key(m["key"])
            if account is None or moment and m["landed_at"] >= moment:
                continue
            place = [(m[c] is not None, m[c]) if m[c] is not None else (False,) for c in ORDER]
            if account not in newest or place > newest[account][0]:
                newest[account] = place, m
        return {account: tuple(m[c] for c in profiles.PROFILE.names) for account, (_, m) in newest.items() if m["status"] == "decoded"}

    for end in (None, until):
        old, new = state(since), state(end)
        feed = profiles.profile_change_feed(spark, data_dir("odd"), until=end and f"{end.isoformat()}Z").collect()
        assert len({r["account_key"] for r in feed}) == len(feed) and {r["change"] for r in feed} == {"insert", "update", "delete"}
        for r in feed:
            account, values = r["account_key"], tuple(r[c] for c in profiles.PROFILE.names)
            if r["change"] == "delete":
                assert old.pop(account) and not any(values)
                continue
            assert (r["change"] == "update") == (account in old)
            if account in old:
                assert r["changed_fields"] == sorted(c for c, a, b in zip(profiles.PROFILE.names, old[account], values) if a != b) != []
            old[account] = values
        assert old == new


def test_signups_meet_profiles_in_whatever_order_they_land(spark, tmp_path):
    signups, known = {}, collections.defaultdict(list)
    for r in spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet").where("value is not null").collect():
        if (account := _key(r["key"])) is not None:
            signups[r["topic"], r["partition"], r["offset"]] = account, r["timestamp"]
    for r in spark.read.parquet(f"{data_dir('odd')}/profile_messages.parquet").where("value is not null").collect():
        known[_key(r["key"])].append(r["timestamp"])
    expected = set()
    for place, (account, at) in signups.items():
        times = sorted(known[account])
        after = times[bisect.bisect_left(times, at):][:1]
        expected.add((*place, account, at, after[0] if after and after[0] - at <= datetime.timedelta(days=1) else None))
    assert any(row[-1] for row in expected)
    got = profiles.signup_profile_join(spark, data_dir("odd")).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected

    # The same tables in files that land late messages first, over two runs.
    root = tmp_path / "tables"
    root.mkdir()
    shutil.copy(f"{data_dir('odd')}/schema_versions.parquet", root)
    for name in ("topic_messages", "profile_messages"):
        log = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        log.repartitionByRange(3, log["timestamp"].desc()).write.parquet(f"{tmp_path}/{name}")
        (root / f"{name}.parquet").mkdir()
    for part in (slice(1), slice(1, None)):
        for name in ("topic_messages", "profile_messages"):
            for file in sorted(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))[part]:
                shutil.copy(tmp_path / name / file, root / f"{name}.parquet")
        got = profiles.signup_profile_join(spark, str(root), work=str(tmp_path / "work"), max_files_per_trigger=1).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_first_event_at_or_after(spark):
    rows = spark.createDataFrame([("a", 0), ("a", 5), ("a", 5), ("a", 31), ("b", 1), ("c", 1)], "k string, t long")
    events = spark.createDataFrame([("a", 5, "y"), ("a", 5, "x"), ("a", 30, "z"), ("b", 99, "w")], "k string, t long, name string")
    got = first_at_or_after(rows, events, ["k"], "t", 10).select("k", "t", F.col("found.t").alias("at"), "found.name").collect()
    assert sorted(map(tuple, got)) == [("a", 0, 5, "x"), ("a", 5, 5, "x"), ("a", 5, 5, "x"), ("a", 31, None, None), ("b", 1, 99, "w"), ("c", 1, None, None)]
