"""Jobs that write tables, topics and registries, recounted by plain Python over tables with odd rows."""

import datetime as dt
import json
import uuid
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from plain_avro import Fail, encode_string, read
from plain_log import messages, normal, outcome, rows

from tidewater.plans import lake, landing, profiles, publish, registry_jobs, streams
from tidewater.streaming import sinks

USER = ("email", "firstName", "lastName")
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def log(spark):
    return messages(spark)


def plain(row):
    return tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)


def bag(found):
    return Counter(repr(plain(row)) for row in found)


def landed_places(spark):
    return {(r["_topic"], r["_partition"], r["_offset"]) for r in rows(spark, "landed_users")}


def test_newest_signup_of_an_email_wins(spark, log):
    landed, best = landed_places(spark), {}
    candidates = [
        ((1, m.timestamp, m.partition, m.offset), m.email, *(m.user.get(c) for c in USER), m.partition, m.offset, True)
        for m in log if m.topic == "account-requests" and m.status == "decoded" and m.place not in landed
    ] + [((0, r["_ingested_at"], r["_offset"]), normal(r["email"]), *(r[c] for c in USER), r["_partition"], r["_offset"], False) for r in rows(spark, "landed_users")]
    for order, email, *values in candidates:
        if email is not None and (email not in best or order > best[email][0]):
            best[email] = order, values
    got = {r["email_key"]: list(r)[1:] for r in landing.email_upsert_merge(spark, data_dir("odd")).collect()}
    assert got == {email: values for email, (_, values) in best.items()}
    assert {values[-1] for values in got.values()} == {True, False}


def test_every_null_row_gets_the_cause_in_its_message(spark, log):
    by_place = {m.place: m for m in log}
    expected = []
    for r in rows(spark, "landed_users"):
        if all(r[c] is None for c in USER):
            m = by_place.get((r["_topic"], r["_partition"], r["_offset"]))
            cause = "no_message" if m is None else "schema_mismatch" if m.status == "decoded" else m.status
            expected.append((r["_partition"], r["_offset"], m and m.schema_id, cause))
    assert expected and bag(landing.null_row_diagnosis(spark, data_dir("odd")).collect()) == bag(expected)


def test_select_shows_twenty_rows_of_the_table(spark):
    held, got = Counter(tuple(r[c] for c in USER) for r in rows(spark, "landed_users")), Counter(map(tuple, lake.user_table_select(spark, data_dir("odd")).collect()))
    assert sum(got.values()) == 20 and got <= held


def test_widened_table_keeps_its_rows_and_replaces_the_view(spark, log):
    spark.range(1).createOrReplaceTempView("people")
    landed = landed_places(spark)
    expected = [(*(r[c] for c in USER), None, r["_topic"], r["_partition"], r["_offset"]) for r in rows(spark, "landed_users")]
    expected += [(*(m.user.get(c) for c in (*USER, "age")), *m.place) for m in log if m.topic == "account-requests" and m.status == "decoded" and m.place not in landed]
    got = landing.table_merge_schema(spark, data_dir("odd"), view="people").collect()
    assert bag(got) == bag(expected) and any(r["age"] is not None for r in got)
    assert spark.table("people").where("age is not null").count() == sum(r["age"] is not None for r in got)


def test_published_requests_and_their_messages(spark, log):
    subjects, ends, partitions = {r["subject"] for r in rows(spark, "schema_versions")}, {}, defaultdict(set)
    for m in log:
        ends[m.topic, m.partition] = m.offset
        partitions[m.topic].add(m.partition)
    requests = {r["request_id"]: r for r in rows(spark, "publish_requests")}
    counts, by_key = Counter(), {}
    published = publish.signup_bulk_publish(spark, data_dir("odd")).orderBy("request_id").collect()
    assert len(published) == len(requests)
    for r in published:
        request = requests[r["request_id"]]
        result = outcome(request, subjects)
        counts[request["topic"], result] += 1
        if result != "published":
            assert tuple(r)[1:] == (request["topic"], "rejected", result, *[None] * 5)
            continue
        place, record = (r["topic"], r["partition"]), json.loads(request["json"])
        ends[place] = ends[place] + 1
        assert r["offset"] == ends[place] and r["partition"] in partitions[r["topic"]]
        assert r["key"] == request["key"] if request["key"] else uuid.UUID(r["key"]).version == 4
        assert by_key.setdefault((r["topic"], r["key"]), r["partition"]) == r["partition"]
        assert bytes.fromhex(r["value_hex"]) == b"\0\0\0\0\x0b" + b"".join(encode_string(record[c]) for c in USER)
        assert bytes.fromhex(r["key_hex"]) == b"\0\0\0\0\3" + encode_string(r["key"])
    summary = publish.publish_rejection_summary(spark, data_dir("odd")).collect()
    assert {(r["topic"], r["outcome"]): r["requests"] for r in summary} == counts and len(counts) > 4


def test_dead_letters_are_numbered_by_source(spark, log):
    ends, expected = Counter(), []
    for m in log:
        if m.status not in ("decoded", "tombstone"):
            expected.append((f"{m.topic}-dlq", 0, ends[m.topic], *m.place, m.status, m.key, m.value))
            ends[m.topic] += 1
    assert len(ends) == 2 and bag(streams.dead_letter_republish(spark, data_dir("odd")).collect()) == bag(expected)


def test_hours_are_counted_once_the_watermark_has_passed(spark, log):
    signups = [m for m in log if m.value is not None]
    watermark = max(m.timestamp for m in signups) - HOUR
    counts = Counter((m.topic, m.timestamp.replace(minute=0, second=0, microsecond=0)) for m in signups)
    expected = {(topic, start, start + HOUR, count) for (topic, start), count in counts.items() if start + HOUR <= watermark}
    assert set(map(tuple, streams.watermarked_hourly_counts(spark, data_dir("odd")).collect())) == expected


def test_registering_a_schema(spark):
    versions = [r for r in rows(spark, "schema_versions") if r["subject"] == "account-requests-value"]
    before = {(r["version"], r["schema_id"], r["deleted"]) for r in versions}
    register = lambda text=None: {tuple(r)[1:] for r in registry_jobs.schema_register(spark, data_dir("odd"), schema_text=text).collect()}
    known, next_version = {(*v, False) for v in before}, max(v for v, _, _ in before) + 1
    highest = max(r["schema_id"] for r in rows(spark, "schema_versions"))
    assert register() == known | {(next_version, 23, False, True)}, "another subject has this schema under id 23"
    assert register('"double"') == known | {(next_version, highest + 1, False, True)}
    live = next(r for r in versions if not r["deleted"])
    assert register(json.dumps(json.loads(live["schema_str"]), indent=3, sort_keys=True)) == known


def account(raw):
    try:
        return read({"type": "string"}, bytes(raw), 5)[0] if raw and raw[:5] == b"\0\0\0\0\3" else None
    except Fail:
        return None


@pytest.fixture(scope="module")
def newest_profiles(spark):
    """The deciding profile message of every account, and the accounts with a readable one."""
    newest, readable = {}, set()
    for m in profiles.decoded_profiles(spark, data_dir("odd")).where("status <> 'rejected'").collect():
        name = account(m["key"])
        order = [(m[c] is not None, m[c]) if m[c] is not None else (False,) for c in profiles.NEWEST]
        if name is not None and (name not in newest or order > newest[name][0]):
            newest[name] = order, m
        if name is not None and m["value"] is not None:
            readable.add(name)
    return {name: m for name, (_, m) in newest.items()}, readable


def test_profile_table_has_the_newest_profile_of_live_accounts(spark, newest_profiles):
    names = profiles.PROFILE.names
    expected = [(name, *(m[c] for c in names)) for name, m in newest_profiles[0].items() if m["status"] == "decoded"]
    assert bag(profiles.profile_table_sync(spark, data_dir("odd")).collect()) == bag(expected)


def test_rows_of_deleted_accounts_are_erased(spark, log, newest_profiles):
    deleted = {name for name, m in newest_profiles[0].items() if m["value"] is None}
    erased = {m.place for m in log if m.name in deleted}
    users = rows(spark, "landed_users")
    expected = [r for r in users if (r["_topic"], r["_partition"], r["_offset"]) not in erased]
    assert 0 < len(expected) < len(users) and bag(profiles.deleted_account_erasure(spark, data_dir("odd")).collect()) == bag(expected)


def test_account_table_joins_signups_profiles_and_reviews(spark, log, newest_profiles):
    newest, readable = newest_profiles
    signups, reviews = defaultdict(list), {}
    for m in log:
        if m.name is not None and m.status == "decoded":
            signups[m.name].append(m)
    for r in rows(spark, "account_reviews"):
        order = r["reviewed_at"], r["review_id"]
        if r["verdict"] is not None and (r["msg_key"] not in reviews or order > reviews[r["msg_key"]][0]):
            reviews[r["msg_key"]] = order, r["verdict"].strip().lower()
    expected = []
    for name in signups.keys() | readable:
        mine, profile = signups.get(name, []), newest[name] if name in readable else None
        last = max(mine, key=lambda m: (m.timestamp, m.place), default=None)
        addresses = profile["addresses"] if profile else None
        expected.append((
            name, len(mine), min((m.timestamp for m in mine), default=None), last and last.user.get("email"), profile and profile["plan"],
            None if addresses is None else len(addresses), reviews.get(name, (None, None))[1],
        ))
    assert bag(profiles.account_table_build(spark, data_dir("odd")).collect()) == bag(expected)


def test_landing_delays_per_hour(spark):
    landed = defaultdict(list)
    for r in rows(spark, "profile_messages"):
        landed[r["topic"], r["partition"], r["offset"]].append(r)
    delays = defaultdict(list)
    for (topic, *_), copies in landed.items():
        at = min(r["landed_at"] for r in copies)
        delays[topic, at.replace(minute=0, second=0, microsecond=0)].append((at - min(r["timestamp"] for r in copies)) // dt.timedelta(microseconds=1))
    got = profiles.landing_delay_hourly(spark, data_dir("odd")).collect()
    assert {(r["topic"], r["landed_hour"]): (r["messages"], r["max_us"]) for r in got} == {place: (len(d), max(d)) for place, d in delays.items()}
    for r in got:
        hour = delays[r["topic"], r["landed_hour"]]
        for share, found in ((0.5, r["p50_us"]), (0.99, r["p99_us"])):
            assert found in hour and sum(d <= found for d in hour) >= (share - 0.01) * len(hour) and sum(d < found for d in hour) <= (share + 0.01) * len(hour)


def test_throughput_runs_ingest_every_message(spark, log):
    got = profiles.stream_ingest_throughput(spark, data_dir("odd"), files=6, per_batch=(2, 6)).orderBy("files_per_batch").collect()
    count = sum(m.topic == "account-requests" for m in log)
    assert [tuple(r)[:3] for r in got] == [(2, 3, count), (6, 1, count)]
    assert all(r["seconds"] > 0 and r["rows_per_second"] == pytest.approx(count / r["seconds"]) for r in got)


def test_a_batch_is_kept_only_where_the_table_has_rows_to_compare(spark, tmp_path, monkeypatch):
    """The same file landed twice: the second batch repeats every message of the first."""
    for name, times in (("topic_messages", 2), ("schema_versions", 1)):
        for _ in range(times):
            spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    kept, only_new = [], sinks.only_new

    def watched(spark, batch, *args):
        kept.append(batch.storageLevel.useMemory)
        return only_new(spark, batch, *args)

    monkeypatch.setattr(sinks, "only_new", watched)
    users = streams.ingest(spark, str(tmp_path), f"{tmp_path}/users", max_files_per_trigger=1)
    assert kept == [False, True]
    messages = spark.read.parquet(f"{tmp_path}/topic_messages.parquet").where("topic = 'account-requests'").select("partition", "offset").distinct()
    assert users.count() == users.select("_partition", "_offset").distinct().count() == messages.count() > 0
