"""Reports on messages, keys and signups, recounted by plain Python over tables with odd rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from plain_avro import decode
from plain_log import messages, schemas

from tidewater.plans import decoded, keys, message_log

HOUR = dt.timedelta(hours=1)
PINNED = 17


@pytest.fixture(scope="module")
def log(spark):
    return messages(spark)


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def readable(log):
    return [m for m in log if m.status == "decoded"]


def with_email(log):
    return [m for m in readable(log) if m.email is not None]


def domain(m):
    return m.email.rpartition("@")[2] if "@" in m.email else ""


def hour(m):
    return m.timestamp.replace(minute=0, second=0, microsecond=0)


def span(group):
    times = [m.timestamp for m in group]
    return min(times), max(times)


def key_activity_summary(log):
    for place, group in grouped([m for m in log if m.name is not None], lambda m: (m.topic, m.name)).items():
        yield *place, len(group), *span(group), sum(m.value is None for m in group), len({m.email for m in group} - {None})


def latest_value_per_key(log):
    newest = {(m.partition, m.name): m for m in log if m.topic == "account-requests" and m.name is not None}
    return [(*place, m.offset, m.value, m.timestamp) for place, m in newest.items() if m.value is not None]


def top_message_keys(log):
    counts = Counter(m.name for m in log if m.name is not None)
    best = sorted(counts.items(), key=lambda item: (-item[1], item[0].encode()))[:10]
    return [(rank, name, count, count / len(log)) for rank, (name, count) in enumerate(best, 1)]


def key_partition_consistency(log):
    for place, group in grouped([m for m in log if m.name is not None], lambda m: (m.topic, m.name)).items():
        counts = Counter(m.partition for m in group)
        if len(counts) > 1:
            yield *place, len(counts), len(group), min(counts, key=lambda p: (-counts[p], p))


def message_dedup_by_offset(log):
    return [(m.key, m.value, *m.place, m.timestamp, m.row["timestampType"], m.row["headers"], m.copies) for m in log]


def topic_batch_scan(log):
    return [(m.key, m.value, *m.place, m.timestamp, m.row["timestampType"]) for m in log if m.topic == "account-requests"]


def decode_with_version(log, schema):
    for m in log:
        if m.topic == "partner-signups":
            user = decode(schema, m.value and m.value[5:]) or {}
            yield m.partition, m.offset, *(user.get(name) for name in ("firstName", "email", "lastName"))


def silent_swap_audit(log, schema):
    names = ("email", "firstName", "lastName")
    for m in readable(log):
        pinned = decode(schema, m.value[5:])
        if m.topic == "partner-signups" and pinned and any(pinned[n] != m.user.get(n) for n in names):
            yield m.partition, m.offset, m.schema_id, pinned["email"], m.user.get("email")


def decode_failure_rate_hourly(log):
    for place, group in grouped(log, lambda m: (m.topic, hour(m))).items():
        good, empty = (sum(m.status == s for m in group) for s in ("decoded", "tombstone"))
        bad = len(group) - good - empty
        yield *place, len(group), good, empty, bad, bad / len(group)


def signups_sliding_window(log):
    quarter = lambda m: hour(m) + m.timestamp.minute // 15 * dt.timedelta(minutes=15)
    counts = Counter((m.topic, quarter(m) - back * dt.timedelta(minutes=15)) for m in readable(log) for back in range(4))
    return [(topic, start, start + HOUR, count) for (topic, start), count in counts.items()]


def age_band_counts(log):
    ages = [m.user["age"] for m in readable(log) if "age" in m.user]
    return Counter(None if age is None else age // 10 * 10 for age in ages).items()


def country_signup_counts(log):
    return Counter(m.user["country"].strip().upper() for m in readable(log) if m.topic == "partner-signups" and "country" in m.user).items()


def email_domain_counts(log):
    return [(name, len(group), len({m.email for m in group})) for name, group in grouped(with_email(log), domain).items()]


def duplicate_signup_emails(log):
    for email, group in grouped(with_email(log), lambda m: m.email).items():
        if len(group) > 1:
            yield email, len(group), len({m.name for m in group} - {None}), *span(group)


def top_domains_per_day(log):
    for day, group in grouped(with_email(log), lambda m: m.timestamp.date()).items():
        counts = Counter(map(domain, group))
        for rank, name in enumerate(sorted(counts, key=lambda d: (-counts[d], d.encode()))[:3], 1):
            yield day, rank, name, counts[name]


REPORTS = [
    (keys.key_activity_summary, key_activity_summary), (keys.latest_value_per_key, latest_value_per_key), (keys.top_message_keys, top_message_keys),
    (keys.key_partition_consistency, key_partition_consistency), (message_log.message_dedup_by_offset, message_dedup_by_offset),
    (message_log.topic_batch_scan, topic_batch_scan), (decoded.decode_with_version, decode_with_version), (decoded.silent_swap_audit, silent_swap_audit),
    (decoded.decode_failure_rate_hourly, decode_failure_rate_hourly), (decoded.signups_sliding_window, signups_sliding_window),
    (decoded.age_band_counts, age_band_counts), (decoded.country_signup_counts, country_signup_counts), (decoded.email_domain_counts, email_domain_counts),
    (decoded.duplicate_signup_emails, duplicate_signup_emails), (decoded.top_domains_per_day, top_domains_per_day),
]


def bag(found):
    return Counter(repr(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)) for row in found)


@pytest.mark.parametrize("job,recount", REPORTS, ids=lambda f: f.__name__)
def test_report_equals_a_recount(spark, log, job, recount):
    pinned = [schemas(spark)[PINNED]] if recount in (decode_with_version, silent_swap_audit) else []
    expected = bag(recount(log, *pinned))
    assert expected and bag(job(spark, data_dir("odd")).collect()) == expected


def test_bounded_scan_reads_each_partition_in_its_range(spark, log):
    ranges = {0: (5, 20), 1: (None, 7), 2: (9, 9), 3: (30, None)}
    got = message_log.topic_batch_scan(spark, data_dir("odd"), ranges=ranges).collect()
    inside = lambda m: (ranges.get(m.partition, (None,))[0] or 0) <= m.offset < ((ranges.get(m.partition) or (0, None))[1] or 1 << 62)
    expected = sorted((m.partition, m.offset) for m in log if m.topic == "account-requests" and inside(m))
    assert sorted((r["partition"], r["offset"]) for r in got) == expected
    assert {p for p, _ in expected} >= {0, 1, 3} and 2 not in {p for p, _ in expected}


def test_heavy_keys_and_their_shares(spark, log):
    totals, counts = Counter(m.topic for m in log), Counter((m.topic, m.name) for m in log if m.name is not None)
    shares = {place: count / totals[place[0]] for place, count in counts.items()}
    got = {(r["topic"], r["msg_key"]): r["approx_share"] for r in keys.heavy_hitter_keys_approx(spark, data_dir("odd")).collect()}
    assert {place for place, share in shares.items() if share >= 0.01} <= got.keys()
    assert got and all(shares[place] >= 0.005 and abs(shares[place] - share) <= 0.001 for place, share in got.items())


def test_value_sizes_lie_near_their_rank(spark, log):
    sizes = grouped([m for m in log if m.value is not None], lambda m: m.topic)
    got = message_log.value_size_percentiles(spark, data_dir("odd")).collect()
    assert {r["topic"] for r in got} == sizes.keys()
    for r in got:
        lengths = [len(m.value) for m in sizes[r["topic"]]]
        assert r["max_bytes"] == max(lengths)
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert r[name] in lengths
            assert sum(n <= r[name] for n in lengths) / len(lengths) >= share - 0.01
            assert sum(n < r[name] for n in lengths) / len(lengths) <= share + 0.01


def test_distinct_emails_are_estimated_within_three_percent(spark, log):
    emails = {topic: len({m.email for m in group}) for topic, group in grouped(with_email(log), lambda m: m.topic).items()}
    got = dict(map(tuple, decoded.distinct_emails_approx(spark, data_dir("odd")).collect()))
    assert got.keys() == emails.keys() and all(abs(got[t] / emails[t] - 1) <= 0.03 for t in emails)


def test_sample_draws_five_real_messages_of_every_partition(spark, log):
    real = {m.place: (m.timestamp, m.value) for m in log}
    sizes, draws = Counter(place[:2] for place in real), []
    for seed in (1, 2):
        drawn = message_log.partition_stratified_sample(spark, data_dir("odd"), seed=seed).collect()
        draws.append({tuple(r)[:3] for r in drawn})
        assert len(draws[-1]) == len(drawn) and Counter(p[:2] for p in draws[-1]) == {p: min(5, n) for p, n in sizes.items()}
        assert all(real[tuple(r)[:3]] == (r["timestamp"], r["value"] and bytes(r["value"])) for r in drawn)
    assert draws[0] != draws[1]
