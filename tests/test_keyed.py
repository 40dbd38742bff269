"""Bucketed per-key operators against brute-force versions on small made-up rows."""

import datetime as dt
import random

from conftest import data_dir

from tidewater.operators import keyed
from tidewater.operators.components import connected_components
from tidewater.plans import keys

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def _rows(seed=7, keys=("a", "b", "hot"), n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(keys)
        # Clustered times with repeats and exact bucket edges, made up for the test.
        minutes = rnd.choice([0, 10, 29.999, 30, 30.001, 59, 60]) + rnd.randint(0, 600) * rnd.choice([0.5, 3, 17])
        out.append((k, T0 + dt.timedelta(minutes=minutes), i))
    out.append(("solo", T0, 10_000))
    return out


def test_sessions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, timestamp timestamp, offset long")
    got = {(r.k, r.session_start, r.session_end, r.messages) for r in keyed.sessions(df, ["k"], "timestamp", 30).collect()}
    want = set()
    for k in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == k)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < dt.timedelta(minutes=30):
                last, n = t, n + 1
            else:
                want.add((k, start, last + dt.timedelta(minutes=30), n))
                start, last, n = t, t, 1
        want.add((k, start, last + dt.timedelta(minutes=30), n))
    assert got == want


def test_window_counts_match_brute_force(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "k string, timestamp timestamp, offset long")
    got = sorted((r.k, r.timestamp, r["count"]) for r in keyed.window_counts(df, ["k"], "timestamp", 10).collect())
    want = sorted(
        {(k, t, sum(1 for k2, t2, _ in rows if k2 == k and t <= t2 < t + dt.timedelta(minutes=10))) for k, t, _ in rows}
    )
    assert got == want


def test_window_counts_across_stretches_and_without_keys(spark):
    """Made-up times around whole hours, before 1970 too, with repeats and NULLs."""
    hours = [dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1), T0, T0 + dt.timedelta(hours=1)]
    apart = [dt.timedelta(minutes=m, microseconds=u) for m in (-10, -5, 0, 5, 10) for u in (-1, 0, 1)]
    times = [hour + by for hour in hours for by in apart] + hours
    rows = [*(("a", t) for t in times), *((None, t) for t in times), ("a", None)]
    got = keyed.window_counts(spark.createDataFrame(rows, "k string, timestamp timestamp"), ["k"], "timestamp", 10).collect()
    want = {("a", t, sum(t <= other < t + dt.timedelta(minutes=10) for other in times)) for t in times}
    assert sorted(map(tuple, got)) == sorted(want)
    assert keyed.window_counts(spark.createDataFrame([], "k string, timestamp timestamp"), ["k"]).count() == 0


def test_bursts_read_the_messages_once_and_deal_them_by_key_once(spark):
    """One exchange drops repeated deliveries, one deals the messages by key, and one has only the spans with enough of them."""
    plan = keys.signup_burst_detection(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange "), plan.count("Join")) == (1, 3, 0)


def test_runs_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        k = rnd.choice(["x", "y", "hot", "hot"])
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 3000))
        rows.append((k, rnd.choice(["e1", "e2", "e3"]), t, rnd.randint(0, 3), i))
    df = spark.createDataFrame(rows, "msg_key string, email_key string, timestamp timestamp, partition int, offset long")
    got = {
        (r.msg_key, r.run_no, r.email_key, r.valid_from, r.valid_to, r.messages)
        for r in keyed.runs(df, "msg_key", "email_key", ["timestamp", "partition", "offset"], "timestamp", bucket_minutes=60).collect()
    }
    want = set()
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[3], r[4]))
        runs = []
        for r in seq:
            if runs and runs[-1][0] == r[1]:
                runs[-1][2] += 1
            else:
                runs.append([r[1], r[2], 1])
        for i, (e, start, n) in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            want.add((k, i + 1, e, start, nxt, n))
    assert got == want


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (4, 4), (None, 5), *((n, n + 1) for n in range(100, 140))]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {1: 1, 2: 1, 3: 1, 8: 8, 9: 8} | {n: 100 for n in range(100, 141)}
    assert sorted(map(tuple, got)) == sorted(want.items())


def test_only_keys_that_share_an_email_are_searched_for_links(spark, monkeypatch):
    pairs = [("b", "X@a.org"), ("a", "x@a.org "), ("a", "y@a.org"), ("c", "y@a.org"), ("c", "y@a.org"), *((f"k{i}", f"{i}@a.org") for i in range(50))]
    searched = []

    def search(edges):
        searched.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(keys, "_keyed", lambda *args, **kwargs: spark.createDataFrame(pairs, "msg_key string, email string"))
    monkeypatch.setattr(keys, "connected_components", search)
    got = set(map(tuple, keys.linked_account_components(spark, "").collect()))
    assert got == {(k, "a", 3, 2) for k in "abc"} | {(f"k{i}", f"k{i}", 1, 1) for i in range(50)}
    assert searched == [2]
