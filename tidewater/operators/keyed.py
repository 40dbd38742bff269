"""Per-key time-ordered operators that stay balanced under hot keys.

One message key may send a large share of all messages.  A window
partitioned by key alone would put all of that key's rows into one task, so
the operators here split each key's timeline into fixed time buckets, do the
ordered work inside a (key, bucket) window, and stitch the buckets together
from a per-bucket summary that has one row per bucket, not per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def sessions(df: DataFrame, keys: list[str], ts: str = "timestamp", gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per key: a message joins the current session when it
    comes less than ``gap_minutes`` after the previous one.

    Inside a time bucket as wide as the gap every pair of messages is closer
    than the gap, so a session can only break between buckets.  The log is
    first reduced to (key, bucket) summaries with map-side partial
    aggregation; the ordered scan then runs over buckets, at most one row per
    bucket of a key's timeline, however many messages the key sends.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    b = df.select(*keys, _micros(ts).alias("_t")).withColumn("_b", F.floor(F.col("_t") / gap))
    buckets = b.groupBy(*keys, "_b").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    starts = buckets.withColumn("_new", F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi >= gap), 1).otherwise(0))
    numbered = starts.withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = numbered.groupBy(*keys, "_s").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("messages"))
    return out.select(
        *keys,
        F.timestamp_micros(F.col("_lo")).alias("session_start"),
        F.timestamp_micros(F.col("_hi") + gap).alias("session_end"),
        F.col("messages").cast("bigint").alias("messages"),
    )


def window_counts(df: DataFrame, keys: list[str], ts: str = "timestamp", span_minutes: int = 10) -> DataFrame:
    """For every distinct time of a key's messages, how many of them lie in [ts, ts + span).

    That is the number before the span's end less the number before its start.  Both are
    running sums inside stretches of six spans.  The first span of a stretch also counts in
    the stretch before, whose last spans reach into it, so no window holds more than seven
    spans of one key.  Rows with a NULL key or time are left out.
    """
    span = span_minutes * MICROS_PER_MINUTE
    stretch = 6 * span
    into = F.pmod("_t", F.lit(stretch))
    start = F.col("_t") - into
    held_by = F.when(into < span, F.array(start, start - stretch)).otherwise(F.array(start))
    placed = df.select(*keys, _micros(ts).alias("_t")).dropna().withColumn("_stretch", F.explode(held_by))
    # Dealt by stretch, the messages are counted by time and summed up without moving again.
    times = placed.repartition(*keys, "_stretch").groupBy(*keys, "_stretch", "_t").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*keys, "_stretch").orderBy("_t")
    before_end = F.sum("_n").over(order.rangeBetween(Window.unboundedPreceding, span - 1))
    before_start = F.coalesce(F.sum("_n").over(order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = times.withColumn("count", before_end - before_start).where(F.col("_t") < F.col("_stretch") + stretch)
    return counted.select(*keys, F.timestamp_micros("_t").alias(ts), "count")


def runs(
    df: DataFrame,
    key: str,
    value: str,
    order: list[str],
    ts: str = "timestamp",
    bucket_minutes: int = 1,
) -> DataFrame:
    """Runs of consecutive equal ``value`` per ``key`` in ``order``, numbered
    1, 2, ... with their first timestamp, the next run's first timestamp and
    their message count.

    A blocked scan: runs are found and numbered inside (key, time bucket)
    windows; a per-bucket summary (first and last value, runs started)
    decides whether a bucket's first run continues the previous bucket's
    last run and gives each bucket its run-number offset.  The next run's
    start is found the same way over blocks of run numbers.
    """
    width = bucket_minutes * MICROS_PER_MINUTE
    m = df.select(key, value, *[c for c in order if c not in (key, value)]).withColumn("_b", F.floor(_micros(ts) / width))
    wb = Window.partitionBy(key, "_b").orderBy(*order)
    prev = F.lag(value).over(wb)
    local = m.withColumn("_start", F.when(prev.isNull() | (prev != F.col(value)), 1).otherwise(0))
    local = local.withColumn("_lr", F.sum("_start").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    first_last = local.groupBy(key, "_b").agg(
        F.min_by(F.col(value), F.struct(*order)).alias("_first"),
        F.max_by(F.col(value), F.struct(*order)).alias("_last"),
        F.sum("_start").alias("_starts"),
    )
    wk = Window.partitionBy(key).orderBy("_b")
    summary = first_last.withColumn(
        "_adj", F.when(F.lag("_last").over(wk).eqNullSafe(F.col("_first")), 1).otherwise(0)
    )
    summary = summary.withColumn("_runs", F.col("_starts") - F.col("_adj"))
    summary = summary.withColumn(
        "_base", F.coalesce(F.sum("_runs").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(key, "_b", "_adj", "_base")
    numbered = local.join(summary, [key, "_b"]).withColumn("run_no", F.col("_base") + F.col("_lr") - F.col("_adj"))
    per_run = numbered.groupBy(key, "run_no").agg(
        F.min_by(F.col(value), F.struct(*order)).alias(value),
        F.min(ts).alias("valid_from"),
        F.count(F.lit(1)).alias("messages"),
    )
    block = 4096
    blocked = per_run.withColumn("_rb", F.floor((F.col("run_no") - 1) / block))
    wr = Window.partitionBy(key, "_rb").orderBy("run_no")
    inner = blocked.withColumn("valid_to", F.lead("valid_from").over(wr))
    heads = blocked.where((F.col("run_no") - 1) % block == 0).select(
        key, (F.col("_rb") - 1).alias("_rb"), F.col("valid_from").alias("_next_head")
    )
    out = inner.join(heads, [key, "_rb"], "left").withColumn("valid_to", F.coalesce("valid_to", "_next_head"))
    return out.select(key, F.col("run_no").cast("int").alias("run_no"), value, "valid_from", "valid_to", F.col("messages").cast("bigint"))


def first_at_or_after(rows: DataFrame, events: DataFrame, keys: list[str], at: str, width: int) -> DataFrame:
    """``rows`` with ``found``: of the events of the same ``keys``, the first whose ``at`` is not below the row's.

    ``at`` is an integer column of both; ``found`` is a struct of it and the event's other
    columns, NULL where no event follows.  The search runs inside slots of ``width``, and a
    summary with one row per slot gives the first event of all later ones, so no window
    holds more than one slot of a key.
    """
    event = F.struct(at, *[c for c in events.columns if c not in (at, *keys)])
    marks = events.groupBy(*keys, at).agg(F.min(event).alias("_event"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True).withColumn("_s", F.floor(F.col(at) / width))
    later = Window.partitionBy(*keys).orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, -1)
    slots = both.groupBy(*keys, "_s").agg(F.min("_event").alias("_first")).select(*keys, "_s", F.min("_first").over(later).alias("_later"))
    here = both.withColumn("_here", F.min("_event").over(Window.partitionBy(*keys, "_s").orderBy(F.desc(at)))).where("_row")
    return here.join(slots, [*keys, "_s"]).select(*rows.columns, F.coalesce("_here", "_later").alias("found"))
