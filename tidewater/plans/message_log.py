"""Jobs over the landed message log that need no value decoding.

Every job takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import wire
from tidewater.operators import messages as M
from tidewater.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def strip_wire_header(spark: SparkSession, root: str) -> DataFrame:
    """Every message's bare Avro payload: the value without its 5 header bytes."""
    log = _log(spark, root).select("topic", "partition", "offset", wire.strip_header("value").alias("payload"))
    return M.distinct_messages(log)


def message_dedup_by_offset(spark: SparkSession, root: str) -> DataFrame:
    """One row per (topic, partition, offset) with its envelope and copy count."""
    log = _log(spark, root).select(*M.ENVELOPE, "headers")
    out = M.with_copies(log)
    return out.select(*M.ENVELOPE, "headers", "copies")


def partition_traffic_stats(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per topic partition: deliveries, messages, tombstones, bytes,
    offset and time ranges, and the partition's share of its topic.

    Deliveries are counted in the same pass that folds copies, so the log is
    shuffled once, on the message identity, with only small columns.
    """
    log = _log(spark, root).select("topic", "partition", "offset", "timestamp", F.octet_length("value").alias("size"))
    per_msg = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.first("timestamp").alias("timestamp"), F.first("size").alias("size")
    )
    parts = per_msg.groupBy("topic", "partition").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("size").isNull()).alias("tombstones"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return parts.withColumn("share", share.cast("double"))


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each topic partition's offset sequence."""
    return M.offset_gaps(_log(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages over an hour behind the newest timestamp seen earlier in their partition."""
    log = M.distinct_messages(_log(spark, root).select("topic", "partition", "offset", "timestamp"))
    return M.late_messages(log, 3600)


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records a producer sent more than once: identical content at several offsets."""
    log = _log(spark, root).select("topic", "partition", "offset", "key", "value", "timestamp", "headers")
    return M.retry_duplicates(log)


def signups_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Non-tombstone messages per topic in tumbling one-hour event-time windows."""
    log = _log(spark, root).where(F.col("value").isNotNull()).select("topic", "partition", "offset", "timestamp")
    msgs = M.distinct_messages(log)
    start = M.hour_start(F.col("timestamp"))
    out = msgs.groupBy("topic", start.alias("window_start")).agg(F.count(F.lit(1)).alias("signups"))
    return out.select(
        "topic", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "signups"
    )


def _header_id_if_magic() -> F.Column:
    v = F.col("value")
    return F.when(wire.has_magic(v), wire.header_schema_id(v))


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic, UTC day and header schema id (NULL when unframed)."""
    log = _log(spark, root).select(
        "topic", "partition", "offset", M.utc_day(F.col("timestamp")).alias("day"), _header_id_if_magic().alias("schema_id")
    )
    msgs = M.distinct_messages(log)
    return msgs.groupBy("topic", "day", "schema_id").agg(F.count(F.lit(1)).alias("messages"))


def signup_rollup_cube(spark: SparkSession, root: str) -> DataFrame:
    """Message counts over every grouping of (topic, schema_id, day), with a
    bit mask of the rolled-up dimensions (4 topic, 2 schema_id, 1 day)."""
    log = _log(spark, root).select(
        "topic", "partition", "offset", M.utc_day(F.col("timestamp")).alias("day"), _header_id_if_magic().alias("schema_id")
    )
    finest = M.distinct_messages(log).groupBy("topic", "schema_id", "day").agg(F.count(F.lit(1)).alias("n"))
    out = finest.cube("topic", "schema_id", "day").agg(
        F.grouping_id("topic", "schema_id", "day").cast("int").alias("grouping_id"), F.sum("n").alias("messages")
    )
    return out.select("topic", "schema_id", "day", "grouping_id", "messages")


def value_size_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value size per topic,
    and the exact maximum, from one pass of mergeable quantile sketches."""
    log = _log(spark, root).where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.octet_length("value").alias("size")
    )
    msgs = M.distinct_messages(log)
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    out = msgs.groupBy("topic").agg(q.alias("q"), F.max("size").alias("max_bytes"))
    return out.select(
        "topic",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_bytes").cast("bigint").alias("max_bytes"),
    )


def partition_stratified_sample(spark: SparkSession, root: str, k: int = 5, seed: int | None = None) -> DataFrame:
    """k random distinct messages of every topic partition (all when fewer).

    Each message draws a random priority; the k smallest per partition win.
    The seed is drawn per run unless given.
    A per-partition top-k keeps only k candidates per task before the
    shuffle, so a hot partition never gathers its messages in one place.
    Only the winners' values are read.
    """
    log = _log(spark, root).select("topic", "partition", "offset", "timestamp", "value")
    msgs = log.select("topic", "partition", "offset").distinct()
    if seed is None:
        seed = random.getrandbits(62)
    # A seeded hash of the identity is a random priority that stays the same
    # when a lost task is recomputed.
    ranked = msgs.withColumn("_p", F.xxhash64("topic", "partition", "offset", F.lit(seed)))
    w = Window.partitionBy("topic", "partition").orderBy("_p", "offset")
    drawn = ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_p", "_r")
    return M.distinct_messages(log.join(drawn, ["topic", "partition", "offset"]))


def topic_batch_scan(
    spark: SparkSession,
    root: str,
    topic: str = "account-requests",
    ranges: dict[int, tuple[int | None, int | None]] | None = None,
) -> DataFrame:
    """A bounded read of one topic: messages whose offset lies in its
    partition's [start, end) range (default: the whole partition)."""
    log = _log(spark, root).where(F.col("topic") == topic)
    if ranges:
        conds = None
        for part, (lo, hi) in ranges.items():
            c = F.col("partition") == part
            if lo is not None:
                c = c & (F.col("offset") >= lo)
            if hi is not None:
                c = c & (F.col("offset") < hi)
            conds = c if conds is None else conds | c
        others = ~F.col("partition").isin(list(ranges))
        log = log.where(conds | others)
    return M.distinct_messages(log.select(*M.ENVELOPE))


# DuckDB SQL, over views named after the input tables, stating
# what the jobs above return; the tests compare each job with it.

STRIP_WIRE_HEADER_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL
            WHEN octet_length(value) <= 5 THEN ''::BLOB
            ELSE value[6:] END AS payload
FROM topic_messages
"""

SIGNUPS_PER_HOUR_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages WHERE value IS NOT NULL)
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS signups
FROM m GROUP BY ALL
"""

PARTITION_TRAFFIC_STATS_SQL = """
WITH d AS (SELECT topic, "partition", count(*) AS deliveries FROM topic_messages GROUP BY ALL),
m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length(value) AS size FROM topic_messages),
p AS (SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE size IS NULL) AS tombstones,
             coalesce(sum(size), 0)::BIGINT AS value_bytes, min("offset") AS min_offset, max("offset") AS max_offset,
             min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM m GROUP BY ALL)
SELECT p.topic, p."partition", d.deliveries, messages, tombstones, value_bytes, min_offset, max_offset, first_ts, last_ts,
       messages / sum(messages) OVER (PARTITION BY p.topic) AS share
FROM p JOIN d USING (topic, "partition")
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

LATE_MESSAGE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts FROM m)
SELECT topic, "partition", "offset", "timestamp", max_prior_ts,
       floor((epoch_us(max_prior_ts) - epoch_us("timestamp")) / 1000000)::BIGINT AS lateness_seconds
FROM p WHERE epoch_us(max_prior_ts) - epoch_us("timestamp") > 3600000000
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", headers FROM topic_messages)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM m GROUP BY topic, "partition", key, value, "timestamp", headers HAVING count(*) >= 2
"""

SCHEMA_VERSION_MIX_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CASE WHEN octet_length(value) >= 5 AND value[1:1] = '\\x00'::BLOB
            THEN (('x' || hex(value[2:5]))::BIT::BIGINT)::INTEGER END AS schema_id,
       count(*) AS messages
FROM m GROUP BY ALL
"""

SIGNUP_ROLLUP_CUBE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages),
d AS (SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
             CASE WHEN octet_length(value) >= 5 AND value[1:1] = '\\x00'::BLOB
                  THEN (('x' || hex(value[2:5]))::BIT::BIGINT)::INTEGER END AS schema_id FROM m)
SELECT topic, schema_id, day, CAST(GROUPING(topic, schema_id, day) AS INTEGER) AS grouping_id, count(*) AS messages
FROM d GROUP BY CUBE (topic, schema_id, day)
"""
