"""Jobs over message keys: activity, heavy hitters, partitioning, compaction,
sessions, bursts, email history and linked accounts.

Aggregations by key use map-side partial aggregation, so a key that sends a
large share of all messages is combined inside each task before the shuffle.
Ordered per-key work goes through the bucketed operators of
``tidewater.operators.keyed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import keyed
from tidewater.operators.components import connected_components
from tidewater.operators.decoding import decode_key
from tidewater.plans.decoded import decoded_log, email_key
from tidewater.sources.registry import load_registry
from tidewater.sources.tables import read_table, stored


def _keyed(spark: SparkSession, root: str, keep: list[str], topic: str | None = None, decoded_email: bool = False) -> DataFrame:
    where = F.col("msg_key").isNotNull()
    if decoded_email:
        where = where & (F.col("status") == "decoded") & F.col("email").isNotNull()
    return decoded_log(spark, root, ["msg_key"] + keep, keys=True, topic=topic, where=where)


def key_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (topic, key): messages, first and last time, tombstones and distinct emails."""
    df = decoded_log(spark, root, ["msg_key", "timestamp", "status", "email"], keys=True, where=F.col("msg_key").isNotNull())
    ek = F.when((F.col("status") == "decoded") & F.col("email").isNotNull(), email_key(F.col("email")))
    return df.groupBy("topic", "msg_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("status") == "tombstone").alias("tombstones"),
        F.count_distinct(ek).alias("distinct_emails"),
    )


def heavy_hitter_keys_approx(
    spark: SparkSession, root: str, threshold: float = 0.0075, max_items: int = 10000, top: int = 400
) -> DataFrame:
    """Keys carrying about one percent or more of a topic's messages, from
    bounded-memory frequent-item sketches.

    The sketch keeps ``max_items`` counters per topic, so counts are
    estimated within a small fraction of the topic's messages; keys whose
    estimated share reaches ``threshold`` (between the half-percent and
    one-percent marks) are reported.  NULL and unframed keys count in the
    topic total but are never candidates.
    """
    df = decoded_log(spark, root, ["msg_key"], keys=True)
    agg = df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(msg_key, {int(top)}, {int(max_items)})").alias("top"),
    )
    items = agg.select("topic", "total", F.explode("top").alias("t"))
    share = (F.col("t.count") / F.col("total")).cast("double")
    return items.where(F.col("t.item").isNotNull() & (share >= threshold)).select(
        "topic", F.col("t.item").alias("msg_key"), share.alias("approx_share")
    )


def top_message_keys(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten keys sending the most messages over all topics, with their share."""
    df = decoded_log(spark, root, ["msg_key"], keys=True)
    counts = df.groupBy("msg_key").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages")).scalar()
    ranked = counts.where(F.col("msg_key").isNotNull()).orderBy(F.col("messages").desc(), F.col("msg_key")).limit(top)
    w = Window.orderBy(F.col("messages").desc(), F.col("msg_key"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "msg_key",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def key_partition_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen in more than one partition of a topic, with their main partition."""
    df = _keyed(spark, root, [])
    per = df.groupBy("topic", "msg_key", "partition").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("topic", "msg_key").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("messages"),
        F.max(F.struct(F.col("n"), (-F.col("partition")).alias("neg"))).alias("best"),
    )
    return out.where(F.col("partitions") >= 2).select(
        "topic", "msg_key", "partitions", F.col("messages").cast("bigint"), (-F.col("best.neg")).cast("int").alias("main_partition")
    )


def latest_value_per_key(spark: SparkSession, root: str, topic: str = "account-requests") -> DataFrame:
    """Log compaction of one topic: the newest message per (partition, key),
    dropping pairs whose newest message is a tombstone."""
    log = read_table(spark, root, "topic_messages").where(F.col("topic") == topic).select("partition", "offset", "key", "value", "timestamp")
    df = decode_key(log, load_registry(read_table(spark, root, "schema_versions"))).where("msg_key is not null")
    newest = df.groupBy("partition", "msg_key").agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("m"))
    return newest.where(F.col("m.value").isNotNull()).select(
        "partition", "msg_key", F.col("m.offset").alias("offset"), F.col("m.value").alias("value"), F.col("m.timestamp").alias("timestamp")
    )


def signup_sessions_per_key(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions of every (topic, key), split by 30 minutes of silence."""
    df = _keyed(spark, root, ["timestamp"])
    return keyed.sessions(df, ["topic", "msg_key"], "timestamp", gap_minutes)


def signup_burst_detection(spark: SparkSession, root: str, span_minutes: int = 10, min_messages: int = 5) -> DataFrame:
    """Keys sending five or more messages within some ten-minute span, with the
    peak count and the earliest start reaching it."""
    df = _keyed(spark, root, ["timestamp"])
    counts = keyed.window_counts(df, ["topic", "msg_key"], "timestamp", span_minutes)
    best = counts.where(F.col("count") >= min_messages).groupBy("topic", "msg_key").agg(
        F.max(F.struct(F.col("count"), (-F.unix_micros("timestamp")).alias("neg"))).alias("b")
    )
    return best.select(
        "topic", "msg_key", F.col("b.count").cast("bigint").alias("peak"), F.timestamp_micros(-F.col("b.neg")).alias("burst_start")
    )


def key_email_history(spark: SparkSession, root: str, topic: str = "account-requests") -> DataFrame:
    """Slowly changing history of the email each key used: one row per unbroken run."""
    df = _keyed(spark, root, ["timestamp", "email"], topic=topic, decoded_email=True)
    df = df.withColumn("email_key", email_key(F.col("email")))
    return keyed.runs(df, "msg_key", "email_key", ["timestamp", "partition", "offset"], "timestamp")


def linked_account_components(spark: SparkSession, root: str) -> DataFrame:
    """Keys linked transitively through shared emails, one row per key with its
    cluster (least key) and the cluster's key and email counts."""
    df = _keyed(spark, root, ["email"], decoded_email=True)
    edges = stored(df.select("msg_key", email_key(F.col("email")).alias("email_key")).distinct(), "key-emails")
    # Each email links its keys to the least of them, so only keys that share one take part in the search.
    emails = edges.groupBy("email_key").agg(F.min("msg_key").alias("least"), F.max("msg_key").alias("most"))
    shared = edges.join(emails.where("least < most"), "email_key").where("msg_key > least")
    linked = connected_components(shared.select(F.col("msg_key").alias("a"), F.col("least").alias("b")))
    keys = (
        edges.select("msg_key").distinct()
        .join(linked.withColumnRenamed("node", "msg_key"), "msg_key", "left")
        .join(emails.groupBy(F.col("least").alias("msg_key")).agg(F.count(F.lit(1)).alias("emails")), "msg_key", "left")
        .select("msg_key", F.coalesce("component", "msg_key").alias("component_id"), "emails")
    )
    sizes = keys.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_keys"), F.sum("emails").alias("component_emails"))
    return keys.join(sizes, "component_id").select("msg_key", "component_id", "component_keys", "component_emails")
