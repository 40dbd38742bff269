"""Consumer-group positions: the commit log, lag, resets, and consuming.

A group's position in a topic partition is the ``next_offset`` of its latest
commit (ties to the higher offset).  Commit logs are small next to the
message log: one row per commit, not per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import messages as M
from tidewater.operators.decoding import decode_by_header, decode_key
from tidewater.sources.registry import load_registry
from tidewater.sources.tables import fresh_dir, read_table, stored
from tidewater.streaming.sinks import path_exists

TRIPLE = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s current commit: latest committed_at,
    ties to the higher next_offset; with the number of distinct commits."""
    distinct = commits.select(*TRIPLE, "next_offset", "committed_at", "metadata").distinct()
    best = F.max(F.struct("committed_at", "next_offset")).alias("best")
    return distinct.groupBy(*TRIPLE).agg(best, F.count(F.lit(1)).alias("commits")).select(
        *TRIPLE, F.col("best.next_offset").alias("next_offset"), F.col("best.committed_at").alias("committed_at"), "commits"
    )


def _partitions(log: DataFrame) -> DataFrame:
    return log.select("topic", "partition").distinct()


def committed_offsets_latest(spark: SparkSession, root: str) -> DataFrame:
    """The commit log reduced to each group's current position per topic
    partition, flagging partitions the topic does not have."""
    cur = latest_commits(read_table(spark, root, "offset_commits"))
    parts = _partitions(read_table(spark, root, "topic_messages")).withColumn("known_partition", F.lit(True))
    out = cur.join(parts, ["topic", "partition"], "left")
    return out.select(*TRIPLE, "next_offset", "committed_at", "commits", F.coalesce("known_partition", F.lit(False)).alias("known_partition"))


def consumer_group_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per group and topic partition: committed offset, end offset and the
    number of messages at or above the committed offset.

    The positions of all groups cut a partition into stretches.  Messages are
    counted per stretch in one scan of the log, and a group's lag is the sum of the
    stretches from its position on.
    """
    cur = latest_commits(read_table(spark, root, "offset_commits")).select(*TRIPLE, F.col("next_offset").alias("committed_offset"))
    marks = cur.groupBy("topic", "partition").agg(F.collect_set("committed_offset").alias("marks"))
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset").distinct()
    stretch = F.size(F.filter("marks", lambda mark: mark <= F.col("offset"))).alias("stretch")
    counted = log.join(marks, ["topic", "partition"]).groupBy("topic", "partition", stretch).agg(F.count("*").alias("n"), F.max("offset").alias("last"))
    lag = F.sum(F.when(F.col("last") >= F.col("committed_offset"), F.col("n")).otherwise(0))
    return cur.join(counted, ["topic", "partition"]).groupBy(*TRIPLE, "committed_offset").agg(
        (F.max("last") + 1).alias("end_offset"), lag.alias("lag_messages")
    )


def offset_reset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards on a topic partition."""
    commits = read_table(spark, root, "offset_commits").select(*TRIPLE, "committed_at", "next_offset").distinct()
    w = Window.partitionBy(*TRIPLE).orderBy("committed_at", "next_offset")
    prev = commits.withColumn("previous_offset", F.lag("next_offset").over(w))
    back = prev.where(F.col("next_offset") < F.col("previous_offset"))
    return back.select(*TRIPLE, "committed_at", "previous_offset", "next_offset", (F.col("previous_offset") - F.col("next_offset")).alias("rewound"))


def _commits(spark: SparkSession, root: str, commit_log: str | None) -> DataFrame:
    """The exported commits and those that this module's jobs have added to ``commit_log``."""
    commits = read_table(spark, root, "offset_commits").select(*TRIPLE, "next_offset", "committed_at", "metadata")
    if commit_log is None or not path_exists(spark, commit_log):
        return commits
    return commits.unionByName(spark.read.schema(commits.schema).parquet(commit_log))


def unseen(spark: SparkSession, root: str, group: str, topic: str, commit_log: str | None = None) -> DataFrame:
    """Log rows of ``topic`` at or above the group's position in their partition.

    A partition without commits is read from its start.  Positions are one per
    partition, so they go into the filter itself, which the scan uses to skip data.
    """
    log = read_table(spark, root, "topic_messages").where(F.col("topic") == topic)
    mine = _commits(spark, root, commit_log).where((F.col("group_id") == group) & (F.col("topic") == topic))
    positions = {r["partition"]: r["next_offset"] for r in latest_commits(mine).select("partition", "next_offset").collect()}
    if not positions:
        return log
    wanted = ~F.col("partition").isin(list(positions))
    for partition, position in positions.items():
        wanted = wanted | ((F.col("partition") == partition) & (F.col("offset") >= position))
    return log.where(wanted)


def consume(spark: SparkSession, root: str, group: str, topic: str, commit_log: str | None = None) -> DataFrame:
    """Every message of ``topic`` the group has not yet seen, once."""
    rows = unseen(spark, root, group, topic, commit_log)
    return M.distinct_messages(rows.select("partition", "offset", "key", "value", "timestamp"))


def commits_for(consumed: DataFrame, group: str, topic: str) -> DataFrame:
    """The commits that advance a group past consumed messages: per returned
    partition, the highest returned offset + 1."""
    return consumed.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset",
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"),
    )


def group_consume(spark: SparkSession, root: str, group: str = "crm-sync", topic: str = "account-requests", commit_log: str | None = None) -> DataFrame:
    """Return every message the group has not seen on the topic, then commit past them.

    Commits are appended to ``commit_log`` and count from the next call with the
    same one on; by default they go to a fresh folder under the shared root.
    """
    unread = consume(spark, root, group, topic, commit_log)
    result = stored(unread.select("partition", "offset", "key", "value", "timestamp"), "consumed")
    commits_for(result, group, topic).write.mode("append").parquet(commit_log or fresh_dir(spark, "offset-commits"))
    return result


def group_poll_one(spark: SparkSession, root: str, group: str = "default-consumer-group", topic: str = "account-requests", commit_log: str | None = None) -> DataFrame:
    """Poll one message for the group from where it left off, decode key and value
    by their own schema ids, and commit past it when the poll succeeded.

    Pass the same ``commit_log`` again to get the next message.
    """
    reg = load_registry(read_table(spark, root, "schema_versions"))
    first = unseen(spark, root, group, topic, commit_log).select("partition", "offset", "key", "value").orderBy("partition", "offset").limit(1)
    dec = decode_key(decode_by_header(first, reg, fields={f: T.StringType() for f in ("email", "firstName", "lastName")}), reg)
    ok = (F.col("status") == "decoded") & (F.col("key").isNull() | (F.col("key_format") == "avro"))
    result = stored(dec.where(ok).select("partition", "offset", "msg_key", "email", "firstName", "lastName"), "polled")
    commits_for(result, group, topic).write.mode("append").parquet(commit_log or fresh_dir(spark, "offset-commits"))
    return result


# DuckDB SQL of the jobs above, over views named after the input tables.

COMMITTED_OFFSETS_LATEST_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn,
             count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits FROM c),
p AS (SELECT DISTINCT topic, "partition" FROM topic_messages)
SELECT group_id, r.topic, r."partition", next_offset, committed_at, commits, p.topic IS NOT NULL AS known_partition
FROM r LEFT JOIN p ON r.topic = p.topic AND r."partition" = p."partition" WHERE rn = 1
"""

CONSUMER_GROUP_LAG_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn
           FROM offset_commits),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
SELECT group_id, r.topic, r."partition", r.next_offset AS committed_offset,
       (SELECT max("offset") + 1 FROM m WHERE m.topic = r.topic AND m."partition" = r."partition") AS end_offset,
       (SELECT count(*) FROM m WHERE m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= r.next_offset) AS lag_messages
FROM r WHERE rn = 1 AND EXISTS (SELECT 1 FROM m WHERE m.topic = r.topic AND m."partition" = r."partition")
"""

OFFSET_RESET_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM offset_commits),
l AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset) AS previous_offset FROM c)
SELECT group_id, topic, "partition", committed_at, previous_offset, next_offset, previous_offset - next_offset AS rewound
FROM l WHERE next_offset < previous_offset
"""
