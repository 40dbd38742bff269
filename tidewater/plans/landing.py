"""Jobs over the user table that an ingest run landed: reconciliation,
diagnosis of failed decodes, upserts by email and schema widening.

``landed_users`` carries lineage columns (_topic, _partition, _offset) naming
the message each row came from; joins to the message log go through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import messages as M
from tidewater.operators.decoding import decode_by_header
from tidewater.operators.tables import append_merging_schema, copy_table
from tidewater.plans.decoded import email_key
from tidewater.sources.registry import load_registry
from tidewater.sources.tables import fresh_dir, read_table

LINEAGE = ["_topic", "_partition", "_offset"]
USER_FIELDS = ["email", "firstName", "lastName"]


def ingest_reconciliation(spark: SparkSession, root: str, topic: str = "account-requests") -> DataFrame:
    """Per partition: messages, landed, repeated rows, high water, missing,
    pending and orphan offsets of the user table against its topic."""
    msgs = read_table(spark, root, "topic_messages").where(F.col("topic") == topic).select("partition", "offset").distinct()
    landed_rows = read_table(spark, root, "landed_users").where(F.col("_topic") == topic).select(
        F.col("_partition").alias("partition"), F.col("_offset").alias("offset")
    )
    landed = landed_rows.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("rows"))
    hw = landed.groupBy("partition").agg(F.max("offset").alias("high_water"))
    both = msgs.withColumn("is_msg", F.lit(True)).join(landed, ["partition", "offset"], "full_outer").join(hw, "partition", "left")
    is_msg = F.coalesce(F.col("is_msg"), F.lit(False))
    is_landed = F.col("rows").isNotNull()
    below = F.col("high_water").isNotNull() & (F.col("offset") <= F.col("high_water"))
    return both.groupBy("partition").agg(
        F.count_if(is_msg).alias("messages"),
        F.count_if(is_msg & is_landed).alias("landed_messages"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("replayed_rows"),
        F.max("high_water").alias("high_water"),
        F.count_if(is_msg & ~is_landed & below).alias("missing_below"),
        F.count_if(is_msg & ~below).alias("pending_above"),
        F.count_if(is_landed & ~is_msg).alias("orphans"),
    )


def null_row_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Every all-NULL row of the user table with the cause found in its source message."""
    reg = load_registry(read_table(spark, root, "schema_versions"))
    landed = read_table(spark, root, "landed_users")
    nulls = landed.where(F.col("email").isNull() & F.col("firstName").isNull() & F.col("lastName").isNull()).select(*LINEAGE)
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "value")
    log = log.join(
        nulls.select(F.col("_topic").alias("topic"), F.col("_partition").alias("partition"), F.col("_offset").alias("offset")).distinct(),
        ["topic", "partition", "offset"],
        "left_semi",
    )
    dec = decode_by_header(log, reg, fields={}).select("topic", "partition", "offset", "schema_id", "status", "reason").distinct()
    joined = nulls.join(
        dec,
        (F.col("_topic") == F.col("topic")) & (F.col("_partition") == F.col("partition")) & (F.col("_offset") == F.col("offset")),
        "left",
    )
    cause = (
        F.when(F.col("status").isNull(), "no_message")
        .when(F.col("status") == "tombstone", "tombstone")
        .when(F.col("status") == "rejected", F.col("reason"))
        .otherwise("schema_mismatch")
    )
    return joined.select("_partition", "_offset", F.col("schema_id").alias("header_schema_id"), cause.alias("cause"))


def _new_messages(spark: SparkSession, root: str, topic: str, keep: list[str]) -> DataFrame:
    """Decoded messages of ``topic`` that no landed_users row names."""
    reg = load_registry(read_table(spark, root, "schema_versions"))
    landed = read_table(spark, root, "landed_users").select(
        F.col("_topic").alias("topic"), F.col("_partition").alias("partition"), F.col("_offset").alias("offset")
    )
    log = read_table(spark, root, "topic_messages").where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    fresh = log.join(landed, ["topic", "partition", "offset"], "left_anti")
    dec = decode_by_header(fresh, reg)
    return M.distinct_messages(dec.where(F.col("status") == "decoded").select("topic", "partition", "offset", *keep))


def email_upsert_merge(spark: SparkSession, root: str, topic: str = "account-requests") -> DataFrame:
    """Merge newly decoded signups into the user table keyed by normalised email.

    Per email key the newest new message wins (timestamp, partition, offset);
    with none, the newest landed row (_ingested_at, _offset).  The merged
    table is written in one job to a fresh folder and read back, so a rerun
    over the same input gives the same table.
    """
    new = _new_messages(spark, root, topic, ["timestamp", *USER_FIELDS]).where(F.col("email").isNotNull())
    new_rows = new.select(
        email_key(F.col("email")).alias("email_key"), *USER_FIELDS,
        F.col("partition").alias("_partition"), F.col("offset").alias("_offset"),
        F.lit(1).alias("_src"), F.unix_micros("timestamp").alias("_t"),
    )
    old = read_table(spark, root, "landed_users").where(F.col("email").isNotNull()).select(
        email_key(F.col("email")).alias("email_key"), *USER_FIELDS, "_partition", "_offset",
        F.lit(0).alias("_src"), F.unix_micros("_ingested_at").alias("_t"),
    )
    rank = F.struct("_src", "_t", F.when(F.col("_src") == 1, F.col("_partition")).otherwise(F.lit(0)), "_offset", "_partition")
    both = new_rows.unionByName(old)
    win = both.groupBy("email_key").agg(F.max_by(F.struct(*USER_FIELDS, "_partition", "_offset", "_src"), rank).alias("w"))
    merged = win.select(
        "email_key", *[F.col(f"w.{c}").alias(c) for c in USER_FIELDS],
        F.col("w._partition").alias("_partition"), F.col("w._offset").alias("_offset"),
        (F.col("w._src") == 1).alias("from_stream"),
    )
    path = fresh_dir(spark, "users-by-email")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def table_merge_schema(spark: SparkSession, root: str, topic: str = "account-requests", view: str = "user_table") -> DataFrame:
    """Append decoded messages carrying ``age`` to a copy of the user table,
    widening its schema so older rows read NULL for the new column.

    The temporary view ``view`` is replaced by one with the new column."""
    target = copy_table(spark, read_table(spark, root, "landed_users"), fresh_dir(spark, "user-table"))
    new = _new_messages(spark, root, topic, [*USER_FIELDS, "age"]).select(
        *USER_FIELDS, "age", F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.col("offset").alias("_offset")
    )
    table = append_merging_schema(spark, target, new, view)
    return table.select(*USER_FIELDS, "age", *LINEAGE)


# DuckDB SQL of the jobs above, over views named after the input tables.

INGEST_RECONCILIATION_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset" FROM topic_messages WHERE topic = 'account-requests'),
l AS (SELECT _partition AS "partition", _offset AS "offset", count(*) AS n FROM landed_users
      WHERE _topic = 'account-requests' GROUP BY ALL),
h AS (SELECT "partition", max("offset") AS high_water FROM l GROUP BY ALL),
parts AS (SELECT "partition" FROM m UNION SELECT "partition" FROM l)
SELECT p."partition",
  (SELECT count(*) FROM m WHERE m."partition" = p."partition") AS messages,
  (SELECT count(*) FROM m JOIN l USING ("partition", "offset") WHERE m."partition" = p."partition") AS landed_messages,
  (SELECT coalesce(sum(n - 1), 0) FROM l WHERE l."partition" = p."partition")::BIGINT AS replayed_rows,
  h.high_water,
  (SELECT count(*) FROM m WHERE m."partition" = p."partition" AND m."offset" <= h.high_water
     AND NOT EXISTS (SELECT 1 FROM l WHERE l."partition" = m."partition" AND l."offset" = m."offset")) AS missing_below,
  (SELECT count(*) FROM m WHERE m."partition" = p."partition" AND (h.high_water IS NULL OR m."offset" > h.high_water)) AS pending_above,
  (SELECT count(*) FROM l WHERE l."partition" = p."partition"
     AND NOT EXISTS (SELECT 1 FROM m WHERE m."partition" = l."partition" AND m."offset" = l."offset")) AS orphans
FROM parts p LEFT JOIN h USING ("partition")
"""
