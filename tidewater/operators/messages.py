"""Operators over the landed message log (the envelope of a topic source).

A message is identified by (topic, partition, offset).  The log can hold
repeated deliveries of a message; those rows are equal in every column, so
deduplicating on the identity keeps the message whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTITY = ["topic", "partition", "offset"]
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Offsets per block in the blocked prefix scans below; a block is the unit of
# work of one window partition, so it bounds task size whatever the skew.
OFFSET_BLOCK = 1 << 16


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message identity.

    Repeated deliveries of a message are equal in every column, and every
    column here is computed from the row alone, so a distinct over all
    columns is deduplication by (topic, partition, offset).  It plans as a
    hash aggregate with map-side combining, whatever the column types.
    Project to the needed columns first so the shuffle carries only those.
    """
    return df.distinct()


def hour_start(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def with_copies(df: DataFrame) -> DataFrame:
    """One row per message identity with ``copies``, the number of deliveries."""
    # Copies are equal in every column, so grouping on all of them groups by
    # identity and keeps a hash aggregate (a count buffer is fixed-width).
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Holes in each (topic, partition) offset sequence.

    Works on blocks of offsets so that no window partition holds more than a
    block, however few partitions a topic has: first the consecutive pairs
    inside each block, then the pairs that straddle block boundaries, found
    from the per-block minimum and maximum (a small table).
    """
    offs = messages.select("topic", "partition", "offset").distinct()
    offs = offs.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = offs.withColumn("next", F.lead("offset").over(w)).where(F.col("next").isNotNull())
    bounds = offs.groupBy("topic", "partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("block")
    across = bounds.withColumn("next", F.lead("lo").over(wb)).where(F.col("next").isNotNull()).select(
        "topic", "partition", F.col("hi").alias("offset"), "next"
    )
    pairs = inner.select("topic", "partition", "offset", "next").unionByName(across)
    return pairs.where(F.col("next") - F.col("offset") > 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("missing"),
    )


def late_messages(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages more than ``threshold_seconds`` behind the newest earlier timestamp
    of their partition.

    The running maximum over offsets is a blocked prefix scan: a running
    maximum inside each block of offsets, plus the maximum of all earlier
    blocks from a small per-block summary.  No window partition grows with
    the partition's size.
    """
    m = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "block", F.floor(F.col("offset") / OFFSET_BLOCK)
    )
    w = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = m.withColumn("local_prior", F.max("timestamp").over(w))
    blocks = m.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_max"))
    wb = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("carry", F.max("block_max").over(wb)).drop("block_max")
    joined = local.join(carry, ["topic", "partition", "block"], "left")
    prior = F.greatest(F.col("local_prior"), F.col("carry"))
    lateness = F.unix_micros(F.col("max_prior_ts")) - F.unix_micros(F.col("timestamp"))
    return (
        joined.withColumn("max_prior_ts", prior)
        .where(lateness > threshold_seconds * 1_000_000)
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            "max_prior_ts",
            F.floor(lateness / 1_000_000).cast("bigint").alias("lateness_seconds"),
        )
    )


def retry_duplicates(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages of one partition equal in key, value,
    timestamp and headers (list order kept, NULL equal to NULL), with their
    offset range.

    One shuffle on a SHA-256 of the content: repeated deliveries of one offset fold
    into the same group, and the distinct offsets are counted there.
    """
    part = lambda c: F.coalesce(F.hex(c), F.lit("-"))
    headers = F.array_join(F.transform("headers", lambda h: F.concat_ws("=", part(F.encode(h["key"], "UTF-8")), part(h["value"]))), ",")
    content = F.sha2(F.concat_ws(";", part(F.col("key")), part(F.col("value")), F.coalesce(headers, F.lit("none"))), 256)
    grouped = messages.groupBy("topic", "partition", "timestamp", content.alias("content")).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("copies"),
    )
    return grouped.where(F.col("copies") >= 2).select("topic", "partition", "first_offset", "last_offset", "copies")
