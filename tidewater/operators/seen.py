"""The messages that a stream has handled, remembered as ranges of offsets.

The memory follows the gaps between handled messages, not their number, and files may
land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.messages import IDENTITY

#: Handled offsets of a topic partition, both ends included.
RANGES = "topic string, partition int, first long, last long"
PLACE = ["topic", "partition"]

#: Offsets that are compared with each other's ranges in one group.
BLOCK = 1 << 12


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``messages`` whose offset lies in none of ``ranges``.

    Only the part of the ranges between a partition's lowest and highest message is looked at.
    """
    spans = messages.groupBy(*PLACE).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = ranges.join(spans, PLACE).where("last >= low and first <= high").select(*PLACE, F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
    blocks = F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK)))
    placed = messages.withColumn("_block", F.floor(F.col("offset") / BLOCK)).alias("m")
    inside = [F.col(f"m.{c}") == F.col(f"r.{c}") for c in (*PLACE, "_block")]
    return placed.join(near.withColumn("_block", blocks).alias("r"), [*inside, F.col("m.offset").between(F.col("r.first"), F.col("r.last"))], "left_anti").drop("_block")


def with_seen(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """``ranges`` with the offsets of ``messages``; ranges that touch or overlap become one."""
    offsets = messages.select(*IDENTITY).distinct().withColumn("_block", F.floor(F.col("offset") / BLOCK))
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*PLACE, "_block").orderBy("offset"))
    runs = offsets.withColumn("_run", run).groupBy(*PLACE, "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    order = Window.partitionBy(*PLACE).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    every = ranges.unionByName(runs.select(*PLACE, "first", "last")).withColumn("_new", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
    return every.withColumn("_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*PLACE, "_group").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ).drop("_group")
