"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``least``, the smallest of ``a`` and all its ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every end of ``edges`` (a, b); a component is named by its smallest node.

    Each round links the larger neighbours of every node to its smallest one, then
    the smaller ones, which ends in stars after a number of rounds that grows with
    the logarithm of the graph, not with its diameter.  Edges with a null end and
    loops are ignored, so a node that has only those is not listed.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a is not null and b is not null and a <> b").distinct(),
        "component-links",
    )
    last = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        last = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger)
        links = stored(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "component-links",
        )
