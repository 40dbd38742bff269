"""Shards of equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie together.  The
places where the order is cut are found before any row moves: each pass counts
the exact bytes below many candidate boundaries and goes on between the two
around each goal, until every cut is close enough.  Only then are the documents
exchanged, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table, stored

#: Keys are hashes from 0 up to this.
KEY_END = 1 << 63
#: Candidate boundaries counted per cut and pass.
PROBES = 1024
#: How far a cut may lie from its goal, as a part of one shard: in general, and to keep equal texts together.
TOLERANCE, GROUP_TOLERANCE = 0.001, 0.01
#: Rows of a shard that get their places in one task, about; a shard has CELLS parts at least.
CELL_ROWS = 1_000_000
CELLS = 64


@dataclass(frozen=True)
class Cut:
    """A boundary: rows from ``key`` on lie above it, and of the rows at ``key`` those from ``tie`` on."""

    key: int
    tie: int = 0

    def at_or_above(self) -> Column:
        key, tie = F.col("key"), F.col("tie")
        return (key > self.key) | ((key == self.key) & (tie >= self.tie))


def _histogram(rows: DataFrame, column: str, spans: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Exact bytes in each of the PROBES parts of every span."""
    cell = F.lit(None)
    for number, (low, high) in enumerate(spans):
        inside = (F.col(column) >= low) & (F.col(column) <= high - 1)
        part = F.floor((F.col(column) - F.lit(low)) / F.lit(_width(low, high)).cast("decimal(20,0)")).cast("int")
        cell = F.when(inside, F.struct(F.lit(number).alias("span"), part.alias("part"))).otherwise(cell)
    counted = rows.select(cell.alias("cell"), "size").filter("cell is not null").groupBy("cell").agg(F.sum("size").alias("bytes"))
    return {(r["cell"]["span"], r["cell"]["part"]): r["bytes"] for r in counted.collect()}


def _width(low: int, high: int) -> int:
    return max(1, -(-(high - low) // PROBES))


def find_boundaries(rows: DataFrame, column: str, goals: list[int], slack: int) -> list[tuple[int, int, int]]:
    """For each goal a value of ``column``, the bytes below it and the bytes at it.

    The bytes below are within ``slack`` of the goal, or the goal lies inside those at the value.
    """
    found: dict[int, tuple[int, int, int]] = {}
    open_spans = {i: (0, KEY_END, 0) for i in range(len(goals))}
    while open_spans:
        spans = sorted({(low, high) for low, high, _ in open_spans.values()})
        bytes_in = _histogram(rows, column, spans)
        for i, (low, high, below) in list(open_spans.items()):
            number, width, part = spans.index((low, high)), _width(low, high), 0
            while part < PROBES - 1 and below + bytes_in.get((number, part), 0) <= goals[i]:
                below += bytes_in.get((number, part), 0)
                part += 1
            inside = bytes_in.get((number, part), 0)
            start, end = low + part * width, min(high, low + (part + 1) * width)
            if goals[i] - below <= slack:
                found[i] = (start, below, 0)
            elif below + inside - goals[i] <= slack:
                found[i] = (end, below + inside, 0)
            elif end - start <= 1:
                found[i] = (start, below, inside)
            else:
                open_spans[i] = (start, end, below)
                continue
            del open_spans[i]
    return [found[i] for i in range(len(goals))]


def find_cuts(rows: DataFrame, shards: int) -> list[Cut]:
    """The boundaries between ``shards`` runs of near equal bytes over rows (key, tie, size).

    Rows of one key stay together unless that would put a cut too far from its goal.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack, group_slack = int(TOLERANCE * total / shards), int(GROUP_TOLERANCE * total / shards)
    goals = [total * i // shards for i in range(1, shards)]
    cuts = []
    for goal, (key, below, inside) in zip(goals, find_boundaries(rows, "key", goals, slack)):
        short, over = goal - below, below + inside - goal
        if not inside or short <= min(over, group_slack):
            cuts.append(Cut(key))
        elif over <= group_slack:
            cuts.append(Cut(key + 1))
        else:
            tie, below, inside = find_boundaries(rows.filter(F.col("key") == key), "tie", [short], slack)[0]
            cuts.append(Cut(key, tie + (below + inside - short < short - below)))
    return cuts


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` (doc_id, text) with ``size`` in bytes plus one, ``shard`` from 0 and ``slot``, its place in the shard.

    Null texts count as empty.  Rows with equal text share a shard, unless they
    are so many that the shards' bytes would differ by more than TOLERANCE.  An
    empty table gives an empty result; other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long"), "text", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"), F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("tie"),
    )
    sizes = stored(keyed.select("key", "tie", "size"), "shard-keys")
    shard = F.lit(0)
    for cut in find_cuts(sizes, shards):
        shard = shard + cut.at_or_above().cast("int")
    cells = max(CELLS, sizes.count() // (shards * CELL_ROWS))
    place = [shard.alias("shard"), F.pmod("tie", F.lit(cells)).alias("cell")]
    in_shard = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*place).groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(in_shard), F.lit(0)).alias("before")
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy("key", "tie")
    return (
        keyed.select("*", *place)
        .withColumn("number", F.row_number().over(in_cell))
        .join(before, ["shard", "cell"])
        .select("doc_id", "text", "size", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place among eight shards of near equal bytes, with a checksum of its text."""
    return shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
