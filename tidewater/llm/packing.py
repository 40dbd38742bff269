"""Packing documents into training sequences with a grouping genetic algorithm.

A plan puts every document of an island into sequences.  Crossover injects whole
well-filled sequences of one plan into another, dissolves the sequences that held
the same documents, and puts what they leave over where it fits best.  Islands
are random shares of the corpus of bounded size; after each epoch an island's
best sequences migrate to the next one as patterns of lengths, which it fills
with documents of its own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.encoding import text_encoder, tokenizer_file
from tidewater.llm.words import texts_of
from tidewater.sources.tables import read_table, stored

SEQUENCE_LENGTH = 4096
ISLAND_PIECES = 4096
EPOCHS, GENERATIONS, PLANS = 2, 12, 6
#: Sequences filled at least so far are good enough to inject, and to leave alone at the end.
WELL_FILLED = 0.995


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces (doc_id, piece, start, length, ids_crc32) of every document's ids, which end with ``end_id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for row, texts in texts_of(batch["text"]):
                ids, first = encoder.encode_all(texts)
                out = []
                for doc_id, a, b in zip(batch["doc_id"].slice(row, len(texts)).to_pylist(), first.tolist(), first[1:].tolist()):
                    whole = np.append(ids[a:b], encoder.dtype.type(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), capacity)):
                        part = whole[start : start + capacity]
                        out.append((doc_id, piece, start, len(part), zlib.crc32(part)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, plan: np.ndarray, loose: np.ndarray, capacity: int) -> np.ndarray:
    """``plan`` with the ``loose`` pieces, longest first, each in the fullest sequence that has room, or a new one."""
    plan = plan.copy()
    fixed = np.ones(len(plan), bool)
    fixed[loose] = False
    used, fill = np.unique(plan[fixed], return_inverse=True)
    free = capacity - np.bincount(fill, lengths[fixed], len(used)).astype(int)
    room = sorted(zip(free.tolist(), used.tolist()))
    new = int(plan.max(initial=-1)) + 1
    for i in loose[np.argsort(-lengths[loose], kind="stable")].tolist():
        length = int(lengths[i])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence, new = capacity, new, new + 1
        plan[i] = sequence
        if left > length:
            insort(room, (left - length, sequence))
    return np.unique(plan, return_inverse=True)[1]


def fitness(lengths: np.ndarray, plan: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then unevenly filled ones, as these are easier to improve."""
    fill = np.bincount(plan, lengths) / capacity
    return -len(fill), float((fill**2).mean())


def crossover(lengths: np.ndarray, plan: np.ndarray, other: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """Half of the well-filled sequences of ``other`` in ``plan``, whose emptiest sequence is dissolved too."""
    good = (np.bincount(other, lengths) >= WELL_FILLED * capacity) & (random.random(other.max() + 1) < 0.5)
    injected = good[other]
    broken = np.zeros(plan.max() + 1, bool)
    broken[plan[injected]] = True
    broken[np.bincount(plan, lengths).argmin()] = True
    child = np.where(injected, plan.max() + 1 + other, plan)
    return best_fit(lengths, child, np.flatnonzero(broken[plan] & ~injected), capacity)


def settle(lengths: np.ndarray, patterns: list[np.ndarray], capacity: int) -> np.ndarray:
    """A plan that follows another island's patterns as far as there are pieces of those lengths."""
    stock = defaultdict(list)
    for i, length in enumerate(lengths.tolist()):
        stock[length].append(i)
    plan = np.full(len(lengths), -1)
    for sequence, pattern in enumerate(patterns):
        taken = [stock[length].pop() for length in pattern if stock[length]]
        if len(taken) == len(pattern):
            plan[taken] = sequence
        else:
            for i in taken:
                stock[int(lengths[i])].append(i)
    return best_fit(lengths, plan, np.flatnonzero(plan < 0), capacity)


def evolve(lengths: np.ndarray, plans: list[np.ndarray], capacity: int, random: np.random.Generator) -> np.ndarray:
    """The best plan after some generations, or the first that no other can beat."""
    least = -(-int(lengths.sum()) // capacity)
    order = np.arange(len(lengths))
    plans = [*plans, best_fit(lengths, np.zeros(len(lengths), int), order, capacity)]
    rank = lambda plan: fitness(lengths, plan, capacity)
    while len(plans) < PLANS and rank(max(plans, key=rank))[0] < -least:
        some = random.random(len(lengths)) < 0.3
        plans.append(best_fit(lengths, plans[-1], np.flatnonzero(some), capacity))
    for _ in range(GENERATIONS):
        plans.sort(key=rank, reverse=True)
        if rank(plans[0])[0] == -least:
            break
        a, b = random.choice(len(plans), 2, replace=False)
        plans[-1] = crossover(lengths, plans[min(a, b)], plans[max(a, b)], capacity, random)
        plans[-2] = crossover(lengths, plans[max(a, b)], plans[min(a, b)], capacity, random)
    return max(plans, key=rank)


def _epoch(pieces: DataFrame, elites: DataFrame, capacity: int) -> DataFrame:
    """Evolves every island (column ``island``) from its last plan and the patterns that have come to it."""

    def run(island: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if island.empty:
            return island
        island = island.sort_values("number", ignore_index=True)
        lengths = island["length"].to_numpy()
        plans = [np.unique(island["sequence"], return_inverse=True)[1]] if (island["sequence"] >= 0).all() else []
        if len(guests):
            plans.append(settle(lengths, guests["pattern"].tolist(), capacity))
        island["sequence"] = evolve(lengths, plans, capacity, np.random.default_rng(int(island["number"][0])))
        return island

    return pieces.groupBy("island").cogroup(elites.groupBy("island")).applyInPandas(run, pieces.schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, end_id: int = 1) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): its ids' place in the document and in a sequence.

    Only documents longer than ``capacity`` ids are cut.  A null or empty text is
    one piece that holds ``end_id``; repeated rows are packed each on its own; an
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    cut = cut_documents(docs, tokenizer, capacity, end_id).withColumn("number", F.monotonically_increasing_id())
    pieces = stored(cut.withColumn("sequence", F.lit(-1).cast("long")), "pieces")
    whole = pieces.filter(F.col("length") == capacity).withColumn("island", F.lit(-1).cast("long")).withColumn("sequence", F.col("number"))
    rest = pieces.filter(F.col("length") < capacity)
    islands = max(1, -(-rest.count() // ISLAND_PIECES))
    rest = rest.withColumn("island", F.pmod(F.xxhash64("number"), F.lit(islands)))
    elites = spark.createDataFrame([], "island long, pattern array<long>")
    fill = lambda df: df.groupBy("island", "sequence").agg(F.sum("length").alias("filled"), F.collect_list("length").alias("pattern"))
    for _ in range(EPOCHS):
        rest = stored(_epoch(rest, elites, capacity), "packed-islands")
        good = fill(rest).filter(F.col("filled") >= WELL_FILLED * capacity)
        elites = good.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "pattern")
    loose = fill(rest).filter(F.col("filled") < WELL_FILLED * capacity).select("island", "sequence")
    last = rest.join(loose, ["island", "sequence"]).select(rest.columns)
    groups = max(1, -(-last.count() // ISLAND_PIECES))
    last = last.withColumn("island", F.pmod(F.xxhash64("number"), F.lit(groups))).withColumn("sequence", F.lit(-1).cast("long"))
    last = _epoch(last, elites.limit(0), capacity)
    parts = [whole, rest.join(loose, ["island", "sequence"], "left_anti").select(whole.columns), last.select(whole.columns)]
    keyed = [p.withColumn("sequence_id", F.xxhash64(F.lit(n), "island", "sequence")) for n, p in enumerate(parts)]
    return _with_offsets(keyed[0].union(keyed[1]).union(keyed[2]))


def _with_offsets(placed: DataFrame) -> DataFrame:
    """The places inside each sequence, which holds at most as many pieces as ids."""
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of at most 4096 ids as can be found."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
