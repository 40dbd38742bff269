"""Finding passages of benchmark items in training documents by winnowing.

Every text is reduced to fingerprints: of each run of consecutive k-gram hashes
the smallest is kept.  Two texts that share a span of ``WINDOW`` words share the
run that covers it, and so its smallest hash, which makes the join of document
and item fingerprints find every such pair.  Each hit is then extended over the
texts' words, which also drops pairs that share only a short span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bitmap import bitmap_of, may_hold
from tidewater.llm.words import ALPHANUMERIC_FOLDED, Words, texts_of, words_of
from tidewater.sources.tables import read_table, stored

#: Words in a row that count as a copy; an item with fewer counts as a whole.
WINDOW = 10
GRAM = 5
RUN = WINDOW - GRAM + 1


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The winnowed k-gram hashes of every text with at least WINDOW words, and the text each is of."""
    values, at = words.windows(GRAM)
    n = len(values) - RUN + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    texts = words.texts()[at]
    smallest = values[:n].copy()
    for k in range(1, RUN):
        np.minimum(smallest, values[k : n + k], out=smallest)
    whole = texts[:n] == texts[RUN - 1 :]
    smallest, texts = smallest[whole], texts[:n][whole]
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (texts[1:] != texts[:-1])
    return smallest[new], texts[new]


def _grouped(values: np.ndarray, texts: np.ndarray, n_texts: int) -> pa.Array:
    """One list of values per text."""
    by = np.argsort(texts, kind="stable")
    bounds = np.searchsorted(texts[by], np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[by].view(np.int64)))


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item: its number of words up to WINDOW, and the fingerprints to look it up by."""
    for batch in batches:
        for row, texts in texts_of(batch["text"]):
            words = words_of(texts, ALPHANUMERIC_FOLDED)
            size = np.minimum(words.counts(), WINDOW)
            values, owners = fingerprints(words)
            for n in range(1, WINDOW):
                whole = np.flatnonzero(size == n)
                if len(whole):
                    short, at = words.windows(n)
                    mine = np.isin(words.texts()[at], whole)
                    values, owners = np.concatenate([values, short[mine]]), np.concatenate([owners, words.texts()[at][mine]])
            rows = batch.slice(row, len(texts))
            yield pa.record_batch({
                "item_id": rows["item_id"], "item_text": rows["text"], "size": pa.array(size.astype(np.int32)),
                "prints": _grouped(values, owners, len(texts)),
            })


def _marked(words: np.ndarray, items: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, list[bool]]:
    """Which words of a document lie in a window of some item, and which items occur."""
    document = Words(words, np.array([0, len(words)]))
    hit, occurs, by_size = np.zeros(len(words) + 1, np.int64), [], {}
    for size, item in items:
        if size not in by_size:
            by_size[size] = document.windows(size)
        values, at = by_size[size]
        found = at[np.isin(values, Words(item, np.array([0, len(item)])).windows(size)[0])]
        np.add.at(hit, found, 1)
        np.add.at(hit, found + size, -1)
        occurs.append(len(found) > 0)
    return np.cumsum(hit)[:-1] > 0, occurs


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact hits of each document over the words of its candidate items."""
    for batch in batches:
        out = []
        for row, texts in texts_of(batch["text"]):
            words = words_of(texts, ALPHANUMERIC_FOLDED)
            for k in range(len(texts)):
                candidates = batch["items"][row + k].as_py()
                _, items = next(texts_of(pa.array([c["item_text"] for c in candidates]), 1 << 62))
                item_words = words_of(items, ALPHANUMERIC_FOLDED)
                spans = [item_words.hashes[a:b] for a, b in zip(item_words.first, item_words.first[1:])]
                hit, occurs = _marked(words.hashes[words.first[k] : words.first[k + 1]], [(c["size"], s) for c, s in zip(candidates, spans)])
                found = sorted({str(c["item_id"]) for c, there in zip(candidates, occurs) if there and c["item_id"] is not None})
                out.append((batch["row_id"][row + k].as_py(), int(hit.sum()), found))
        row_id, n_hit, item_ids = zip(*out) if out else ((), (), ())
        yield pa.record_batch({
            "row_id": pa.array(row_id, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        })


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its words, its words copied from ``benchmark`` (item_id, text), and the items.

    A document's ``n_hit`` words lie in occurrences of WINDOW consecutive item
    words, or of a whole shorter item.  Null and empty texts have no words and no
    hits; items without words are never found; hits of an item without an id count
    but name no item.  Repeated rows are judged each on its own, an empty table on
    either side gives no hits, and other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).alias("text")
    items = stored(
        benchmark.select(F.col("item_id").cast("string"), text).mapInArrow(
            _item_rows, "item_id string, item_text string, size int, prints array<long>"
        ),
        "benchmark-prints",
    )
    prints = items.select("item_id", "item_text", "size", F.explode("prints").alias("print")).distinct()
    bitmap = spark.sparkContext.broadcast(bitmap_of(prints, "print"))
    short_sizes = [r["size"] for r in items.filter(F.col("size").between(1, WINDOW - 1)).select("size").distinct().collect()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in texts_of(batch["text"]):
                words = words_of(texts, ALPHANUMERIC_FOLDED)
                values, owners = fingerprints(words)
                parts = [(values, owners)]
                for size in short_sizes:
                    short, at = words.windows(size)
                    parts.append((short, words.texts()[at]))
                kept = [(v[found], o[found]) for v, o in parts for found in [may_hold(bitmap.value, v)]]
                values, owners = (np.concatenate(x) for x in zip(*kept))
                hit = np.zeros(len(texts), bool)
                hit[owners] = True
                rows = batch.slice(row, len(texts))
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_words": pa.array(words.counts()),
                    "text": rows["text"].take(pa.array(np.arange(len(texts)), mask=~hit)), "prints": _grouped(values, owners, len(texts)),
                })

    scanned = stored(
        docs.select(F.col("doc_id").cast("long"), text)
        .mapInArrow(scan, "doc_id long, n_words long, text string, prints array<long>")
        .withColumn("row_id", F.monotonically_increasing_id()),
        "document-prints",
    )
    hits = scanned.filter("text is not null")
    pairs = (
        hits.select("row_id", F.explode(F.array_distinct("prints")).alias("print"))
        .join(prints, "print")
        .groupBy("row_id")
        .agg(F.collect_set(F.struct("item_id", "item_text", "size")).alias("items"))
    )
    extended = hits.select("row_id", "text").join(pairs, "row_id").mapInArrow(_extend, "row_id long, n_hit long, item_ids array<string>")
    return (
        scanned.select("row_id", "doc_id", "n_words")
        .join(extended, "row_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document, the items as a digest of their ids."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
