"""Near copies by an exact Jaccard join on word shingles, found by equal parts of their sets.

Hashing deals the shingles of a document into parts, by the same rule for all documents of
about its size.  Similar sets differ in few shingles, each of which changes one part, so
with more parts than that some are equal.  An equal part of several shingles is rare among
unrelated texts however large the corpus is, while any single shingle gets frequent.

Documents with an equal part are connected into small clusters, inside which every pair is
compared exactly.  Each links with the first one of its part, so no task writes all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bitmap import bitmap_of, may_hold
from tidewater.llm.words import BLANK_SEPARATED_FOLDED, Texts, mixed, texts_of, words_of
from tidewater.operators.components import connected_components
from tidewater.sources.tables import read_table, stored

SHINGLE = 5
SIMILAR_PERCENT = 80
#: Sizes of documents that are dealt into equally many parts differ by less than this percentage, or the least similar sizes' one.
SIZE_STEP = 250
#: The fewest shingles of a part that connects documents, and how often others are tried where a document has too few such parts.
PART_SHINGLES, TRIES = 2, 3
#: Equal sets are told by a signature of so many bits; a second one, made with this seed, shows where different sets share it.
SIGNATURE_BITS, CHECK_SEED = 64, 0x5DEECE66D
#: Limits of a block of documents that one task compares with another.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 20, 1024


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text and the text of each; a text of fewer words has one, all its words."""
    words = words_of(texts, BLANK_SEPARATED_FOLDED)
    values, at = words.windows(size)
    owners, counts = [words.texts()[at]], words.counts()
    values = [values]
    for n in range(1, size):
        if (counts == n).any():
            short, at = words.windows(n)
            mine = counts[words.texts()[at]] == n
            values.append(short[mine])
            owners.append(words.texts()[at][mine])
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], owners[new]


def signatures(values: np.ndarray, owners: np.ndarray, n_texts: int, bits: int, seed: int = 0) -> np.ndarray:
    """One value of ``bits`` bits per text that equal shingle sets share."""
    total = np.zeros(n_texts, np.uint64)
    np.add.at(total, owners, mixed(values ^ np.uint64(seed)))
    return (mixed(total) >> np.uint64(64 - bits)).view(np.int64)


def _count_shingles(size: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's set size and signature."""
        for batch in batches:
            for row, texts in texts_of(batch["text"]):
                values, owners = shingle_sets(texts, size)
                n = len(texts)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, n), "n_shingles": pa.array(np.bincount(owners, minlength=n)),
                    "signature": pa.array(signatures(values, owners, n, bits)), "check": pa.array(signatures(values, owners, n, 64, CHECK_SEED)),
                })

    return count


def size_classes(largest: int, percent: int) -> np.ndarray:
    """The least size of every class up to the one after ``largest``; similar sets are in one class or in neighbouring ones."""
    bounds, step = [1], max(SIZE_STEP, -(-10000 // percent))
    while bounds[-1] <= largest:
        bounds.append(-(-bounds[-1] * step // 100))
    return np.array([0, *bounds, -(-bounds[-1] * step // 100)])


def shared_parts(values: np.ndarray, owners: np.ndarray, n_texts: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and the text of each, such that any two similar texts with different sets have a token in common.

    Of the parts with enough shingles a text gives the largest ones, one more than the
    shingles in which a similar text may differ.  Of two similar texts, the one whose parts
    end first in that order so has one that is equal in the other, and given there too.  A text with too
    few such parts also takes part in the next try, and after the last one gives single
    shingles, as many as similar texts can't all lack.
    """
    sizes = np.bincount(owners, minlength=n_texts)
    bounds = size_classes(int(sizes.max(initial=0)), percent)
    apart = lambda a, b: (100 - percent) * (a + b) // (100 + percent)
    tokens, texts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for lower in (0, 1):
        # Texts meet in the class of the smaller one: each in its own, then as the larger one in the class below.
        own = np.searchsorted(bounds, sizes, "right") - 1
        level = np.maximum(own - lower, 0)
        partner = bounds[own] - 1 if lower else sizes * 100 // percent
        need = apart(sizes, partner) + 1
        todo = (need > 1) & (sizes > 0) & (100 * partner >= percent * sizes)
        top = bounds[level + 1] - 1
        parts = (13 * (apart(top, top * 100 // percent) + 1) + 9) // 10
        for attempt in range(TRIES):
            inside = todo[owners]
            shingles, owner = mixed(values[inside] + np.uint64(attempt + 1)), owners[inside]
            if not len(owner):
                break
            count = np.where(todo, parts, 0)
            first = np.cumsum(count) - count
            place = first[owner] + (shingles % parts[owner].astype(np.uint64)).astype(np.int64)
            held = np.bincount(place, minlength=count.sum())
            content = np.zeros(len(held), np.uint64)
            np.add.at(content, place, mixed(shingles))
            usable = np.flatnonzero(held >= PART_SHINGLES)
            text = np.repeat(np.arange(n_texts), count)[usable]
            n_usable = np.bincount(text, minlength=n_texts)
            usable = usable[np.lexsort((-held[usable], text))]
            given = np.arange(len(text)) - (np.cumsum(n_usable) - n_usable)[text] < need[text]
            tokens.append(mixed(content[usable[given]] + level[text[given]].astype(np.uint64)))
            texts.append(text[given])
            todo &= n_usable < need
        inside = todo[owners]
        shingles, owner = mixed(values[inside]), owners[inside]
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        count = np.where(todo, sizes, 0)
        given = np.arange(len(owner)) - (np.cumsum(count) - count)[owner] <= (sizes + -percent * sizes // 100)[owner]
        tokens.append(mixed(shingles[given] + level[owner[given]].astype(np.uint64)))
        texts.append(owner[given])
    return np.concatenate(tokens), np.concatenate(texts)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the first document of every token to its others, from rows sorted by token and signature."""
    last, head = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        token, document = np.concatenate([last, batch["token"].to_numpy()]), np.concatenate([head, batch["signature"].to_numpy()])
        if not len(token):
            continue
        new = np.ones(len(token), bool)
        new[1:] = token[1:] != token[:-1]
        first = document[np.maximum.accumulate(np.where(new, np.arange(len(token)), 0))]
        last, head = token[-1:], first[-1:]
        linked = first != document
        yield pa.record_batch({"a": pa.array(first[linked]), "b": pa.array(document[linked])})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owners, column = owners[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    width = 2048
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (low, low + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owners[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _compare_within(percent: int):
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Exact links in one pair of blocks: per document how many documents it is linked with here, and its local component."""
        _, first, second = (k.as_py() for k in key)
        table = table.sort_by([("signature", "ascending")])
        signature, block = table["signature"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets)
        similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        if first != second:
            similar &= block[:, None] != block[None, :]
        np.fill_diagonal(similar, False)
        label = np.arange(len(sets))
        while True:
            least = np.minimum(label, np.where(similar, label[None, :], len(sets)).min(axis=1, initial=len(sets)))
            least = least[least]
            if (least == label).all():
                break
            label = least
        return pa.table({"signature": signature, "root": signature[label], "n_links": similar @ table["copies"].to_numpy()})

    return compare


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its shingles, its component and its number of links.

    Documents link when the intersection of their sets of ``shingle``-word shingles
    is at least ``percent`` of the union.  ``component_id`` is the smallest doc_id
    that links lead to, the own one included; ``n_links`` counts linked rows.  A null
    or blank text has no shingles and no links; repeated rows link with each other;
    an empty table gives an empty result; other columns are ignored.
    """
    spark, bits = docs.sparkSession, SIGNATURE_BITS
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    documents = stored(rows.mapInArrow(_count_shingles(shingle, bits), "doc_id long, n_shingles long, signature long, check long"), "shingle-counts")

    def emit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in texts_of(batch["text"]):
                values, owners = shingle_sets(texts, shingle)
                signature = signatures(values, owners, len(texts), bits)
                fresh = np.zeros(len(texts), bool)
                fresh[np.unique(signature, return_index=True)[1]] = True
                fresh = fresh[owners]
                tokens, owners = shared_parts(values[fresh], owners[fresh], len(texts), percent)
                yield pa.record_batch({"token": pa.array(tokens.view(np.int64)), "signature": pa.array(signature[owners])})

    links = (
        rows.select("text").mapInArrow(emit_parts, "token long, signature long")
        .repartition("token").sortWithinPartitions("token", "signature")
        .mapInArrow(_links, "a long, b long")
    )
    clusters = stored(connected_components(links).select(F.col("node").alias("signature"), F.col("component").alias("cluster")), "similar-clusters")
    wanted = spark.sparkContext.broadcast(bitmap_of(clusters.select("signature"), "signature"))

    def fetch_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in texts_of(batch["text"]):
                values, owners = shingle_sets(texts, shingle)
                signature = signatures(values, owners, len(texts), bits)
                bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
                first = np.unique(signature, return_index=True)[1]
                first = first[may_hold(wanted.value, signature[first].view(np.uint64))]
                sets = [values[bounds[i] : bounds[i + 1]].tobytes() for i in first]
                yield pa.record_batch({"signature": pa.array(signature[first]), "shingles": pa.array(sets, pa.binary())})

    classes = documents.filter("n_shingles > 0").groupBy("signature").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        (F.min("check") != F.max("check")).alias("shared"),
    )
    members = clusters.join(classes.filter("not shared"), "signature")
    blocks = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.lit(1)).cast("int").alias("blocks")
    )
    sets = rows.select("text").mapInArrow(fetch_sets, "signature long, shingles binary")
    paired = (
        members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("signature"), "blocks").cast("int"))
        .join(sets, "signature").dropDuplicates(["signature"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "signature", "block", "copies", "shingles")
    )
    compared = stored(
        paired.groupBy("cluster", "low", "high").applyInArrow(_compare_within(percent), "signature long, root long, n_links long"), "exact-links"
    )
    found = connected_components(compared.select(F.col("signature").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("signature").agg(F.sum("n_links").alias("n_others"))
    named = classes.join(found.withColumnRenamed("node", "signature"), "signature", "left").withColumn("component", F.coalesce("component", "signature"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = named.join(least, "component").join(counts, "signature", "left").select(
        "signature", "shared", "component_id", (F.col("copies") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links")
    )
    full, blank = documents.filter("n_shingles > 0").join(of_class, "signature"), documents.filter("n_shingles = 0")
    # Different sets with one signature, a handful in billions: each links with its own copies.
    apart = full.filter("shared").select("doc_id", "n_shingles", "signature", "check")
    copies = apart.groupBy("signature", "check").agg(F.min("doc_id").alias("component_id"), (F.count("*") - 1).alias("n_links"))
    result = ["doc_id", "n_shingles", "component_id", "n_links"]
    return full.filter("not shared").select(result).union(apart.join(copies, ["signature", "check"]).select(result)).union(
        blank.select("doc_id", "n_shingles", F.col("doc_id"), F.lit(0).cast("long"))
    )


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, 85 percent alike."""
    return similar_documents(read_table(spark, root, "documents"), shingle=4, percent=85)
