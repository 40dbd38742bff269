"""Where two tokenizers agree: groups of tokens of one that cover the same bytes as tokens of the other.

The tokens of a batch of texts lie on one line of bytes, once by their ends under
tokenizer A and once under B.  Binary searches along diagonals of the merge of both
lists of ends cut it into pieces of equal work, however long the documents are; each
piece is merged on its own and gives the ends that both lists have, and an end whose
two sides fell into neighbouring pieces is put together again.  Common ends cut the
tokens into groups; the last tokens of both sides of a group are linked.

Two linked tokens end at the same byte, so one's bytes end with the other's.  That
bounds the distinct linked pairs by the bytes of both vocabularies, some hundred
thousand, whatever the size of the corpus: their counts can be broadcast.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.encoding import REMEMBERED_BYTES, WORDS, SpanMemory, tokenizer_file
from tidewater.llm.words import Texts, texts_of, word_spans
from tidewater.sources.tables import read_table, stored

#: Tokens of both sides in a piece of the merge.
PIECE_TOKENS = 1 << 16
#: Texts are aligned in groups of about this many bytes.
GROUP_BYTES = 1 << 21
ENCODED = "doc_id long, a binary, b binary, pair long, times long"


class ByteLevel:
    """A byte-level tokenizer file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Bytes that are no printable Latin-1 character are written as the characters from U+0100 on, in order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.bytes_of = [b""] * self._tokenizer.get_vocab_size(with_added_tokens=True)
        for token, number in self._tokenizer.get_vocab(with_added_tokens=True).items():
            self.bytes_of[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.by_word = self.encode([" a b\n c\nd  e"])[0] == sum(self.encode([" a", " b", "\n c", "\nd", "  e"]), [])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A sentencepiece model that puts a space before every text; given texts have that space already."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self._space = self._model.piece_to_id("▁")
        # Pieces never reach over the end of a word, so words can be encoded on their own.
        self.by_word = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces) and not self._model.is_unknown(self._space)

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self._model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        return [
            ids if text.startswith(" ") and text != " " else [self._space] if text == " " else ids[1:] for text, ids in zip(texts, found)
        ]


class TokenizerPair:
    """Both tokenizers of a worker, with the words they have met."""

    def __init__(self, a: str, b: str):
        self.sides = [Pieces(path) if path.endswith(".model") else ByteLevel(path) for path in (a, b)]
        self.by_word = all(side.by_word for side in self.sides)
        self.sizes = [np.array([len(x) for x in side.bytes_of], np.int64) for side in self.sides]
        self.dtypes = [np.dtype("<u2" if len(size) <= 1 << 16 else "<u4") for size in self.sizes]
        self._memories = [SpanMemory(self._checked(side), dtype, REMEMBERED_BYTES // 2) for side, dtype in zip(self.sides, self.dtypes)]
        numbers = [[str(i).encode() for i in range(len(side.bytes_of))] for side in self.sides]
        #: What stands for a token in the list of groups: inside a group, and at the end of its side.
        self.labels = np.array([n + s for side, end in zip(numbers, (b"|", b";")) for s in (b",", end) for n in side], object)

    @staticmethod
    def _checked(side: ByteLevel | Pieces):
        """Encodes spans; one whose tokens have other bytes than it gets none."""

        def encode(spans: list[str]) -> list[list[int]]:
            found = side.encode(spans)
            return [ids if b"".join(map(side.bytes_of.__getitem__, ids)) == span.encode() else [] for span, ids in zip(spans, found)]

        return encode

    def _spans(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Words with the spaces and line feeds before them; whole texts where other white space could join words."""
        if not self.by_word:
            return texts.bounds[:-1], texts.bounds[1:]
        _, stops = word_spans(texts, WORDS)
        raw, bounds = texts.data.tobytes(), texts.bounds
        other = [i for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())) if OTHER_SPACE.search(raw[a:b].decode("utf-8", "replace"))]
        if other:
            whole = np.zeros(len(texts), bool)
            whole[other] = True
            stops = stops[~whole[np.searchsorted(bounds, stops, "left") - 1]]
        ends = np.union1d(stops, bounds[1:])
        ends = ends[ends > 0]
        return np.concatenate([[0], ends[:-1]]), ends

    def encode(self, texts: Texts) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per side all ids and where each text's begin; texts that a side doesn't give back byte by byte have none."""
        begins, ends = self._spans(texts)
        sides = [memory.ids(texts.data, begins, ends) for memory in self._memories]
        owner = np.searchsorted(texts.bounds, begins, "right") - 1
        good = np.ones(len(texts), bool)
        for _, counts in sides:
            good[owner[counts == 0]] = False
        kept = [ids[np.repeat(good[owner], counts)] for ids, counts in sides]
        per_text = [np.bincount(owner[good[owner]], counts[good[owner]], len(texts)).astype(np.int64) for _, counts in sides]
        return kept, [np.concatenate([[0], np.cumsum(n)]) for n in per_text]

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of tokens that end together, in ``a`` and in ``b``, and a number for each such pair of ids."""
        at_a, at_b = common_ends(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        return at_a, at_b, a[at_a].astype(np.int64) * len(self.sizes[1]) + b[at_b]

    def groups(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> list[bytes]:
        """The labels of all tokens, group by group, with those of ``a`` first."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a] = last_b[at_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = a + last_a * len(self.sizes[0])
        order[np.arange(len(b)) + (at_a + 1)[group_b]] = b + (2 * len(self.sizes[0]) + last_b * len(self.sizes[1]))
        return self.labels[order].tolist()


#: White space other than spaces and line feeds.
OTHER_SPACE = re.compile(r"[^\S \n]")


@lru_cache(maxsize=1)
def tokenizer_pair(a: str, b: str) -> TokenizerPair:
    """The worker's pair of tokenizers, kept between tasks."""
    return TokenizerPair(a, b)


def cuts(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """How far both ascending lists are read after every ``size`` steps of their merge, by a binary search along each diagonal.

    Of equal values the one in ``a`` comes first.
    """
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_, other = low < high, steps - middle - 1
        before = np.zeros(len(steps), bool)
        before[open_] = a[middle[open_]] <= b[other[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return np.stack([low, steps - low], axis=1)


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both strictly ascending lists have."""
    found = []
    points = cuts(a, b, size)
    for (a0, b0), (a1, b1) in zip(points, points[1:]):
        if a0 and b0 < b1 and a[a0 - 1] == b[b0]:
            # The cut went between the two sides of one end.
            found.append((np.array([a0 - 1]), np.array([b0])))
        ours, theirs = a[a0:a1], b[b0:b1]
        if len(ours) and len(theirs):
            at = np.minimum(np.searchsorted(theirs, ours), len(theirs) - 1)
            same = np.flatnonzero(theirs[at] == ours)
            found.append((a0 + same, b0 + at[same]))
    return tuple(np.concatenate([f[side] for f in found]) if found else np.empty(0, np.int64) for side in (0, 1))


class _PairCounts:
    """How often pairs occur, added up as they come."""

    def __init__(self):
        self._pairs, self._times = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, pairs: np.ndarray) -> None:
        new, times = np.unique(pairs, return_counts=True)
        self._pairs, place = np.unique(np.concatenate([self._pairs, new]), return_inverse=True)
        self._times = np.bincount(place, np.concatenate([self._times, times])).astype(np.int64)

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        return self._pairs, self._times


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its groups of tokens under the tokenizer files ``a`` and ``b``.

    Both encode the text with a space before it.  ``groups`` lists the ids, ``a1,a2|b1;a3|b2,b3``.
    ``n_links`` counts linked tokens, ``n_best`` those whose pair is the most frequent in
    the corpus for its token of B, and ``count_sum`` adds up how often the pairs of all links occur.
    Null and empty texts, and those that the tokens of either side don't give back byte by
    byte, have no tokens.  Repeated rows are aligned and counted each on its own, very long
    texts whole; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, total = tokenizer_pair(a, b), _PairCounts()
        for batch in batches:
            for row, texts in texts_of(batch["text"], GROUP_BYTES):
                ids, firsts = pair.encode(texts)
                total.add(pair.links(*ids)[2])
                none = pa.nulls(len(texts), pa.int64())
                yield pa.record_batch([batch["doc_id"].slice(row, len(texts)), *map(_cut, ids, firsts), none, none], names)
        pairs, times = total.rows()
        none = pa.nulls(len(pairs), pa.binary())
        yield pa.record_batch([pa.nulls(len(pairs), pa.int64()), none, none, pa.array(pairs), pa.array(times)], names)

    names = [part.split()[0] for part in ENCODED.split(", ")]
    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(text, F.lit("")).alias("text"))
    encoded = stored(rows.mapInArrow(encode, ENCODED), "token-pairs")
    counts = encoded.filter("pair is not null").groupBy("pair").agg(F.sum("times").alias("times")).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((counts["pair"].to_numpy(np.int64), counts["times"].to_numpy(np.int64)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, (pairs, times) = tokenizer_pair(a, b), known.value
        token, highest = pairs % len(pair.sizes[1]), np.zeros(len(pair.sizes[1]), np.int64)
        np.maximum.at(highest, token, times)
        best = times == highest[token]
        for batch in batches:
            for part in _parts(batch):
                (ours, first_a), (theirs, first_b) = (_joined(part[side], dtype) for side, dtype in zip("ab", pair.dtypes))
                at_a, at_b, links = pair.links(ours, theirs)
                first, found = np.searchsorted(at_a, first_a), np.searchsorted(pairs, links)
                labels, bounds = pair.groups(ours, theirs, at_a, at_b), (first_a + first_b).tolist()
                sums = [np.concatenate([[0], np.cumsum(x[found])]) for x in (best.astype(np.int64), times)]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(first), "n_links": np.diff(first),
                    "n_best": np.diff(sums[0][first]), "count_sum": np.diff(sums[1][first]),
                    "groups": pa.array([b"".join(labels[x:y])[:-1].decode() for x, y in zip(bounds, bounds[1:])], pa.string()),
                })

    return encoded.filter("pair is null").select("doc_id", "a", "b").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )


def _cut(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """The ids of each text as bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * ids.itemsize), pa.py_buffer(ids)]).cast(pa.binary())


def _joined(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, and where each row's begin."""
    sizes = pa.compute.binary_length(column).to_numpy(zero_copy_only=False) // dtype.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``GROUP_BYTES`` of ids, or one row."""
    ends, row = np.cumsum(pa.compute.binary_length(batch["a"]).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + GROUP_BYTES)))
        yield batch.slice(row, end - row)
        row = end


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of all documents under a byte-level and a word-piece tokenizer, aligned; groups as a digest."""
    aligned = align_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
