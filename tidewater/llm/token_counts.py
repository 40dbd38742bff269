"""Token counts of documents without encoding the documents.

A byte-level tokenizer first splits a text into pre-tokens and then encodes each
on its own, so a document's count is the sum over its pre-tokens of how often
they occur times how many tokens they make.  The tokens of a pre-token are
counted once in the whole corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.encoding import tokenizer_file
from tidewater.llm.words import BYTE_VALUES, span_hashes
from tidewater.sources.tables import read_table, stored

#: How a byte-level tokenizer splits text: contractions, letters, numbers and other signs with a space before, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A block of documents ends with the first that takes it to either of these.
BLOCK_DOCUMENTS, BLOCK_BYTES = 1 << 16, 1 << 24
#: Stands between pre-tokens that are kept as one run of bytes; UTF-8 never has it.
BETWEEN = b"\xff"
#: The pre-tokens of the corpus are dealt to this many groups by hash.
GROUPS = 1024
FREQUENCIES = "block long, part int, pieces binary, frequencies binary, doc_ids array<long>, n_bytes array<long>"


class PreTokens:
    """Splits texts as a tokenizer file does, and counts the tokens of a pre-token."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        special = [regex.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._around_special = regex.compile(f"({'|'.join(special)})").split if special else lambda text: [text]
        self._split = regex.compile(PRE_TOKEN).findall

    def of(self, text: str) -> list[str]:
        """The pre-tokens of a text; a special token's string is one of its own."""
        parts = self._around_special(text)
        return list(chain.from_iterable([part] if number % 2 else self._split(part) for number, part in enumerate(parts)))

    def sizes(self, pieces: list[str]) -> list[int]:
        """The number of tokens in each pre-token."""
        return [len(e) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def pre_tokens(path: str) -> PreTokens:
    """The worker's splitter for a tokenizer file, kept between tasks."""
    return PreTokens(path)


class _Block:
    """Pre-token frequencies of consecutive documents, with every distinct pre-token held once."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self.texts: list[np.ndarray] = []
        self.doc_ids: list[int] = []
        self.n_bytes: list[int] = []
        self.size = 0

    def add(self, doc_id: int, text: str, pieces: list[str]) -> None:
        codes = self.codes
        self.texts.append(np.fromiter((codes.setdefault(p, len(codes)) for p in pieces), np.int64, len(pieces)))
        self.doc_ids.append(doc_id)
        self.n_bytes.append(len(text.encode()))
        self.size += self.n_bytes[-1]

    def full(self) -> bool:
        return self.size >= BLOCK_BYTES or len(self.texts) >= BLOCK_DOCUMENTS

    def rows(self, number: int) -> pa.RecordBatch:
        """One row per group of pre-tokens, and one of part -1 that names the documents.

        ``frequencies`` holds the number of documents per pre-token, then the
        documents by place in the block, then how often each has the pre-token.
        """
        pieces = [piece.encode() for piece in self.codes]
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        ends = np.cumsum(lengths)
        begins = ends - lengths
        hashes = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), begins, ends, BYTE_VALUES)
        part = (hashes % np.uint64(GROUPS)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        owners = np.repeat(np.arange(len(self.texts)), [len(t) for t in self.texts])
        pairs, times = np.unique(place[np.concatenate(self.texts)] << 16 | owners, return_counts=True)
        documents, times = (pairs & 0xFFFF).astype("<u2"), times.astype("<u4")
        spread = np.bincount(pairs >> 16, minlength=len(order)).astype("<u4")
        parts, first = np.unique(part[order], return_index=True)
        first = np.append(first, len(order))
        pair_at = np.concatenate([[0], np.cumsum(spread, dtype=np.int64)])[first]
        packed = [BETWEEN.join(map(pieces.__getitem__, order[a:b].tolist())) for a, b in zip(first, first[1:])]
        blobs = [
            spread[a:b].tobytes() + documents[c:d].tobytes() + times[c:d].tobytes()
            for a, b, c, d in zip(first, first[1:], pair_at, pair_at[1:])
        ]
        n = len(parts)
        return pa.record_batch({
            "block": pa.array(np.full(n + 1, number)),
            "part": pa.array(np.append(parts, -1).astype(np.int32)),
            "pieces": pa.array([*(zlib.compress(x, 1) for x in packed), None], pa.binary()),
            "frequencies": pa.array([*(zlib.compress(x, 1) for x in blobs), None], pa.binary()),
            "doc_ids": pa.array([None] * n + [self.doc_ids], pa.list_(pa.int64())),
            "n_bytes": pa.array([None] * n + [self.n_bytes], pa.list_(pa.int64())),
        })


def _document_sums(frequencies: pa.Table, sizes: pa.Table) -> pa.Table:
    """The token counts of one block's documents."""
    size_of = dict(zip(sizes["part"].to_pylist(), sizes["sizes"].to_pylist()))
    named = frequencies.filter(pa.compute.equal(frequencies["part"], -1)).to_pylist()[0]
    total = np.zeros(len(named["doc_ids"]), np.int64)
    for part, blob in zip(frequencies["part"].to_pylist(), frequencies["frequencies"].to_pylist()):
        if part >= 0:
            size, blob = np.frombuffer(size_of[part], "<u4"), zlib.decompress(blob)
            spread = np.frombuffer(blob, "<u4", len(size))
            n = int(spread.sum())
            documents = np.frombuffer(blob, "<u2", n, 4 * len(size))
            times = np.frombuffer(blob, "<u4", n, 4 * len(size) + 2 * n)
            np.add.at(total, documents, np.repeat(size, spread).astype(np.int64) * times)
    return pa.table({"doc_id": pa.array(named["doc_ids"], pa.int64()), "n_bytes": pa.array(named["n_bytes"], pa.int64()), "n_tokens": total})


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its UTF-8 bytes and tokens.

    ``tokenizer`` is a byte-level tokenizer file.  Null and empty texts have no
    tokens; repeated rows are counted each on its own; an empty table gives an
    empty result; other columns are ignored.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, block = pre_tokens(tokenizer), _Block()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                block.add(doc_id, text, splitter.of(text))
                if block.full():
                    yield block.rows(number)
                    block, number = _Block(), number + 1
        if block.texts:
            yield block.rows(number)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, current, known = pre_tokens(tokenizer), None, {}
        for batch in batches:
            out = []
            for part, packed in zip(batch["part"].to_pylist(), batch["pieces"].to_pylist()):
                pieces = [piece.decode() for piece in zlib.decompress(packed).split(BETWEEN)]
                if part != current:
                    current, known = part, {}
                new = [p for p in pieces if p not in known]
                known.update(zip(new, splitter.sizes(new)))
                out.append(np.array([known[p] for p in pieces], "<u4").tobytes())
            yield pa.record_batch({"block": batch["block"], "part": batch["part"], "sizes": pa.array(out, pa.binary())})

    text = F.coalesce("text", F.lit("")).alias("text")
    frequencies = stored(docs.select(F.col("doc_id").cast("long"), text).mapInArrow(split, FREQUENCIES), "pre-token-frequencies")
    sizes = (
        frequencies.filter("part >= 0").select("block", "part", "pieces")
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(measure, "block long, part int, sizes binary")
    )
    return (
        frequencies.drop("pieces").groupBy("block").cogroup(sizes.groupBy("block"))
        .applyInArrow(_document_sums, "doc_id long, n_bytes long, n_tokens long")
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    counted = count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
