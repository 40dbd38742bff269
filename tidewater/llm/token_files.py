"""Token ids in Arrow files whose batches hold fixed-size lists.

A corpus becomes a run of Arrow IPC files, each a stretch of the documents in
ascending ``doc_id`` order.  A file's ids lie end to end in sequences of equal
length, beside a mask that is false on the padding of its last sequence, so any
sequence can be read by number from the memory-mapped file without copying.  A
Parquet index says where each document lies.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.encoding import text_encoder, tokenizer_file
from tidewater.llm.words import texts_of
from tidewater.sources.tables import fresh_dir, read_table

SEQUENCE_LENGTH = 2048
#: Sequences in one record batch: 256 x 2048 ids of two bytes are 1 MB.
BATCH_SEQUENCES = 256
INDEX_SCHEMA = "doc_id long, file string, file_number int, file_start long, n_tokens long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder given as a path or URI."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


class _Writer:
    """Cuts a growing run of ids into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype):
        self._length, self._dtype = length, dtype
        self._schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._held: list[np.ndarray] = []
        self._n_held = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._n_held += len(ids)
        size = self._length * BATCH_SEQUENCES
        if self._n_held >= size:
            run = np.concatenate(self._held)
            whole = len(run) - len(run) % size
            for at in range(0, whole, size):
                self._write(run[at : at + size], size)
            self._held, self._n_held = [run[whole:].copy()], len(run) - whole

    def _write(self, ids: np.ndarray, n_valid: int) -> None:
        mask = np.arange(len(ids)) < n_valid
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))

    def close(self) -> None:
        if self._n_held:
            run = np.zeros(-(-self._n_held // self._length) * self._length, self._dtype)
            run[: self._n_held] = np.concatenate(self._held)
            self._write(run, self._n_held)
        self._writer.close()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files under ``path`` and return their index.

    Every document's ids end with ``end_id``; null and empty texts have only that.
    Rows that repeat a ``doc_id`` are written one after the other, ordered by text.
    An empty table gives an empty index.  A retried task writes the same file again
    under another name and puts it in place in one step.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype)
        filesystem, folder = open_folder(path)
        number = TaskContext.get().partitionId()
        name = f"{folder}/tokens-{number:06d}.arrow"
        draft = f"{folder}/.draft-{uuid.uuid4().hex}"
        sink = writer = None
        start = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                filesystem.create_dir(folder, recursive=True)
                sink = filesystem.open_output_stream(draft)
                writer = _Writer(sink, length, encoder.dtype)
            sizes = []
            for _, texts in texts_of(batch["text"].fill_null("")):
                ids, first = encoder.encode_all(texts)
                writer.add(np.insert(ids, first[1:], end[0]))
                sizes.append(np.diff(first) + 1)
            n = np.concatenate(sizes)
            starts = start + np.cumsum(n) - n
            start += int(n.sum())
            rows = len(n)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "file": pa.array([os.path.basename(name)] * rows),
                "file_number": pa.array(np.full(rows, number, np.int32)),
                "file_start": pa.array(starts),
                "n_tokens": pa.array(n),
            })
        if writer is not None:
            writer.close()
            sink.close()
            filesystem.move(draft, name)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie: its file, its place there and in the whole corpus (``start``)."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    sizes = index.groupBy("file_number").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(offsets, "file_number").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


class TokenFile:
    """Random access to one token file; local files are memory-mapped and read without copying."""

    def __init__(self, path: str):
        filesystem, inner = open_folder(path)
        local = isinstance(filesystem, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(pa.memory_map(inner) if local else filesystem.open_input_file(inner))
        self.length = self._reader.schema.field("ids").type.list_size
        self._batch = lru_cache(maxsize=4)(self._reader.get_batch)

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence."""
        batch, row = self._batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
        at = slice(row * self.length, (row + 1) * self.length)
        return batch["ids"].values.to_numpy()[at], batch["mask"].values[at]

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on."""
        size, parts = self.length * BATCH_SEQUENCES, []
        while count > 0:
            ids = self._batch(start // size)["ids"].values.to_numpy()[start % size :][:count]
            parts.append(ids)
            start, count = start + len(ids), count - len(ids)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def token_digests(index: DataFrame, path: str) -> DataFrame:
    """``index`` with ``ids_crc32``: the checksum of each document's ids as read from its file.

    The ids count as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = tokens = None
        for batch in batches:
            sums = []
            for file, start, count in zip(batch["file"].to_pylist(), batch["file_start"].to_pylist(), batch["n_tokens"].to_pylist()):
                if file != name:
                    name, tokens = file, TokenFile(f"{path}/{file}")
                sums.append(zlib.crc32(tokens.tokens(start, count).astype("<u4")))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"],
                "ids_crc32": pa.array(sums, pa.int64()),
            })

    return index.select("doc_id", "file", "file_start", "start", "n_tokens").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files and report each document's ids as read back."""
    path = fresh_dir(spark, "token-files")
    index = write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_digests(index, path)
