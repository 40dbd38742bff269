"""Structured Streaming sources and idempotent sinks for topic ingest.

The source is a topic: Spark's Kafka source when a broker is configured, or a
folder of landed messages read by the file source with the same envelope
schema.  Sinks append each micro-batch with ``foreachBatch``.  A batch can be
delivered again after a crash, so every append removes rows whose lineage
(topic, partition, offset) the table already holds, looking only inside the
batch's own offset ranges so the check reads a sliver of the table.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    topic: str | None = None,
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a streaming DataFrame of envelopes, from the earliest offset.

    With ``kafka_servers`` the Kafka source subscribes to ``topic``, or to all topics;
    otherwise ``path`` is a Parquet folder (or file) of landed messages and
    the topic is selected with a filter.  The per-trigger limits bound the
    size of each micro-batch.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option(*(("subscribe", topic) if topic else ("subscribePattern", ".*")))
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = path
    if is_file(spark, path):
        # The file source watches folders; a single landed file is watched
        # through its folder with a name filter.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    df = reader.parquet(folder)
    return df.where(F.col("topic") == topic) if topic else df


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def batch_ranges(batch: DataFrame, topic: str, partition: str, offset: str) -> list:
    """Offset range per topic partition of one micro-batch (one row per partition)."""
    return batch.groupBy(topic, partition).agg(F.min(offset).alias("lo"), F.max(offset).alias("hi")).collect()


def only_new(spark: SparkSession, batch: DataFrame, table: str, ids: tuple[str, str, str] = ("_topic", "_partition", "_offset")) -> DataFrame:
    """Rows of ``batch`` whose lineage the table at ``table`` does not hold yet."""
    if not path_exists(spark, table):
        return batch
    t, p, o = ids
    ranges = batch_ranges(batch, t, p, o)
    if not ranges:
        return batch
    cond: Column | None = None
    for r in ranges:
        c = (F.col(t) == r[t]) & (F.col(p) == r[p]) & F.col(o).between(r["lo"], r["hi"])
        cond = c if cond is None else cond | c
    held = spark.read.parquet(table).where(cond).select(t, p, o)
    return batch.join(held, [t, p, o], "left_anti").select(batch.columns)


@contextlib.contextmanager
def computed_once(batch: DataFrame, several_reads: bool = True) -> Iterator[DataFrame]:
    """A micro-batch without its repeated rows, kept at hand if there are ``several_reads`` of it."""
    rows = batch.distinct()
    if not several_reads:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def append_new(spark: SparkSession, table: str, ids: tuple[str, str, str] = ("_topic", "_partition", "_offset")) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending rows not yet in the table, once each."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as rows:
            only_new(spark, rows, table, ids).write.mode("append").parquet(table)

    return sink


def run_stream(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Run a stream until it ends: over the input there is by default, or until
    stopped with a ``trigger`` such as ``{"processingTime": "1 minute"}``.

    A run with the same ``checkpoint`` goes on where the last one ended.
    """
    query = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def checkpoint_path(warehouse: str, ref: str, table: str, topic: str) -> str:
    """Where a stream keeps its checkpoint: named by ref, table and topic."""
    return f"{warehouse.rstrip('/')}/_checkpoints/{ref}/{table}/{topic}"
