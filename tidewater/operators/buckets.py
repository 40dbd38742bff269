"""A table with one row per key that batches update in part.

Keys are dealt to buckets by hash.  A batch adds the rows it brings to their buckets, and
leaves the files of others alone.  Once what was added to a bucket outweighs half of the
rest, or lies in many files, the next batch that reaches it writes the bucket anew.  So the
work of a batch follows its own size, and each row is written again only now and then.

``newest`` takes rows to one per key, and has to choose alike in whatever order they come.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.publishing import finished

#: Per bucket: the rows when it was last written whole, those added since, and the batches that hold them.
STATE = "bucket int, whole long, added long, batches array<long>, row_type string"
Newest = Callable[[DataFrame], DataFrame]


def _states(spark: SparkSession, path: str) -> list[int]:
    return [int(folder.rsplit("=", 1)[1]) for folder in finished(spark, f"{path}/states")]


def _state(spark: SparkSession, path: str, before: int | None = None) -> list[Row]:
    """One row per bucket after the last batch, or the last one ``before`` another."""
    last = max((n for n in _states(spark, path) if before is None or n < before), default=None)
    return [] if last is None else spark.read.schema(STATE).parquet(f"{path}/states/batch_id={last}").collect()


def _read(spark: SparkSession, path: str, state: list[Row], row_type: T.StructType) -> DataFrame:
    return spark.read.schema(row_type).parquet(*(f"{path}/rows/batch_id={n}/bucket={s['bucket']}" for s in state for n in s["batches"]))


def row_type(spark: SparkSession, path: str, before: int | None = None) -> T.StructType | None:
    """The type of the table's rows, or None while it has none."""
    state = _state(spark, path, before)
    return T.StructType.fromJson(json.loads(state[0]["row_type"])) if state else None


def read_keyed(spark: SparkSession, path: str, newest: Newest) -> DataFrame | None:
    """The table at ``path``, one row per key, or None while it has no rows."""
    state = _state(spark, path)
    return newest(_read(spark, path, state, T.StructType.fromJson(json.loads(state[0]["row_type"])))) if state else None


def upsert(rows: DataFrame, path: str, key: str, newest: Newest, batch_id: int, buckets: int = 64, most_batches: int = 16) -> None:
    """Bring the rows of a batch into the table at ``path``.

    ``rows`` have all columns that the table has, and may have new ones, which older rows
    read as NULL.  A batch that is brought again changes nothing.  ``buckets`` stays the
    same for as long as the table lives.
    """
    spark = rows.sparkSession
    if batch_id in _states(spark, path):
        return
    state = {s["bucket"]: s for s in _state(spark, path, batch_id)}
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    fresh = newest(rows).persist()
    try:
        counts = dict(map(tuple, fresh.groupBy(bucket).count().collect()))
        if not counts:
            return
        due = [s for b, s in state.items() if b in counts and (2 * (s["added"] + counts[b]) > s["whole"] or len(s["batches"]) >= most_batches)]
        written = newest(fresh.unionByName(_read(spark, path, due, fresh.schema))) if due else fresh
        target = f"{path}/rows/batch_id={batch_id}"
        written.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    finally:
        fresh.unpersist()
    whole = {s["bucket"] for s in due} | counts.keys() - state.keys()
    held = {b: (s["whole"], s["added"], s["batches"]) for b, s in state.items()}
    for b, count in spark.read.schema("bucket int").parquet(target).groupBy("bucket").count().collect():
        held[b] = (count, 0, [batch_id]) if b in whole else (held[b][0], held[b][1] + count, [*held[b][2], batch_id])
    after = [(b, *values, fresh.schema.json()) for b, values in held.items()]
    spark.createDataFrame(after, STATE).coalesce(1).write.mode("overwrite").parquet(f"{path}/states/batch_id={batch_id}")
