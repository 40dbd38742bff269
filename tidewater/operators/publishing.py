"""Publishing that can be repeated after a failure without sending a message twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.messages import IDENTITY
from tidewater.streaming.sinks import only_new


def finished(spark: SparkSession, folder: str) -> list[str]:
    """The folders in ``folder`` that a write has finished, by name."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def remembered(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make`` gave in the first call that finished writing it to ``folder``.

    Random keys and offsets are thus drawn once for all repetitions of a run.  A call that
    fails leaves an unfinished attempt behind, which is never read.
    """
    if not finished(spark, folder):
        make().write.parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.parquet(finished(spark, folder)[0])


def append_once(spark: SparkSession, messages: DataFrame, log: str) -> None:
    """Append the messages whose topic, partition and offset the log at ``log`` doesn't hold yet."""
    only_new(spark, messages, log, tuple(IDENTITY)).write.mode("append").parquet(log)
