"""Reading input tables and choosing where jobs keep their own state.

Input tables are Parquet datasets named ``<root>/<name>.parquet``.  Jobs that
write (stream checkpoints, target tables, compaction staging) work under a
shared folder: the session's ``spark.checkpoint.dir`` when the cluster names
one, else the SQL warehouse directory.  Each run takes a fresh sub-folder, so
runs never collide and nothing outside that folder is ever removed.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: the session's ``spark.checkpoint.dir``.

    Where none is set, the SQL warehouse serves on a single machine; a cluster has
    to name one, as a path on the driver's own disk is lost on the executors.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/tidewater/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read again.

    Cuts the lineage, so an executor lost later costs a read, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
