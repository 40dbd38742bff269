"""Bin-pack compaction: choosing files and rewriting them without changing rows.

Rules, per table: small files are below 75% of the target size, large
files above 180%.  The small files are merged when there are at least two
and either their number reaches ``min_input_files`` or their total exceeds
the target; they are rewritten into ceil(total / target) files.  Every large
file is split into ceil(length / target) files.  Everything else stays.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.publishing import finished

DEFAULT_TARGET = 512 * 1024 * 1024


def _ceil_div(a: Column, b: int) -> Column:
    return F.floor((a + F.lit(b - 1)) / F.lit(b)).cast("bigint")


def plan_files(files: DataFrame, min_input_files: int = 5, target: int = DEFAULT_TARGET, table: str = "table_name", length: str = "length") -> DataFrame:
    """Add ``action`` (merge, split or keep) and ``out_files`` to a file listing."""
    small = F.col(length) < F.lit(0.75 * target)
    large = F.col(length) > F.lit(1.8 * target)
    # Per-table totals are an aggregate joined back (one row per table), so no
    # window puts all files of a table into one task.
    stats = files.groupBy(table).agg(
        F.count_if(small).alias("__n_small"), F.sum(F.when(small, F.col(length)).otherwise(0)).alias("__b_small")
    )
    merge_table = (F.col("__n_small") >= 2) & ((F.col("__n_small") >= min_input_files) | (F.col("__b_small") > target))
    action = F.when(small & merge_table, "merge").when(large, "split").otherwise("keep")
    return (
        files.join(stats, table)
        .withColumn("action", action)
        .withColumn("out_files", F.when(F.col("action") == "split", _ceil_div(F.col(length), target)))
        .drop("__n_small", "__b_small")
    )


def summarize_plan(planned: DataFrame, target: int = DEFAULT_TARGET, table: str = "table_name", length: str = "length") -> DataFrame:
    """Per table: files rewritten, files added and bytes rewritten."""
    agg = planned.groupBy(table).agg(
        F.count_if(F.col("action") == "merge").alias("merged"),
        F.sum(F.when(F.col("action") == "merge", F.col(length)).otherwise(0)).alias("merged_bytes"),
        F.count_if(F.col("action") == "split").alias("split"),
        F.sum(F.when(F.col("action") == "split", F.col("out_files")).otherwise(0)).alias("split_out"),
        F.sum(F.when(F.col("action") == "split", F.col(length)).otherwise(0)).alias("split_bytes"),
    )
    added = F.when(F.col("merged") > 0, _ceil_div(F.col("merged_bytes"), target)).otherwise(0) + F.col("split_out")
    return agg.select(
        table,
        (F.col("merged") + F.col("split")).cast("bigint").alias("rewritten_data_files_count"),
        added.cast("bigint").alias("added_data_files_count"),
        (F.col("merged_bytes") + F.col("split_bytes")).cast("bigint").alias("rewritten_bytes_count"),
    )


def _listed(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
    return files.select(F.col("_metadata.file_path").alias("file_path"), "length", F.lit(table).alias("table_name"))


def list_data_files(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """The Parquet files that now make up the table at ``path`` with their sizes, empty files included.

    With ``work``, the folder of :func:`compact_table`, files that it replaced are left out
    and those that took their place are listed.
    """
    runs = finished(spark, f"{work}/replaced") if work else []
    files = _listed(spark, [path, *(f"{work}/data/{run.rsplit('/', 1)[1]}" for run in runs)], path)
    return files.join(spark.read.parquet(*runs), "file_path", "left_anti").select(files.columns) if runs else files


def read_compacted(spark: SparkSession, path: str, work: str) -> DataFrame:
    """The table at ``path`` through the files that :func:`compact_table` has left or written, and any added since."""
    schema = spark.read.parquet(path).schema
    files = [r["file_path"] for r in list_data_files(spark, path, work).select("file_path").collect()]
    return spark.read.schema(schema).parquet(*map(unquote, files)) if files else spark.createDataFrame([], schema)


def _output_groups(chosen: DataFrame, target: int) -> DataFrame:
    """The first output file of every chosen file's rows, and over how many they are spread.

    Merged files go to groups of about equal bytes in the order of their names; every large
    file gets groups of its own.
    """
    merged, order = F.col("action") == "merge", Window.partitionBy("table_name").orderBy("action", "file_path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(F.when(merged, F.col("length"))).over(Window.partitionBy("table_name"))
    groups = F.when(total.isNull(), 0).otherwise(F.greatest(F.lit(1), _ceil_div(total, target)))
    middle = F.coalesce(F.sum("length").over(before), F.lit(0)) + F.col("length") / 2
    own = groups + F.coalesce(F.sum(F.when(~merged, F.col("out_files"))).over(before), F.lit(0))
    share = F.least(groups - 1, F.floor(F.coalesce(F.try_divide(middle * groups, total), F.lit(0))))
    return chosen.select("file_path", F.when(merged, share).otherwise(own).cast("int").alias("first"), F.coalesce("out_files", F.lit(1)).cast("int").alias("spread"))


def compact_table(spark: SparkSession, path: str, work: str, min_input_files: int = 5, target: int = DEFAULT_TARGET) -> dict:
    """Bin-pack the Parquet files of the table folder at ``path``, in one write.

    New files go to ``work``, with a list of those that they replace.  The table changes when
    that list is complete, so readers through :func:`read_compacted` see all of it or
    nothing, and a run that fails changes nothing.  No file is removed; the owner of the
    table may do that once nobody reads ``path`` directly or holds an old listing.  One run
    at a time.  Returns the rewritten, added and rewritten-bytes counts.
    """
    planned = plan_files(list_data_files(spark, path, work), min_input_files, target)
    chosen = planned.where("action <> 'keep'").select("file_path", "length", "table_name", "action", "out_files").collect()
    if not chosen:
        return {"rewritten_data_files_count": 0, "added_data_files_count": 0, "rewritten_bytes_count": 0}
    groups = _output_groups(spark.createDataFrame(chosen, "file_path string, length long, table_name string, action string, out_files long"), target)
    count = groups.agg(F.max(F.col("first") + F.col("spread"))).first()[0]
    before = spark.read.schema(spark.read.parquet(path).schema).parquet(*(unquote(r["file_path"]) for r in chosen))
    run = uuid.uuid4().hex
    rows = before.select(F.struct("*").alias("row"), F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("number"))
    placed = rows.join(groups, "file_path").withColumn("group", (F.col("first") + F.col("number") % F.col("spread")).cast("int"))
    placed.repartitionById(count, "group").select("row.*").write.parquet(f"{work}/data/{run}")
    if _fingerprint(before) != _fingerprint(spark.read.schema(before.schema).parquet(f"{work}/data/{run}")):
        raise RuntimeError("compaction output does not match its input; the table stays as it is")
    groups.select("file_path").coalesce(1).write.parquet(f"{work}/replaced/{run}")
    return {
        "rewritten_data_files_count": len(chosen),
        "added_data_files_count": _listed(spark, [f"{work}/data/{run}"], path).count(),
        "rewritten_bytes_count": sum(r["length"] for r in chosen),
    }


def _fingerprint(df: DataFrame) -> tuple:
    h = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns]))).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).collect()[0]
    return r.n, r.s
