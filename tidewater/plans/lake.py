"""Lake table jobs: file statistics, compaction planning and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import compaction as C
from tidewater.sources.tables import read_table, table_path

TARGET = C.DEFAULT_TARGET


def small_file_summary(spark: SparkSession, root: str, target: int = TARGET) -> DataFrame:
    """Per lake table: files, bytes, small, large, empty and unknown-count files."""
    files = read_table(spark, root, "data_files")
    return files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("length") < F.lit(0.75 * target)).alias("small_files"),
        F.count_if(F.col("length") > F.lit(1.8 * target)).alias("large_files"),
        F.count_if(F.col("record_count") == 0).alias("empty_files"),
        F.count_if(F.col("record_count").isNull()).alias("unknown_counts"),
        (F.sum("length") / F.count(F.lit(1))).cast("double").alias("mean_bytes"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("known_records"),
    )


def compaction_plan(spark: SparkSession, root: str, min_input_files: int = 2, target: int = TARGET) -> DataFrame:
    """For every data file: keep, merge or split, with the split's file count."""
    files = read_table(spark, root, "data_files").select("file_path", "table_name", "length")
    return C.plan_files(files, min_input_files, target).select("file_path", "table_name", "length", "action", "out_files")


def user_table_compact(spark: SparkSession, root: str, min_input_files: int = 2, target: int = TARGET) -> DataFrame:
    """What bin-pack compaction rewrites per lake table, from the file listing."""
    files = read_table(spark, root, "data_files").select("file_path", "table_name", "length")
    return C.summarize_plan(C.plan_files(files, min_input_files, target), target)


def user_table_select(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The user table by name in SQL: its user columns, first twenty rows.

    The table is registered as a view over its folder and refreshed first,
    so rows appended by earlier jobs are visible.  Lineage columns (leading
    underscore) are hidden.
    """
    path = table_path(root, "landed_users")
    spark.catalog.refreshByPath(path)
    df = spark.read.parquet(path)
    user_cols = [c for c in df.columns if not c.startswith("_")]
    df.select(*user_cols).createOrReplaceTempView("landed_users")
    return spark.sql(f"SELECT * FROM landed_users LIMIT {int(limit)}")


# DuckDB SQL of the jobs above, over views named after the input tables.

SMALL_FILE_SUMMARY_SQL = """
SELECT table_name, count(*) AS files, sum(length)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE length < 0.75 * 536870912) AS small_files,
       count(*) FILTER (WHERE length > 1.8 * 536870912) AS large_files,
       count(*) FILTER (WHERE record_count = 0) AS empty_files,
       count(*) FILTER (WHERE record_count IS NULL) AS unknown_counts,
       sum(length) / count(*) AS mean_bytes, coalesce(sum(record_count), 0)::BIGINT AS known_records
FROM data_files GROUP BY table_name
"""

COMPACTION_PLAN_SQL = """
WITH s AS (SELECT table_name, count(*) FILTER (WHERE length < 0.75 * 536870912) AS ns,
                  coalesce(sum(length) FILTER (WHERE length < 0.75 * 536870912), 0) AS bs
           FROM data_files GROUP BY table_name)
SELECT file_path, f.table_name, length,
       CASE WHEN length < 0.75 * 536870912 AND ns >= 2 AND (ns >= 2 OR bs > 536870912) THEN 'merge'
            WHEN length > 1.8 * 536870912 THEN 'split' ELSE 'keep' END AS action,
       CASE WHEN length > 1.8 * 536870912 THEN ceil(length / 536870912)::BIGINT END AS out_files
FROM data_files f JOIN s USING (table_name)
"""

USER_TABLE_COMPACT_SQL = """
WITH p AS (""" + COMPACTION_PLAN_SQL + """)
SELECT table_name,
       (count(*) FILTER (WHERE action = 'merge') + count(*) FILTER (WHERE action = 'split'))::BIGINT AS rewritten_data_files_count,
       (coalesce(ceil(sum(length) FILTER (WHERE action = 'merge') / 536870912), 0)
        + coalesce(sum(out_files) FILTER (WHERE action = 'split'), 0))::BIGINT AS added_data_files_count,
       coalesce(sum(length) FILTER (WHERE action <> 'keep'), 0)::BIGINT AS rewritten_bytes_count
FROM p GROUP BY table_name
"""
