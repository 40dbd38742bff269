"""Table writes on plain Parquet folders: copies and schema-widening appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(TypeError):
    """An appended column has another type than the table's column of that name."""


def copy_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as a new table folder at ``path`` and return the path."""
    df.write.parquet(path)
    return path


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """The table's schema, widened over every file (columns added by appends)."""
    return spark.read.option("mergeSchema", "true").parquet(path).schema


def append_merging_schema(spark: SparkSession, path: str, rows: DataFrame, view: str | None = None) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path``, adding new columns.

    Columns are matched by name.  A column of the same name but another type
    fails the append before anything is written.  New columns go after the
    existing ones; older rows read NULL for them.  Returns the table read
    with the widened schema, which also replaces ``view`` if one is named.
    """
    current = table_schema(spark, path)
    have = {f.name: f.dataType for f in current.fields}
    for f in rows.schema.fields:
        if f.name in have and have[f.name] != f.dataType:
            raise SchemaConflict(f"column {f.name!r} is {have[f.name].simpleString()}, append has {f.dataType.simpleString()}")
    added = [f for f in rows.schema.fields if f.name not in have]
    widened = T.StructType(list(current.fields) + [T.StructField(f.name, f.dataType, True) for f in added])
    aligned = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in widened.fields])
    aligned.write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)
    table = spark.read.schema(widened).parquet(path)
    if view is not None:
        table.createOrReplaceTempView(view)
    return table
