"""Schema registry jobs: latest schemas, compatibility and registration."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro_schema import SchemaError, parse_schema
from tidewater.sources.registry import RegistryError, latest_schemas, versions_in_order
from tidewater.sources.tables import fresh_dir, read_table


def latest_schema(spark: SparkSession, root: str) -> DataFrame:
    """The newest live version of every registry subject."""
    return latest_schemas(read_table(spark, root, "schema_versions")).select(
        "subject", "version", "schema_id", "schema_type", "schema_str"
    )


@F.udf(returnType=T.StringType(), useArrow=False)
def _canonical(text: str | None) -> str | None:
    """One text for all schema texts that parse to equal JSON values."""
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return None


def register_schema(spark: SparkSession, registry: DataFrame, subject: str, schema_text: str, first_id: int = 1) -> DataFrame:
    """The registry after registering ``schema_text`` under ``subject``.

    An identical live version of the subject (equal JSON values) means no
    change.  Otherwise a new version 1 + the subject's highest (deleted ones
    counted) is added, reusing the id of any identical schema in the
    registry, else 1 + the highest id, or ``first_id`` in an empty registry.
    Returns all registry rows with a ``registered`` flag on the added row.
    """
    same = _canonical("schema_str") == F.lit(json.dumps(json.loads(schema_text), sort_keys=True))
    mine = F.col("subject") == subject
    state = registry.select("version", "schema_id", "deleted", mine.alias("mine"), F.coalesce(same, F.lit(False)).alias("same")).agg(
        F.coalesce(F.bool_or(F.col("mine") & F.col("same") & ~F.col("deleted")), F.lit(False)).alias("known"),
        (F.coalesce(F.max(F.when(F.col("mine"), F.col("version"))), F.lit(0)) + 1).alias("version"),
        F.coalesce(F.min(F.when(F.col("same"), F.col("schema_id"))), F.max("schema_id") + 1, F.lit(first_id)).alias("schema_id"),
    )
    added = state.where(~F.col("known")).select(
        F.lit(subject).alias("subject"), "version", "schema_id", F.lit("AVRO").alias("schema_type"), F.lit(schema_text).alias("schema_str"),
        F.lit(False).alias("deleted"), F.current_timestamp().alias("registered_at"), F.lit(True).alias("registered"),
    )
    return registry.withColumn("registered", F.lit(False)).unionByName(added)


def registered_schema_id(spark: SparkSession, registry: DataFrame, subject: str, schema_text: str, table: str | None = None, first_id: int = 1) -> int:
    """The id of ``schema_text`` under ``subject``; where it is new it is registered first.

    The new row is appended to the registry at ``table``; without one, a new version of the registry is written.
    """
    after = register_schema(spark, registry, subject, schema_text, first_id)
    same = _canonical("schema_str") == F.lit(json.dumps(json.loads(schema_text), sort_keys=True))
    found = after.where((F.col("subject") == subject) & ~F.col("deleted") & same).orderBy("version").select("schema_id", "registered").first()
    if found["registered"] and table:
        after.where("registered").drop("registered").write.mode("append").parquet(table)
    elif found["registered"]:
        after.write.parquet(fresh_dir(spark, "schema-registry"))
    return int(found["schema_id"])


def schema_register(
    spark: SparkSession,
    root: str,
    subject: str = "account-requests-value",
    schema_text: str | None = None,
    default_subject: str = "partner-signups-value",
    default_version: int = 3,
) -> DataFrame:
    """Register a schema text under a subject and return its versions afterwards.

    Without a text, the schema of ``default_subject`` at ``default_version``
    is registered.  The new
    registry is persisted to a fresh folder under the shared root.
    """
    registry = read_table(spark, root, "schema_versions")
    if schema_text is None:
        row = registry.where((F.col("subject") == default_subject) & (F.col("version") == default_version)).select("schema_str").limit(1).collect()
        if not row:
            raise RegistryError(f"subject {default_subject!r} has no version {default_version}")
        schema_text = row[0].schema_str
    after = register_schema(spark, registry, subject, schema_text)
    path = fresh_dir(spark, "schema-registry")
    after.write.parquet(path)
    saved = spark.read.parquet(path)
    return saved.where(F.col("subject") == subject).select("subject", "version", "schema_id", "deleted", "registered")


# DuckDB SQL of the jobs above, over views named after the input tables.

LATEST_SCHEMA_SQL = """
SELECT subject, version, schema_id, schema_type, schema_str FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_versions WHERE NOT deleted)
WHERE rn = 1
"""
