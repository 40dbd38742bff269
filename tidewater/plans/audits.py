"""Signups loaded on refs of their own and audited before readers of the user table see them.

A ref holds one topic's UTC day.  It is a folder of rows, and the table on main is a list
of the loaded refs that passed.  Publishing a day thus adds its name to the next list: a
reader sees the whole day or nothing of it, and no row is written twice.
"""

from __future__ import annotations

import uuid
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import wire
from tidewater.functions.avro_rows import decode_nested
from tidewater.functions.avro_schema import record_fields
from tidewater.operators import messages as M
from tidewater.operators.decoding import decode_by_header
from tidewater.operators.publishing import finished
from tidewater.plans.streams import IDS, LINEAGE, USER_FIELDS
from tidewater.sources.registry import Registry, load_registry
from tidewater.sources.tables import fresh_dir, read_table

TEXTS = T.StructType([T.StructField(name, T.StringType()) for name in USER_FIELDS])
ROWS = T.StructType([
    T.StructField("_topic", T.StringType()), T.StructField("_partition", T.IntegerType()), T.StructField("_offset", T.LongType()), *TEXTS,
    T.StructField("unreadable", T.BooleanType()), T.StructField("load", T.StringType()), T.StructField("ref", T.StringType()),
])


def loaded_refs(spark: SparkSession, base: str) -> DataFrame:
    """The rows on every ref under ``base``, sound or not, with the names of their load and ref."""
    loads = finished(spark, f"{base}/loads")
    return spark.read.schema(ROWS).option("basePath", f"{base}/loads").parquet(*loads) if loads else spark.createDataFrame([], ROWS)


def main_table(spark: SparkSession, base: str) -> DataFrame:
    """The user table on main: the rows of the refs that the last audit found sound."""
    audits = finished(spark, f"{base}/main")
    sound = spark.read.schema("load string, ref string").parquet(audits[-1]) if audits else spark.createDataFrame([], "load string, ref string")
    return loaded_refs(spark, base).join(sound, ["load", "ref"], "left_semi").select(*LINEAGE, *USER_FIELDS)


def _decoded(messages: DataFrame, registry: Registry) -> DataFrame:
    """The users in ``messages``, once each, and whether a value is one under a schema with the three texts."""
    texts = {name: {"type": "string"} for name in USER_FIELDS}
    fields = {number: {f["name"]: f["type"] for f in record_fields(avro)} for number, avro in registry.avro.items() if avro["type"] == "record"}
    users = [number for number, types in fields.items() if texts.items() <= types.items()]
    if set(users) <= {number for _, ids in registry.layouts() for number in ids}:
        decoded = decode_by_header(messages, registry, fields={f.name: f.dataType for f in TEXTS})
    else:
        decoded = decode_nested(messages, registry.texts, TEXTS)
    named = F.coalesce(wire.header_schema_id(F.col("value")).isin(users or [-1]), F.lit(False))
    readable = (F.col("status") == "decoded") & named
    return decoded.select(
        *(F.col(c).alias(name) for c, name in zip(IDS, LINEAGE)), *(F.when(readable, F.col(name)).alias(name) for name in USER_FIELDS),
        (F.col("value").isNotNull() & ~readable).alias("unreadable"), F.concat_ws("@", "topic", M.utc_day(F.col("timestamp"))).alias("ref"),
    ).dropDuplicates(list(LINEAGE))


def _audit(spark: SparkSession, base: str, highest_share: Fraction) -> None:
    """Judge every ref by all its loads and list the sound ones as the new state of main."""
    bad, rows = F.count_if("unreadable") * highest_share.denominator, F.count("*") * highest_share.numerator
    refs = loaded_refs(spark, base).groupBy("ref").agg((bad <= rows).alias("sound"), F.collect_set("load").alias("loads"))
    sound = refs.where("sound").select(F.explode("loads").alias("load"), "ref")
    number = len(finished(spark, f"{base}/loads"))
    sound.coalesce(1).write.parquet(f"{base}/main/{number:08d}-{uuid.uuid4().hex}")


def signup_audited_publish(spark: SparkSession, root: str, highest_share: str | float = "0.02", work: str | None = None) -> DataFrame:
    """Load signups day by day on refs, and let the days with few unreadable messages into the user table on main.

    A day of a topic is sound if at most ``highest_share`` of its messages are unreadable,
    those without a value included in the whole.  Other days stay on their ref under
    ``work``.  A run with the same ``work`` loads the messages that came since, judges their
    days again as a whole, and changes nothing if there are none.  Messages of a load that
    failed are loaded again, as nobody reads an unfinished one.
    """
    base = work or fresh_dir(spark, "audited-signups")
    messages = read_table(spark, root, "topic_messages").select(*IDS, "timestamp", "value")
    loads = finished(spark, f"{base}/loads")
    if loads:
        held = loaded_refs(spark, base).select(*(F.col(name).alias(c) for c, name in zip(IDS, LINEAGE)))
        messages = messages.join(held, list(IDS), "left_anti")
    if not loads or not messages.isEmpty():
        rows = _decoded(messages, load_registry(read_table(spark, root, "schema_versions")))
        rows.hint("rebalance", "ref").write.partitionBy("ref").parquet(f"{base}/loads/load={uuid.uuid4().hex}")
    audits = finished(spark, f"{base}/main")
    if not audits or int(audits[-1].rsplit("/", 1)[-1].split("-")[0]) < len(finished(spark, f"{base}/loads")):
        _audit(spark, base, Fraction(str(highest_share)))
    return main_table(spark, base)
