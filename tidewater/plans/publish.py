"""Bulk publishing of signup requests: parsing, validation, keys, encoding,
and the publish job that appends framed messages to their topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.avro_encode import encode_json
from tidewater.operators import records as R
from tidewater.operators.publishing import append_once, remembered
from tidewater.plans.registry_jobs import registered_schema_id
from tidewater.sources.registry import load_registry
from tidewater.sources.tables import fresh_dir, read_table

KEY_SCHEMA_ID = 3
VALUE_SCHEMA_ID = 11
VALUE_SUBJECT_SUFFIX = "-value"


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publish_requests")


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once to a fresh folder under the shared root and read it
    back, so random or time-dependent columns stay fixed when read again."""
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def json_to_records(spark: SparkSession, root: str) -> DataFrame:
    """Each request's JSON text parsed into email, firstName and lastName."""
    with R.duplicate_members_last_wins(spark):
        out = R.parse_records(_requests(spark, root).select("request_id", "json"))
        return out.select("request_id", "parsed", *R.RECORD_FIELDS)


def default_record_key(spark: SparkSession, root: str) -> DataFrame:
    """Each request's message key: the supplied key, or a fresh random UUID,
    materialised so the keys stay the same when read again."""
    keyed = R.with_message_key(_requests(spark, root).select("request_id", "key"))
    return materialize(spark, keyed.select("request_id", "msg_key", "generated"), "record-keys")


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Requests checked against the three-string value schema: valid, or the
    first failing reason."""
    with R.duplicate_members_last_wins(spark):
        valid, rejected = R.split_valid(_requests(spark, root).select("request_id", "json"))
        both = valid.unionByName(rejected)
        return both.select("request_id", F.col("reason").isNull().alias("valid"), "reason")


def encode_values(spark: SparkSession, root: str, subject: str = "account-requests-value", schema: str | None = None) -> DataFrame:
    """Each valid request's record as a framed Avro value, in upper-case hex.

    The schema is registered under ``subject`` first if it is new there.  Without one, the
    signup schema of three strings is used; any other takes the requests whose JSON fits it.
    """
    registry = read_table(spark, root, "schema_versions")
    text = schema or load_registry(registry).texts[VALUE_SCHEMA_ID]
    schema_id, requests = registered_schema_id(spark, registry, subject, text), _requests(spark, root).select("request_id", "json")
    if schema:
        return encode_json(requests, schema, schema_id).where("new_value is not null").select("request_id", F.hex("new_value").alias("value_hex"))
    with R.duplicate_members_last_wins(spark):
        valid, _ = R.split_valid(requests)
        return valid.select("request_id", F.hex(R.encode_record(schema_id)).alias("value_hex"))


def encode_keys(spark: SparkSession, root: str, schema_id: int = KEY_SCHEMA_ID) -> DataFrame:
    """Each supplied request key as a framed Avro string, in upper-case hex."""
    req = _requests(spark, root).where(F.col("key").isNotNull() & (F.col("key") != ""))
    return req.select("request_id", F.hex(R.encode_key(F.col("key"), schema_id)).alias("key_hex"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    subjects = read_table(spark, root, "schema_versions").select("subject").distinct()
    req = _requests(spark, root)
    known = req.join(
        subjects.select(F.col("subject").alias("__subject")),
        F.concat(F.col("topic"), F.lit(VALUE_SUBJECT_SUFFIX)) == F.col("__subject"),
        "left",
    ).withColumn("__known", F.col("__subject").isNotNull()).drop("__subject")
    checked = R.parse_records(known, "json")
    return checked.withColumn(
        "outcome", F.when(~F.col("__known"), "unknown_topic").otherwise(F.coalesce(F.col("reason"), F.lit("published")))
    ).drop("__known")


def publish_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per topic and outcome of a bulk publish run."""
    with R.duplicate_members_last_wins(spark):
        out = _outcomes(spark, root)
        return out.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def signup_bulk_publish(spark: SparkSession, root: str, target: str | None = None, batch: str | None = None) -> DataFrame:
    """Publish every valid request as a keyed, framed Avro message on its topic.

    Returns one row per request with its outcome and, for published ones,
    the message key, partition, offset and framed key and value in hex.
    The partition is a hash of the key over the topic's partitions; offsets
    continue each partition's log in request order.  The published
    messages are appended to the topic log at ``target``.  The folder ``batch``
    fixes their keys and offsets before that, so a failed call repeated with
    the same folders appends each message once, under the same key.  Both are
    fresh folders under the shared root by default.
    """
    with R.duplicate_members_last_wins(spark):
        out = _outcomes(spark, root)
    log = read_table(spark, root, "topic_messages")
    parts = log.groupBy("topic").agg(F.sort_array(F.collect_set("partition")).alias("__parts"))
    ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("__end"))
    ok = F.col("outcome") == "published"
    base = batch or fresh_dir(spark, "publish-batch")
    keyed = remembered(spark, f"{base}/keys", lambda: R.with_message_key(out.where(ok)).select("request_id", "topic", "msg_key", *R.RECORD_FIELDS))
    placed = keyed.join(parts, "topic", "left").withColumn(
        "partition",
        F.element_at("__parts", (F.pmod(F.xxhash64("msg_key"), F.size("__parts")) + 1).cast("int")),
    )
    seq = R.blocked_row_number(placed, ["topic", "partition"], ["request_id"])
    numbered = seq.join(ends, ["topic", "partition"], "left").withColumn(
        "offset", F.coalesce(F.col("__end"), F.lit(-1)) + F.col("seq")
    )
    placed = numbered.select("request_id", "topic", "partition", "offset", "msg_key", *R.RECORD_FIELDS)
    pub = remembered(spark, f"{base}/places", lambda: placed)
    pub = pub.withColumn("__key", R.encode_key(F.col("msg_key"), KEY_SCHEMA_ID)).withColumn(
        "__value", R.encode_record(VALUE_SCHEMA_ID)
    )
    messages = pub.select(
        F.col("__key").alias("key"), F.col("__value").alias("value"), "topic", "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    append_once(spark, messages, target or fresh_dir(spark, "published-messages"))
    published = pub.select(
        "request_id", "topic", F.lit("published").alias("status"), F.lit(None).cast("string").alias("reason"),
        F.col("msg_key").alias("key"), F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.hex("__key").alias("key_hex"), F.hex("__value").alias("value_hex"),
    )
    rejected = out.where(~ok).select(
        "request_id", "topic", F.lit("rejected").alias("status"), F.col("outcome").alias("reason"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("string").alias("key_hex"),
        F.lit(None).cast("string").alias("value_hex"),
    )
    return published.unionByName(rejected).select(
        "request_id", "topic", "status", "reason", "key", "partition", "offset", "key_hex", "value_hex"
    )

