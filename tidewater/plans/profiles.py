"""Account profiles: nested values decoded, the current profile per account, and what follows from it."""

from __future__ import annotations

import contextlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import wire
from tidewater.functions.avro_encode import reencode
from tidewater.functions.avro_rows import decode_nested
from tidewater.functions.avro_schema import value_type, widened
from tidewater.operators.buckets import read_keyed, row_type, upsert
from tidewater.operators.decoding import decode_by_header, decode_key
from tidewater.operators.keyed import MICROS_PER_MINUTE, first_at_or_after
from tidewater.plans import streams
from tidewater.plans.streams import IDS, LINEAGE, Trigger, current_reviews
from tidewater.sources.registry import latest_value_schema, load_registry, schema_id_of
from tidewater.sources.tables import fresh_dir, read_table, stored, table_path
from tidewater.streaming import sinks as S

TEXT = T.StringType()
ADDRESS = T.StructType().add("street", TEXT).add("city", TEXT).add("postcode", TEXT).add("tags", T.ArrayType(TEXT))
PROFILE = (
    T.StructType().add("accountId", TEXT).add("emails", T.ArrayType(TEXT)).add("settings", T.MapType(TEXT, TEXT)).add("updatedAt", T.TimestampType())
    .add("addresses", T.ArrayType(ADDRESS)).add("birthDate", T.DateType()).add("plan", TEXT).add("balance", T.DecimalType(12, 2))
)
#: Of an account's messages the one with the highest of these counts, in whatever order they land.
NEWEST = ("timestamp", "partition", "offset", "landed_at", "value")


def decoded_profiles(spark: SparkSession, root: str, messages: DataFrame | None = None, fields: T.StructType = PROFILE) -> DataFrame:
    """Profile messages with ``status``, ``reason`` and the profile's fields."""
    texts = load_registry(read_table(spark, root, "profile_schemas")).texts
    return decode_nested(read_table(spark, root, "profile_messages") if messages is None else messages, texts, fields)


def decode_nested_values(spark: SparkSession, root: str) -> DataFrame:
    """Every profile message decoded by its own schema, with arrays, maps and logical types as typed columns."""
    return decoded_profiles(spark, root).select(*IDS, "landed_at", "status", "reason", *PROFILE.names)


def _with_account(spark: SparkSession, root: str, decoded: DataFrame) -> DataFrame:
    """Messages with a framed key and a readable value or none."""
    keyed = decode_key(decoded, load_registry(read_table(spark, root, "profile_schemas")))
    return keyed.where("key_format = 'avro' and status <> 'rejected'").withColumnRenamed("msg_key", "account_key")


def _newest(messages: DataFrame, fields: T.StructType = PROFILE) -> DataFrame:
    """The deciding message of every account."""
    kept = ("status", *NEWEST, *fields.names)
    return messages.groupBy("account_key").agg(F.max_by(F.struct(*kept), F.struct(*NEWEST)).alias("m")).select("account_key", "m.*")


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The newest readable profile message per account; ``status`` is ``tombstone`` for deleted ones."""
    return _newest(_with_account(spark, root, decoded_profiles(spark, root)))


def _brought_fields(messages: DataFrame, schemas: DataFrame, known: T.StructType) -> T.StructType:
    """``known`` with the fields that the schemas named by ``messages`` add; recursive ones add none."""
    registry = load_registry(schemas)
    for row in messages.select(wire.header_schema_id(F.col("value")).alias("id")).distinct().orderBy("id").collect():
        if (avro := registry.avro.get(row["id"])) and avro["type"] == "record":
            with contextlib.suppress(RecursionError):
                known = widened(known, value_type(avro))
    return known


def profile_table_sync(spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits) -> DataFrame:
    """Follow the profile topic as a stream and keep one row per live account.

    A batch writes only what it changes (:mod:`tidewater.operators.buckets`).  The table gains
    a column when a message's schema first brings its field.  Deletions stay as marks, as an
    older profile may land after them.  Unreadable messages go to ``quarantine`` with their
    reason.  ``work``, ``trigger`` and ``limits`` are those of :mod:`tidewater.plans.streams`.
    """
    base = work or fresh_dir(spark, "profiles")
    table = f"{base}/accounts"
    source = S.read_topic_stream(spark, table_path(root, "profile_messages"), topic="account-profiles", **limits)

    def fields(before: int | None = None) -> T.StructType:
        held = row_type(spark, table, before) or T.StructType()
        return widened(PROFILE, T.StructType([f for f in held if f.name not in ("account_key", "status", *NEWEST)]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        with S.computed_once(batch) as once:
            brought = _brought_fields(once, read_table(spark, root, "profile_schemas"), fields(batch_id))
            decoded = decoded_profiles(spark, root, once if "landed_at" in once.columns else once.withColumn("landed_at", F.col("timestamp")), brought)
            decoded.where("status = 'rejected'").select(*IDS, "reason", "value").write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
            upsert(_with_account(spark, root, decoded), table, "account_key", lambda rows: _newest(rows, brought), batch_id)

    S.run_stream(source, sink, f"{base}/_checkpoint", trigger)
    final = fields()
    held = read_keyed(spark, table, lambda rows: _newest(rows, final))
    if held is None:
        return spark.createDataFrame([], T.StructType([T.StructField("account_key", T.StringType()), *final]))
    return held.where("status = 'decoded'").select("account_key", *final.names)


def profile_change_feed(spark: SparkSession, root: str, since: str = "2026-05-11T00:00:00Z", until: str | None = None) -> DataFrame:
    """The profiles created, changed or deleted between two moments, with their new values.

    A moment's state is what had landed before it; without ``until`` it is all that has.
    Both states come from one pass over the messages.
    """
    messages, compared = _with_account(spark, root, decoded_profiles(spark, root)), F.struct("status", *PROFILE.names)

    def state(moment: str | None) -> Column:
        order = F.struct(*NEWEST)
        return F.max_by(compared, order if moment is None else F.when(F.col("landed_at") < F.lit(moment).cast("timestamp"), order))

    both = messages.groupBy("account_key").agg(state(since).alias("old"), state(until).alias("new"))
    there = lambda side: F.coalesce(F.col(f"{side}.status") == "decoded", F.lit(False))

    def value(side: str, field: T.StructField) -> Column:
        column = F.col(f"{side}.{field.name}")
        return F.sort_array(F.map_entries(column)) if isinstance(field.dataType, T.MapType) else column

    differing = F.array_sort(F.array_compact(F.array(*(F.when(~value("old", f).eqNullSafe(value("new", f)), F.lit(f.name)) for f in PROFILE))))
    change = F.when(there("old") & there("new"), "update").when(there("new"), "insert").when(there("old"), "delete")
    changes = both.withColumn("change", change).withColumn("changed_fields", F.when(F.col("change") == "update", differing))
    return changes.where("change is not null and (changed_fields is null or size(changed_fields) > 0)").select(
        "account_key", "change", "changed_fields", *(F.when(F.col("change") != "delete", F.col(f"new.{name}")).alias(name) for name in PROFILE.names)
    )


SIGNUP_PROFILES = "topic string, partition int, offset long, account_key string, signup_at timestamp, profile_at timestamp"


def signup_profile_join(spark: SparkSession, root: str, hours: int = 24, work: str | None = None, trigger: Trigger = None, **limits) -> DataFrame:
    """Join the streams of signups and profiles: the first profile of the same account within ``hours`` of each signup.

    A batch is stored first, and then the accounts it names are matched again around its
    time span.  A signup whose match changes gets a further row, of which the earliest
    profile counts; so messages may land in any order, and a replayed batch changes nothing.
    """
    base, span = work or fresh_dir(spark, "signup-profiles"), hours * 3_600_000_000
    seen, matches = f"{base}/seen", f"{base}/matches"
    columns = [*IDS, "timestamp", "key"]
    signups = S.read_topic_stream(spark, table_path(root, "topic_messages"), **limits).where("value is not null")
    if "kafka_servers" in limits:
        signups = signups.where("topic <> 'account-profiles'")
    profiles = S.read_topic_stream(spark, table_path(root, "profile_messages"), topic="account-profiles", **limits).where("value is not null")
    both = signups.select(*columns, F.lit(True).alias("signup")).unionByName(profiles.select(*columns, F.lit(False).alias("signup")))
    keyed = decode_key(both, load_registry(read_table(spark, root, "schema_versions"))).where("key_format = 'avro'")
    rows = keyed.select(*IDS, "signup", F.col("msg_key").alias("account_key"), F.unix_micros("timestamp").alias("at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        with S.computed_once(batch) as once:
            low, high = once.agg(F.min("at"), F.max("at")).first()
            if low is None:
                return
            once.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(seen)
            near = spark.read.parquet(seen).where(F.col("at").between(low - span, high + span)).join(once.select("account_key").distinct(), "account_key", "left_semi")
            events = near.where("not signup").select("account_key", "at", "batch_id")
            found = first_at_or_after(near.where("signup").drop("signup").distinct(), events, ["account_key"], "at", MICROS_PER_MINUTE)
            in_time = F.when(F.col("found.at") <= F.col("at") + span, F.col("found.at"))
            changed = (F.col("batch_id") == batch_id) | ((F.col("found.batch_id") == batch_id) & in_time.isNotNull())
            found.where(changed).select(*IDS, "account_key", "at", in_time.alias("profile")).write.mode("append").parquet(matches)

    S.run_stream(rows, sink, f"{base}/_checkpoint", trigger)
    if not S.path_exists(spark, matches):
        return spark.createDataFrame([], SIGNUP_PROFILES)
    best = spark.read.parquet(matches).groupBy(*IDS, "account_key", "at").agg(F.min("profile").alias("profile"))
    return best.select(*IDS, "account_key", F.timestamp_micros("at").alias("signup_at"), F.timestamp_micros("profile").alias("profile_at"))


def topic_schema_upgrade(
    spark: SparkSession, root: str, subject: str = "account-profiles-value", version: int | None = None, target: str | None = None
) -> DataFrame:
    """Republish the profile topic with every readable value under one schema, the subject's newest live one or a given ``version``.

    Each message goes once, whatever its repeated deliveries, under its old position and key
    to the topic at ``target``.  Messages whose value can't be read or resolved are written
    beside it, in the folder ``left_out``, with the reason.
    """
    schemas = read_table(spark, root, "profile_schemas")
    chosen = latest_value_schema(schemas, subject)[1] if version is None else schema_id_of(schemas, subject, version)
    first = F.min(F.struct("landed_at", "value", "key")).alias("m")
    messages = read_table(spark, root, "profile_messages").groupBy(*IDS).agg(first).select(*IDS, "m.key", "m.value")
    base = target or fresh_dir(spark, "upgraded-topic")
    changed = stored(reencode(messages, load_registry(schemas).texts, chosen), "upgraded-messages")
    changed.where("reason is not null").select(*IDS, "key", "value", "reason").write.mode("append").parquet(f"{base}/left_out")
    upgraded = changed.where("reason is null").select(*IDS, "key", F.col("new_value").alias("value"))
    upgraded.write.mode("append").parquet(f"{base}/messages")
    return upgraded


def deleted_account_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The user table without the rows that came from messages of deleted accounts, written as a new version."""
    deleted = current_profiles(spark, root).where("status = 'tombstone'").select(F.col("account_key").alias("msg_key"))
    signups = decode_key(read_table(spark, root, "topic_messages").select(*IDS, "key"), load_registry(read_table(spark, root, "schema_versions")))
    erased = signups.join(deleted, "msg_key", "left_semi").select(*(F.col(c).alias(name) for c, name in zip(IDS, LINEAGE))).distinct()
    users = read_table(spark, root, "landed_users")
    return stored(users.join(erased, list(LINEAGE), "left_anti").select(users.columns), "users-without-deleted")


def account_table_build(spark: SparkSession, root: str) -> DataFrame:
    """One row per account with its signups, current profile and review verdict."""
    registry = load_registry(read_table(spark, root, "schema_versions"))
    log = read_table(spark, root, "topic_messages").select(*IDS, "timestamp", "key", "value")
    signups = decode_key(decode_by_header(log, registry, fields={"email": T.StringType()}), registry)
    signups = signups.where("key_format = 'avro' and status = 'decoded'").select(F.col("msg_key").alias("account_key"), *IDS, "timestamp", "email").distinct()
    per_signup = signups.groupBy("account_key").agg(
        F.count("*").alias("signups"), F.min("timestamp").alias("first_signup_at"),
        F.max_by("email", F.struct("timestamp", "topic", "partition", "offset")).alias("email"),
    )
    messages = _with_account(spark, root, decoded_profiles(spark, root))
    seen = messages.groupBy("account_key").agg(
        F.bool_or(F.col("status") == "decoded").alias("readable"),
        F.max_by(F.struct("plan", _count("addresses").alias("addresses")), F.struct(*NEWEST)).alias("profile"),
    ).where("readable")
    reviews = current_reviews(read_table(spark, root, "account_reviews")).select(F.col("msg_key").alias("account_key"), "verdict")
    return per_signup.join(seen, "account_key", "full").join(reviews, "account_key", "left").select(
        "account_key", F.coalesce("signups", F.lit(0)).cast("long").alias("signups"), "first_signup_at", "email",
        "profile.plan", "profile.addresses", "verdict",
    )


def _count(array: str) -> Column:
    return F.when(F.col(array).isNotNull(), F.size(array))


def landing_delay_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and hour of landing: messages, and the median, 99th percentile and worst delay since creation."""
    messages = read_table(spark, root, "profile_messages").groupBy(*IDS).agg(F.min("landed_at").alias("landed"), F.min("timestamp").alias("created"))
    delay = F.unix_micros("landed") - F.unix_micros("created")
    return messages.groupBy("topic", F.date_trunc("hour", "landed").alias("landed_hour")).agg(
        F.count("*").alias("messages"), F.percentile_approx(delay, 0.5, 1000).alias("p50_us"), F.percentile_approx(delay, 0.99, 1000).alias("p99_us"), F.max(delay).alias("max_us")
    )


def stream_ingest_throughput(spark: SparkSession, root: str, files: int = 64, per_batch: tuple[int, ...] = (4, 64)) -> DataFrame:
    """Rows per second of the streaming ingest over ``files`` landed files, for several numbers of files per micro-batch."""
    landed, out = fresh_dir(spark, "landed-files"), []
    read_table(spark, root, "topic_messages").repartition(files).write.parquet(table_path(landed, "topic_messages"))
    read_table(spark, root, "schema_versions").write.parquet(table_path(landed, "schema_versions"))
    for size in per_batch:
        table, began = f"{fresh_dir(spark, 'timed-users')}/users", time.monotonic()
        users = streams.ingest(spark, landed, table, max_files_per_trigger=size)
        seconds = time.monotonic() - began
        rows, batches = users.agg(F.count("*"), F.count_distinct("_batch_id")).first()
        out.append((size, batches, rows, seconds, rows / seconds))
    return spark.createDataFrame(out, "files_per_batch int, batches long, rows_written long, seconds double, rows_per_second double")
