"""Streaming jobs: topic scans, ingest into the user table, resume after a
crash, header-checked ingest with quarantine, running counts, watermarked
aggregates, dead-letter republishing and enrichment with review verdicts.

Every job reads the message log as a stream from the earliest offset and returns
the table it wrote.  It keeps the table and its checkpoint in the folder ``work``:
a run with the same folder goes on where the last one ended, and without one a
run starts anew under the shared root.  Jobs stop at the end of the input unless a
``trigger`` says otherwise, and take ``limits`` per micro-batch: files for landed
messages (``max_files_per_trigger``), offsets for a broker (``kafka_servers`` and
``max_offsets_per_trigger``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro_schema import record_fields, spark_type
from tidewater.operators import messages as M
from tidewater.operators import records as R
from tidewater.operators.decoding import SIGNUP_FIELDS, decode_by_header, decode_key, decode_pinned, registry_fields
from tidewater.operators.schemas import can_read
from tidewater.operators.seen import RANGES, unseen, with_seen
from tidewater.operators.tables import copy_table
from tidewater.plans.decoded import trim_ws
from tidewater.sources.registry import latest_value_schema, load_registry
from tidewater.sources.tables import fresh_dir, read_table, table_path
from tidewater.streaming import sinks as S

LINEAGE = ("_topic", "_partition", "_offset")
IDS = ("topic", "partition", "offset")
USER_FIELDS = ["email", "firstName", "lastName"]
Trigger = Mapping[str, object] | None


def _stream(spark: SparkSession, root: str, topic: str | None, **limits) -> DataFrame:
    return S.read_topic_stream(spark, table_path(root, "topic_messages"), topic=topic, **limits)


def topic_stream_scan(
    spark: SparkSession, root: str, topic: str = "account-requests", work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Subscribe to one topic from the earliest offset and land each message's
    envelope once, whatever the repeated deliveries."""
    base = work or fresh_dir(spark, "topic-scan")
    table = f"{base}/table"
    src = _stream(spark, root, topic, **limits).select(*M.ENVELOPE)
    S.run_stream(src, S.append_new(spark, table, IDS), S.checkpoint_path(base, "main", "scan", topic), trigger)
    return spark.read.parquet(table)


def ingest(
    spark: SparkSession,
    root: str,
    table: str,
    topic: str = "account-requests",
    ref: str = "main",
    warehouse: str | None = None,
    trigger: Trigger = None,
    **limits,
) -> DataFrame:
    """Stream a topic from its earliest offset into the user table at ``table``.

    The subject's latest live value schema is fetched once at start (an
    error if there is none).  Every value is read with it after skipping the
    five header bytes unchecked; a failed decode or a NULL value lands as an
    all-NULL row.  Rows carry lineage columns and each micro-batch is
    appended once, so a restart neither loses nor repeats messages.
    """
    _, _, schema = latest_value_schema(read_table(spark, root, "schema_versions"), f"{topic}-value")
    names = [f["name"] for f in record_fields(schema)]
    src = _stream(spark, root, topic, **limits).select("topic", "partition", "offset", "value")
    dec = decode_pinned(src, schema)
    rows = dec.select(
        *[F.col(n) for n in names if n in USER_FIELDS],
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.col("offset").alias("_offset"),
    )
    cp = S.checkpoint_path(warehouse or table + "_meta", ref, table.rstrip("/").rsplit("/", 1)[-1], topic)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A batch that starts the table has no rows to be compared with, so it is only read to be written.
        with S.computed_once(batch, several_reads=S.path_exists(spark, table)) as once:
            new = S.only_new(spark, once, table, LINEAGE)
            new.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).withColumn("_ingested_at", F.current_timestamp()).write.mode(
                "append"
            ).parquet(table)

    S.run_stream(rows, sink, cp, trigger)
    spark.catalog.refreshByPath(table)
    return spark.read.parquet(table)


def signup_stream_ingest(
    spark: SparkSession, root: str, topic: str = "account-requests", work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Ingest a topic into a user table; plain reads hide the lineage."""
    table = f"{work or fresh_dir(spark, 'user-table')}/users"
    out = ingest(spark, root, table, topic, trigger=trigger, **limits)
    return out.select(*USER_FIELDS)


def signup_stream_resume(
    spark: SparkSession, root: str, topic: str = "account-requests", work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Restart ingest into the table an earlier, crashed run partly filled.

    The table is the landed user table (copied, since inputs are read-only);
    messages it already names by lineage, a replayed batch included, are
    skipped and only new rows are appended.  A run with the same ``work`` goes
    on from its checkpoint, with the table as it then is.
    """
    table = f"{work or fresh_dir(spark, 'user-table')}/users"
    if not S.path_exists(spark, table):
        copy_table(spark, read_table(spark, root, "landed_users"), table)
    out = ingest(spark, root, table, topic, trigger=trigger, **limits)
    return out.select(*USER_FIELDS, *LINEAGE)


def signup_topics_ingest(spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits) -> DataFrame:
    """Stream every signup topic into one user table that gains a column when a message first brings its field.

    The table starts with email and names; its other columns come from the registered
    schemas of the messages that have landed, and rows written before read NULL in them.
    A schema that gives a field another type than its column has is refused: its messages
    land as all-NULL rows, as unreadable ones do.
    """
    registry = load_registry(read_table(spark, root, "schema_versions"))
    types = {name: T.StringType() for name in USER_FIELDS}
    types |= {name: kind for name, kind in registry_fields(registry).items() if name not in types}
    brings = {number: {f["name"]: spark_type(f["type"]) for f in record_fields(avro)} for number, avro in registry.avro.items()}
    refused = [number for number, fields in brings.items() if any(types[name] != kind for name, kind in fields.items())]
    base = work or fresh_dir(spark, "all-signups")
    table, added = f"{base}/users", f"{base}/added_columns"
    decoded = decode_by_header(_stream(spark, root, None, **limits).select(*IDS, "value"), registry, fields=types)
    fits = (F.col("status") == "decoded") & ~F.col("schema_id").isin(refused or [-1])
    rows = decoded.select(
        *(F.col(c).alias(name) for c, name in zip(IDS, LINEAGE)), F.when(fits, F.col("schema_id")).alias("schema_id"),
        *(F.when(fits, F.col(name)).alias(name) for name in types),
    )

    def columns() -> list[str]:
        held = {r["name"] for r in spark.read.parquet(added).distinct().collect()} if S.path_exists(spark, added) else set()
        return [name for name in types if name in held or name in USER_FIELDS]

    def sink(batch: DataFrame, batch_id: int) -> None:
        with S.computed_once(batch) as once:
            schemas = [r["schema_id"] for r in once.where("schema_id is not null").select("schema_id").distinct().collect()]
            new = {name for number in schemas for name in brings[number]} - set(columns())
            if new:
                spark.createDataFrame([(name,) for name in sorted(new)], "name string").coalesce(1).write.mode("append").parquet(added)
            S.only_new(spark, once, table, LINEAGE).select(*LINEAGE, *columns()).write.mode("append").parquet(table)

    S.run_stream(rows, sink, f"{base}/_checkpoint", trigger)
    places = [T.StructField(name, kind) for name, kind in zip(LINEAGE, (T.StringType(), T.IntegerType(), T.LongType()))]
    widened = T.StructType([*places, *(T.StructField(name, types[name]) for name in columns())])
    return spark.read.schema(widened).parquet(table) if S.path_exists(spark, table) else spark.createDataFrame([], widened)


def _resolvable_ids(registry, reader) -> list[int]:
    return [sid for sid, w in registry.avro.items() if can_read(reader, w)]


def signup_stream_ingest_resolved(
    spark: SparkSession, root: str, topic: str = "account-requests", work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Ingest decoding each value by its own header and resolving it to the
    subject's latest schema; rejects go to a quarantine table with a reason."""
    sv = read_table(spark, root, "schema_versions")
    reg = load_registry(sv)
    _, _, reader = latest_value_schema(sv, f"{topic}-value")
    fields = {f["name"]: SIGNUP_FIELDS.get(f["name"], T.StringType()) for f in record_fields(reader)}
    ok_ids = _resolvable_ids(reg, reader)
    base = work or fresh_dir(spark, "resolved-ingest")
    table, quarantine = f"{base}/users", f"{base}/quarantine"
    src = _stream(spark, root, topic, **limits).select("topic", "partition", "offset", "timestamp", "value")
    dec = decode_by_header(src, reg, fields=fields)
    unresolvable = (F.col("status") == "decoded") & ~F.col("schema_id").isin(ok_ids or [-1])
    dec = dec.withColumn("reason", F.when(unresolvable, "unresolvable").otherwise(F.col("reason")))
    dec = dec.withColumn("status", F.when(unresolvable, "rejected").otherwise(F.col("status")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("status") != "rejected").select(
            F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.col("offset").alias("_offset"), *fields
        )
        S.only_new(spark, good.distinct(), table, LINEAGE).write.mode("append").parquet(table)
        bad = batch.where(F.col("status") == "rejected").select("topic", "partition", "offset", "reason", "value", "timestamp")
        S.only_new(spark, bad.distinct(), quarantine, IDS).write.mode("append").parquet(quarantine)
        batch.unpersist()

    S.run_stream(dec, sink, S.checkpoint_path(base, "main", "users", topic), trigger)
    return spark.read.parquet(table).select("_partition", "_offset", *fields)


def rejected_message_quarantine(
    spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Stream both topics, append every message its own header's schema cannot
    read to a quarantine table with the reason and original bytes, and let
    decoded messages continue to the target table."""
    reg = load_registry(read_table(spark, root, "schema_versions"))
    base = work or fresh_dir(spark, "quarantine")
    target, quarantine = f"{base}/decoded", f"{base}/quarantine"
    dec = decode_by_header(_stream(spark, root, None, **limits).select("topic", "partition", "offset", "timestamp", "value"), reg)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.where(F.col("status") == "rejected").select("topic", "partition", "offset", "reason", "value", "timestamp")
        S.only_new(spark, bad.distinct(), quarantine, IDS).write.mode("append").parquet(quarantine)
        good = batch.where(F.col("status") == "decoded").select("topic", "partition", "offset", *SIGNUP_FIELDS)
        S.only_new(spark, good.distinct(), target, IDS).write.mode("append").parquet(target)
        batch.unpersist()

    S.run_stream(dec, sink, S.checkpoint_path(base, "main", "quarantine", "all"), trigger)
    if not S.path_exists(spark, quarantine):
        return spark.createDataFrame([], "topic string, partition int, offset bigint, reason string, value binary, timestamp timestamp")
    return spark.read.parquet(quarantine)


COUNTS = "topic string, decoded bigint, tombstones bigint, rejected bigint, messages bigint"


def stream_signup_counts_by_topic(
    spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Running per-topic counts of decoded, tombstone and rejected messages.

    A message counts once in whatever batches its deliveries land.  The job keeps
    the ranges of offsets it has counted beside the counts.  Both are written per
    micro-batch under the batch id; a replayed batch finds its output and is skipped,
    so a restart never counts twice.  Returns the counts after the last batch.
    """
    reg = load_registry(read_table(spark, root, "schema_versions"))
    base = work or fresh_dir(spark, "stream-counts")
    dec = decode_by_header(_stream(spark, root, None, **limits).select("topic", "partition", "offset", "value"), reg, fields={})
    rows = dec.select("topic", "partition", "offset", "status")

    def latest(kind: str, before: int) -> DataFrame | None:
        path = f"{base}/{kind}"
        if not S.path_exists(spark, path):
            return None
        df = spark.read.parquet(path).where(F.col("batch_id") < before)
        top = df.agg(F.max("batch_id")).collect()[0][0]
        return None if top is None else df.where(F.col("batch_id") == top).drop("batch_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = f"{base}/counts/batch_id={batch_id}"
        if S.path_exists(spark, done):
            return
        ranges = latest("counted", batch_id)
        with S.computed_once(batch) as once:
            add(once, spark.createDataFrame([], RANGES) if ranges is None else ranges, batch_id, done)

    def add(once: DataFrame, ranges: DataFrame, batch_id: int, done: str) -> None:
        fresh = unseen(once, ranges)
        counts = fresh.groupBy("topic").agg(
            F.count_if(F.col("status") == "decoded").alias("decoded"),
            F.count_if(F.col("status") == "tombstone").alias("tombstones"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
        )
        prev = latest("counts", batch_id)
        if prev is not None:
            counts = counts.unionByName(prev.drop("messages")).groupBy("topic").agg(
                *[F.sum(c).alias(c) for c in ("decoded", "tombstones", "rejected")]
            )
        counts = counts.withColumn("messages", F.col("decoded") + F.col("tombstones") + F.col("rejected"))
        with_seen(ranges, once).write.mode("overwrite").parquet(f"{base}/counted/batch_id={batch_id}")
        counts.select("topic", *[F.col(c).cast("bigint") for c in ("decoded", "tombstones", "rejected", "messages")]).write.mode(
            "overwrite"
        ).parquet(done)

    S.run_stream(rows, sink, f"{base}/_checkpoint", trigger)
    final = latest("counts", 1 << 62)
    return final if final is not None else spark.createDataFrame([], COUNTS)


def watermarked_hourly_counts(
    spark: SparkSession, root: str, delay: str = "1 hour", work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Hourly non-tombstone message counts per topic with a one-hour event-time
    watermark: a window is emitted once the watermark passes its end, and
    messages arriving after that are dropped.  Repeated deliveries inside the
    watermark are dropped first."""
    base = work or fresh_dir(spark, "hourly-counts")
    src = _stream(spark, root, None, **limits).where(F.col("value").isNotNull()).select("topic", "partition", "offset", "timestamp")
    agg = (
        src.withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(list(IDS))
        .groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("signups"))
        .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "signups")
    )
    out = f"{base}/table"
    q = (
        agg.writeStream.format("parquet").outputMode("append").option("path", out)
        .option("checkpointLocation", f"{base}/_checkpoint").trigger(**(trigger or {"availableNow": True})).start()
    )
    q.awaitTermination()
    return spark.read.schema("topic string, window_start timestamp, window_end timestamp, signups bigint").parquet(out)


def stream_dedup_within_watermark(
    spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """The message stream without repeated deliveries, whenever they land.

    Deduplication under a watermark would also drop first deliveries that are older
    than it.  This job keeps no state in memory instead: it looks each batch up in the
    table it has written, in the batch's own offset ranges only.
    """
    table = f"{work or fresh_dir(spark, 'dedup-stream')}/table"
    src = _stream(spark, root, None, **limits).select(*M.ENVELOPE)
    S.run_stream(src, S.append_new(spark, table, IDS), f"{table}_checkpoint", trigger)
    return spark.read.schema(src.schema).parquet(table)


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Each key's current review: the latest non-NULL verdict by reviewed_at
    (ties: higher review_id), trimmed and lower-cased."""
    live = reviews.where(F.col("verdict").isNotNull())
    best = live.groupBy("msg_key").agg(
        F.max_by(F.struct("verdict", "reviewed_at"), F.struct("reviewed_at", "review_id")).alias("b")
    )
    return best.select("msg_key", F.lower(trim_ws(F.col("b.verdict"))).alias("verdict"), F.col("b.reviewed_at").alias("reviewed_at"))


def reviewed_signups_enriched(
    spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Decoded signups of both topics, streamed and joined to the current
    review of their key (a static table)."""
    reg = load_registry(read_table(spark, root, "schema_versions"))
    reviews = current_reviews(read_table(spark, root, "account_reviews"))
    base = work or fresh_dir(spark, "enriched")
    table = f"{base}/table"
    src = _stream(spark, root, None, **limits).select("topic", "partition", "offset", "key", "value")
    dec = decode_key(decode_by_header(src, reg, fields={"email": T.StringType()}), reg)
    used = dec.where((F.col("status") == "decoded") & (F.col("key_format") == "avro"))
    joined = used.join(reviews, "msg_key").select("topic", "partition", "offset", "msg_key", "email", "verdict", "reviewed_at")
    S.run_stream(joined, S.append_new(spark, table, IDS), f"{base}/_checkpoint", trigger)
    if not S.path_exists(spark, table):
        return spark.createDataFrame([], "topic string, partition int, offset bigint, msg_key string, email string, verdict string, reviewed_at timestamp")
    return spark.read.parquet(table)


DLQ_SUFFIX = "-dlq"
ENDS = "dlq_topic string, end bigint"


def dead_letter_republish(
    spark: SparkSession, root: str, work: str | None = None, trigger: Trigger = None, **limits
) -> DataFrame:
    """Republish every message that header-checked decoding rejects to the
    dead-letter topic of its source topic (partition 0), with the reason and
    the source position as headers.

    Dead-letter offsets continue the topic's log in (source partition,
    source offset) order.  A message whose source position the dead-letter
    topic already holds is not republished, so a restart repeats nothing.
    """
    reg = load_registry(read_table(spark, root, "schema_versions"))
    base = work or fresh_dir(spark, "dead-letter")
    dlq = f"{base}/topic"
    src = _stream(spark, root, None, **limits).select("topic", "partition", "offset", "key", "value")
    dec = decode_by_header(src, reg, fields={}).where(F.col("status") == "rejected").select(
        "topic", "partition", "offset", "key", "value", "reason"
    )

    def ends_after(noted: dict[str, int]) -> DataFrame:
        """Each dead-letter topic's last offset, looked for from the ``noted`` one on."""
        recent = ~F.col("topic").isin([*noted])
        for topic, end in noted.items():
            recent |= (F.col("topic") == topic) & (F.col("offset") >= end)
        return spark.read.parquet(dlq).where(recent).groupBy(F.col("topic").alias("dlq_topic")).agg(F.max("offset").alias("end"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = f"{base}/ends/batch_id={batch_id - 1}"
        noted = dict(map(tuple, spark.read.schema(ENDS).parquet(before).collect())) if S.path_exists(spark, before) else {}
        with S.computed_once(batch) as once:
            append(once, noted)
        ends_after(noted).coalesce(1).write.mode("overwrite").parquet(f"{base}/ends/batch_id={batch_id}")

    def append(once: DataFrame, noted: dict[str, int]) -> None:
        rej = once.select(
            F.concat("topic", F.lit(DLQ_SUFFIX)).alias("dlq_topic"), F.col("topic").alias("source_topic"),
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value", "reason",
        )
        if S.path_exists(spark, dlq):
            rej = S.only_new(spark, rej, dlq, ("source_topic", "source_partition", "source_offset"))
            ends = ends_after(noted)
        else:
            ends = spark.createDataFrame([], ENDS)
        numbered = R.blocked_row_number(rej, ["dlq_topic"], ["source_partition", "source_offset"]).join(ends, "dlq_topic", "left")
        out = numbered.select(
            "key", "value", F.col("dlq_topic").alias("topic"), F.lit(0).alias("partition"),
            (F.coalesce("end", F.lit(-1)) + F.col("seq")).alias("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            F.array(
                F.struct(F.lit("dlq-reason").alias("key"), F.encode("reason", "UTF-8").alias("value")),
                F.struct(F.lit("source-topic").alias("key"), F.encode("source_topic", "UTF-8").alias("value")),
                F.struct(F.lit("source-partition").alias("key"), F.encode(F.col("source_partition").cast("string"), "UTF-8").alias("value")),
                F.struct(F.lit("source-offset").alias("key"), F.encode(F.col("source_offset").cast("string"), "UTF-8").alias("value")),
            ).alias("headers"),
            "source_topic", "source_partition", "source_offset", "reason",
        )
        out.write.mode("append").parquet(dlq)

    S.run_stream(dec, sink, f"{base}/_checkpoint", trigger)
    if not S.path_exists(spark, dlq):
        return spark.createDataFrame(
            [], "dlq_topic string, dlq_partition int, dlq_offset bigint, source_topic string, source_partition int, source_offset bigint, reason string, key binary, value binary"
        )
    t = spark.read.parquet(dlq)
    return t.select(
        F.col("topic").alias("dlq_topic"), F.col("partition").alias("dlq_partition"), F.col("offset").alias("dlq_offset"),
        "source_topic", "source_partition", "source_offset", "reason", "key", "value",
    )
