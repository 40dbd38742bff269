"""Jobs over decoded messages: header-checked value decoding, key decoding,
pinned-schema reads and the signup analytics built on them.

Decoding is a narrow projection, so it runs before repeated deliveries are
folded: the deduplicating shuffle then carries only the decoded columns that
the job needs, never the raw value bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import messages as M
from tidewater.operators.decoding import decode_by_header, decode_key, decode_pinned
from tidewater.sources.registry import Registry, load_registry, schema_version
from tidewater.sources.tables import read_table


def registry_of(spark: SparkSession, root: str) -> Registry:
    return load_registry(read_table(spark, root, "schema_versions"))


def decoded_log(
    spark: SparkSession,
    root: str,
    keep: list[str],
    *,
    keys: bool = False,
    topic: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The message log decoded by header (and optionally by key), one row per
    message, with the identity columns plus ``keep``.  Values are decoded only if
    ``keep`` has a column that comes from them."""
    reg = registry_of(spark, root)
    log = read_table(spark, root, "topic_messages")
    if topic is not None:
        log = log.where(F.col("topic") == topic)
    base = ["topic", "partition", "offset", "timestamp", "value"] + (["key"] if keys else [])
    raw = {*base, "msg_key", "key_format"}
    df = log.select(*base) if raw.issuperset(keep) else decode_by_header(log.select(*base), reg)
    if keys:
        df = decode_key(df, reg)
    if where is not None:
        df = df.where(where)
    cols = list(dict.fromkeys(M.IDENTITY + keep))
    return M.distinct_messages(df.select(*cols))


def trim_ws(c: Column) -> Column:
    """Remove outer white space, Unicode white space included."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def email_key(c: Column) -> Column:
    """Normalised email: outer white space trimmed, then lower-cased letter by letter.

    ``lower`` alone would map a final capital sigma and a dotted capital I by context.
    """
    return F.lower(F.translate(trim_ws(c), "\u03a3\u0130", "\u03c3i"))


def _ids_in(col: str, ids: list[int]) -> Column:
    return F.col(col).isin(ids) if ids else F.lit(False)


def decode_by_schema_id(spark: SparkSession, root: str) -> DataFrame:
    """Every message's key and value decoded by the schema ids in their own
    headers, with a status and reason per message."""
    df = decoded_log(
        spark,
        root,
        ["msg_key", "schema_id", "status", "reason", "email", "firstName", "lastName", "age", "country"],
        keys=True,
    )
    return df.select(
        "topic", "partition", "offset", "msg_key", "schema_id", "status", "reason",
        "email", "firstName", "lastName", "age", "country",
    )


def key_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every message key decoded from its framed Avro string form, classified
    as avro, invalid or NULL."""
    reg = registry_of(spark, root)
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "key")
    df = decode_key(log, reg)
    return M.distinct_messages(df.select("topic", "partition", "offset", "key_format", "msg_key"))


def decode_with_version(
    spark: SparkSession,
    root: str,
    topic: str = "partner-signups",
    subject: str = "partner-signups-value",
    version: int = 2,
) -> DataFrame:
    """Every value of a topic read with one pinned schema version, header
    ignored, fields by the pinned schema's positions."""
    schema = schema_version(read_table(spark, root, "schema_versions"), subject, version)
    log = read_table(spark, root, "topic_messages").where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "value"
    )
    df = decode_pinned(log, schema)
    names = [f["name"] for f in schema["fields"]]
    return M.distinct_messages(df.select("topic", "partition", "offset", *names)).select("partition", "offset", *names)


def silent_swap_audit(
    spark: SparkSession,
    root: str,
    subject: str = "partner-signups-value",
    version: int = 2,
    topic: str = "partner-signups",
) -> DataFrame:
    """Messages that a pinned-schema read decodes without error into other
    field values than their own header's schema gives."""
    sv = read_table(spark, root, "schema_versions")
    pinned = schema_version(sv, subject, version)
    reg = load_registry(sv)
    log = read_table(spark, root, "topic_messages").where(F.col("topic") == topic).select(
        "topic", "partition", "offset", "value"
    )
    own = decode_by_header(log, reg, prefix="own_")
    both = decode_pinned(own, pinned, prefix="pin_")
    differs = (
        ~F.col("pin_email").eqNullSafe(F.col("own_email"))
        | ~F.col("pin_firstName").eqNullSafe(F.col("own_firstName"))
        | ~F.col("pin_lastName").eqNullSafe(F.col("own_lastName"))
    )
    hit = both.where((F.col("own_status") == "decoded") & F.col("pin_ok") & differs)
    out = hit.select(
        "topic", "partition", "offset", F.col("own_schema_id").alias("header_schema_id"),
        F.col("pin_email").alias("pinned_email"), F.col("own_email").alias("own_email"),
    )
    return M.distinct_messages(out).drop("topic")


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message whose value its own header's schema cannot read, with the
    reason and the original bytes; tombstones are not rejects."""
    reg = registry_of(spark, root)
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "timestamp", "value")
    df = decode_by_header(log, reg, fields={})
    rej = df.where(F.col("status") == "rejected").select("topic", "partition", "offset", "reason", "value", "timestamp")
    return M.distinct_messages(rej)


def decode_failure_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and UTC hour: messages, decoded, tombstones, rejected and the rejected share."""
    reg = registry_of(spark, root)
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "timestamp", "value")
    df = decode_by_header(log, reg, fields={}).select("topic", "partition", "offset", "timestamp", "status")
    msgs = M.distinct_messages(df)
    out = msgs.groupBy("topic", M.hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == "decoded").alias("decoded"),
        F.count_if(F.col("status") == "tombstone").alias("tombstones"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    return out.withColumn("rejected_share", (F.col("rejected") / F.col("messages")).cast("double"))


def signups_sliding_window(spark: SparkSession, root: str, size_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """Decodable messages per topic in one-hour windows sliding every 15 minutes."""
    reg = registry_of(spark, root)
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "timestamp", "value")
    df = decode_by_header(log, reg, fields={}).where(F.col("status") == "decoded")
    msgs = M.distinct_messages(df.select("topic", "partition", "offset", "timestamp"))
    # Every window is a run of whole slides, so messages are counted per slide first.
    slides = msgs.groupBy("topic", F.window("timestamp", f"{slide_minutes} minutes").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    win = F.window("start", f"{size_minutes} minutes", f"{slide_minutes} minutes")
    out = slides.select("topic", F.col("s.start").alias("start"), "n").groupBy("topic", win.alias("w")).agg(F.sum("n").alias("signups"))
    return out.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "signups")


def age_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of age in ten-year bands over messages whose writer schema has an age field."""
    reg = registry_of(spark, root)
    with_age = [sid for sid, s in reg.avro.items() if s["type"] == "record" and any(f["name"] == "age" for f in s["fields"])]
    df = decoded_log(spark, root, ["age", "schema_id"], where=(F.col("status") == "decoded") & _ids_in("schema_id", with_age))
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return df.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("messages"))


def country_signup_counts(spark: SparkSession, root: str, topic: str = "partner-signups") -> DataFrame:
    """Partner signups per country (trimmed, upper-cased) over messages whose writer schema has a country."""
    reg = registry_of(spark, root)
    with_country = [sid for sid, s in reg.avro.items() if s["type"] == "record" and any(f["name"] == "country" for f in s["fields"])]
    df = decoded_log(
        spark, root, ["country"], topic=topic,
        where=(F.col("status") == "decoded") & _ids_in("schema_id", with_country),
    )
    return df.groupBy(F.upper(trim_ws(F.col("country"))).alias("country")).agg(F.count(F.lit(1)).alias("messages"))


def _emails(spark: SparkSession, root: str, keep: list[str] | None = None, keys: bool = False) -> DataFrame:
    df = decoded_log(
        spark, root, ["email", "timestamp"] + (keep or []), keys=keys,
        where=(F.col("status") == "decoded") & F.col("email").isNotNull(),
    )
    return df.withColumn("email_key", email_key(F.col("email")))


def _domain(c: Column) -> Column:
    return F.when(F.instr(c, "@") > 0, F.substring_index(c, "@", -1)).otherwise(F.lit(""))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Signups and distinct normalised addresses per email domain."""
    df = _emails(spark, root).withColumn("domain", _domain(F.col("email_key")))
    return df.groupBy("domain").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("email_key").alias("distinct_emails")
    )


def duplicate_signup_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses seen in two or more messages, with the keys that used them and when."""
    df = _emails(spark, root, ["msg_key"], keys=True)
    out = df.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("msg_key").alias("distinct_keys"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return out.where(F.col("messages") >= 2)


def distinct_emails_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct normalised emails per topic from mergeable HyperLogLog
    sketches (relative standard error about 1.04 / sqrt(2**lg_k), under 1%).

    Repeated deliveries and repeated emails do not change a sketch, so no
    deduplicating shuffle is needed: one pass, partial sketches per task.
    """
    reg = registry_of(spark, root)
    log = read_table(spark, root, "topic_messages").select("topic", "partition", "offset", "timestamp", "value")
    df = decode_by_header(log, reg, fields={"email": T.StringType()}).where(
        (F.col("status") == "decoded") & F.col("email").isNotNull()
    )
    sk = df.groupBy("topic").agg(F.hll_sketch_agg(email_key(F.col("email")), lg_k).alias("sk"))
    return sk.select("topic", F.hll_sketch_estimate("sk").cast("double").alias("approx_distinct_emails"))


def top_domains_per_day(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """For each UTC day, the three email domains with the most decodable signups."""
    df = _emails(spark, root).withColumn("domain", _domain(F.col("email_key")))
    counts = df.groupBy(M.utc_day(F.col("timestamp")).alias("day"), "domain").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("domain").cast("binary"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "domain", "messages")
