"""Jobs that write whole topics: more partitions, repaired messages, and tables published as messages.

Each keeps what it publishes in the folder ``work``.  A run repeated with the same folder,
after a failure or not, publishes the same messages at the same offsets, each once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import wire
from tidewater.functions.avro_encode import encode_columns, record_schema
from tidewater.operators import messages as M
from tidewater.operators import records as R
from tidewater.operators.decoding import decode_by_header
from tidewater.operators.keyed import first_at_or_after
from tidewater.operators.publishing import append_once, remembered
from tidewater.operators.repair import repair_values
from tidewater.plans.offsets import latest_commits
from tidewater.plans.publish import KEY_SCHEMA_ID, VALUE_SCHEMA_ID, VALUE_SUBJECT_SUFFIX
from tidewater.plans.registry_jobs import registered_schema_id
from tidewater.sources.registry import load_registry
from tidewater.sources.tables import fresh_dir, read_table
from tidewater.streaming.sinks import path_exists

REGISTRY = "subject string, version int, schema_id int, schema_type string, schema_str string, deleted boolean, registered_at timestamp"


def topic_repartition(spark: SparkSession, root: str, topic: str = "account-requests", partitions: int = 24, work: str | None = None) -> DataFrame:
    """Copy a topic to one with more partitions and carry every consumer group's position over.

    A message goes where a producer that hashes keys by CRC-32 sends the key's next ones; one
    without a key keeps its partition.  Old partitions are interleaved by offset, so messages of one
    old partition keep their order, and a group that has read all of them about equally far
    reads little again.  ``work`` gets the new topic and its commits.
    """
    base = work or fresh_dir(spark, "repartitioned-topic")
    log = read_table(spark, root, "topic_messages").where(F.col("topic") == topic)
    before = (log.agg(F.max("partition")).first()[0] or 0) + 1
    count = max(partitions, before)

    def moved() -> DataFrame:
        keyless = F.col("key").isNull() | (F.octet_length("key") == 0)
        target = F.when(keyless, F.col("partition")).otherwise(F.crc32("key") % count).cast("int")
        placed = M.distinct_messages(log.select(*M.ENVELOPE)).withColumn("new_partition", target).withColumn("place", F.col("offset") * before + F.col("partition"))
        return R.blocked_row_number(placed, ["new_partition"], ["place"]).withColumn("new_offset", F.col("seq") - 1).drop("place", "seq")

    messages = remembered(spark, f"{base}/messages", moved)
    remembered(spark, f"{base}/commits", lambda: carried_positions(spark, latest_commits(read_table(spark, root, "offset_commits").where(F.col("topic") == topic)), messages, topic, count))
    return messages.select("partition", "offset", "new_partition", "new_offset", "key", "value")


def carried_positions(spark: SparkSession, commits: DataFrame, moved: DataFrame, topic: str, partitions: int) -> DataFrame:
    """For each group and new partition the lowest new offset that the group has not read, or the partition's end.

    ``commits`` are the groups' positions in the old partitions; one without a commit counts as
    unread.  Only the names of the groups are brought to the driver.
    """
    groups = F.explode(F.lit([r["group_id"] for r in commits.select("group_id").distinct().collect()]).cast("array<string>")).alias("group_id")
    pair = ["partition", "new_partition"]
    probes = moved.select(*pair).distinct().select(*pair, groups).join(commits.select("group_id", "partition", "next_offset"), ["group_id", "partition"], "left")
    probes = probes.select("group_id", *pair, F.coalesce("next_offset", F.lit(0)).cast("long").alias("offset"))
    unread = first_at_or_after(probes, moved.select(*pair, "offset", "new_offset"), pair, "offset", M.OFFSET_BLOCK)
    lowest = unread.groupBy("group_id", "new_partition").agg(F.min("found.new_offset").alias("unread"))
    ends = moved.groupBy("new_partition").agg(F.count("*").alias("end"))
    every = spark.range(partitions).select(F.col("id").cast("int").alias("new_partition"), groups)
    return every.join(lowest, ["group_id", "new_partition"], "left").join(ends, "new_partition", "left").select(
        "group_id", F.lit(topic).alias("topic"), F.col("new_partition").alias("partition"),
        F.coalesce("unread", "end", F.lit(0)).alias("next_offset"), F.current_timestamp().alias("committed_at"),
    )


def rejected_message_repair(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Repair the messages whose header's schema can't read them, where only one reading is possible, and publish them again.

    Repaired messages keep key and partition and follow the partition's last message in their
    old order.  See :func:`tidewater.operators.repair.repair_values` for the repairs.
    """
    base = work or fresh_dir(spark, "repaired-messages")
    versions, log = read_table(spark, root, "schema_versions"), read_table(spark, root, "topic_messages")
    registry, live = load_registry(versions), {}
    for row in versions.where("not deleted").select("subject", "schema_id").distinct().collect():
        if row["subject"].endswith(VALUE_SUBJECT_SUFFIX):
            live.setdefault(row["subject"].removesuffix(VALUE_SUBJECT_SUFFIX), []).append(row["schema_id"])

    def repaired() -> DataFrame:
        rejected = decode_by_header(log.select(*M.ENVELOPE), registry, fields={}).where("status = 'rejected'").select(*M.ENVELOPE)
        mended = repair_values(M.distinct_messages(rejected), registry.texts, live, VALUE_SCHEMA_ID)
        ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
        # Messages that stay as they are count in a sequence of their own.
        numbered = R.blocked_row_number(mended.withColumn("again", F.col("new_value").isNotNull()), ["topic", "partition", "again"], ["offset"])
        return numbered.join(ends, ["topic", "partition"]).withColumn("new_offset", F.when(F.col("again"), F.col("end") + F.col("seq"))).drop("again", "end", "seq")

    outcome = remembered(spark, f"{base}/outcome", repaired)
    again = outcome.where("new_offset is not null").select(
        "key", F.col("new_value").alias("value"), "topic", "partition", F.col("new_offset").alias("offset"), "timestamp", "timestampType"
    )
    append_once(spark, again, f"{base}/messages")
    return outcome.select("topic", "partition", "offset", "repair", "new_value", "new_offset")


def order_topic_publish(
    spark: SparkSession, root: str, topic: str = "orders", partitions: int = 24, first_schema_id: int = 60, work: str | None = None
) -> DataFrame:
    """Publish every order with its lines as one nested message, under a schema made from both tables' columns.

    The schema is registered under the topic's subject if it is new there, in the registry
    that ``work`` holds beside the topic.  Lines are sorted by number and then by their bytes;
    an order has to fit into one message.
    """
    base = work or fresh_dir(spark, "order-topic")
    orders, lines = read_table(spark, root, "orders"), read_table(spark, root, "lineitem")
    order, line = record_schema("Order", orders.schema, ("o_orderkey",)), record_schema("Line", lines.drop("l_orderkey").schema)
    nested = order | {"fields": [*order["fields"], {"name": "lines", "type": {"type": "array", "items": line}}]}
    table = f"{base}/schemas"
    held = spark.read.schema(REGISTRY).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], REGISTRY)
    schema_id = registered_schema_id(spark, held, topic + VALUE_SUBJECT_SUFFIX, json.dumps(nested), table, first_schema_id)

    def encoded() -> DataFrame:
        per_order = encode_columns(lines, line, "datum").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
            F.sort_array(F.collect_list(F.struct("l_linenumber", "datum"))).alias("lines")
        )
        joined = F.unhex(F.array_join(F.transform("lines", lambda item: F.hex(item["datum"])), ""))
        end = F.lit(bytearray(b"\0"))
        block = F.when(F.col("lines").isNull(), end).otherwise(F.concat(wire.zigzag_varint(F.size("lines")), joined, end))
        key = R.encode_key(F.col("o_orderkey").cast("string"), KEY_SCHEMA_ID)
        # Orders are numbered as they are read: numbering looks at them twice, and lines make them long.
        placed = R.blocked_row_number(orders.withColumn("partition", (F.crc32(key) % partitions).cast("int")), ["partition"], ["o_orderkey"])
        return encode_columns(placed, order, "datum").join(per_order, "o_orderkey", "left").select(
            "o_orderkey", key.alias("key"), wire.framed(schema_id, F.col("datum"), block).alias("value"), "partition", (F.col("seq") - 1).alias("offset")
        )

    published = remembered(spark, f"{base}/outcome", encoded)
    append_once(spark, published.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")), f"{base}/messages")
    return published.select("o_orderkey", "key", "value")
