"""Restart scenarios of the streaming ingest on a small made-up topic."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from tidewater.plans import streams


def test_ingest_restart_adds_nothing(spark):
    root = data_dir("sf0.001")
    table = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "users")
    first = streams.ingest(spark, root, table, "account-requests", warehouse=table + "_meta").count()
    msgs = spark.read.parquet(f"{root}/topic_messages.parquet").where(F.col("topic") == "account-requests")
    assert first == msgs.select("partition", "offset").distinct().count()
    again = streams.ingest(spark, root, table, "account-requests", warehouse=table + "_meta").count()
    assert again == first
    fresh_checkpoint = streams.ingest(spark, root, table, "account-requests", warehouse=table + "_other").count()
    assert fresh_checkpoint == first


def test_resume_keeps_landed_rows(spark):
    root = data_dir("sf0.001")
    out = streams.signup_stream_resume(spark, root)
    landed = spark.read.parquet(f"{root}/landed_users.parquet")
    lineage = ["_topic", "_partition", "_offset"]
    assert out.join(landed.select(*lineage).distinct(), lineage, "left_semi").count() == landed.count()
    msgs = spark.read.parquet(f"{root}/topic_messages.parquet").where(F.col("topic") == "account-requests")
    assert out.select(*lineage).distinct().count() == msgs.select("partition", "offset").distinct().count() + landed.join(
        msgs.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.col("offset").alias("_offset")), lineage, "left_anti"
    ).select(*lineage).distinct().count()
