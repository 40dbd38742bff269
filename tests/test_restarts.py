"""Stream jobs stopped between batches and started again, with files landing in any order."""

import os
import shutil

import pytest
from conftest import data_dir

from tidewater.plans import offsets, streams

JOBS = [
    streams.topic_stream_scan, streams.signup_stream_ingest, streams.signup_stream_ingest_resolved, streams.rejected_message_quarantine,
    streams.stream_signup_counts_by_topic, streams.stream_dedup_within_watermark, streams.reviewed_signups_enriched,
    streams.signup_topics_ingest, streams.signup_stream_resume,
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder of tables whose message log is in four files, later offsets in the first ones."""
    root = tmp_path_factory.mktemp("landed")
    for name in ("schema_versions", "account_reviews", "offset_commits", "landed_users"):
        shutil.copy(f"{data_dir('odd')}/{name}.parquet", root)
    log = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
    log.repartitionByRange(4, log["offset"].desc()).write.parquet(f"{root}/all")
    return root


def _bag(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarted_job_equals_one_run(spark, landed, tmp_path, job):
    files = sorted(f for f in os.listdir(landed / "all") if f.endswith(".parquet"))
    root = tmp_path / "tables"
    shutil.copytree(landed, root, ignore=shutil.ignore_patterns("all"))
    (root / "topic_messages.parquet").mkdir()
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy(landed / "all" / f, root / "topic_messages.parquet")
        result = job(spark, str(root), work=str(tmp_path / "work"), max_files_per_trigger=1)
    assert _bag(result) == _bag(job(spark, data_dir("odd")))
    if job is streams.stream_dedup_within_watermark:
        log = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
        assert result.count() == log.select("topic", "partition", "offset").distinct().count()


def test_dead_letters_go_on_from_the_last_offset(spark, landed, tmp_path):
    """Offsets follow the order of landing, so only the messages equal those of one run."""
    root, log = tmp_path / "tables", tmp_path / "tables/topic_messages.parquet"
    shutil.copytree(landed, root, ignore=shutil.ignore_patterns("all"))
    log.mkdir()
    files = sorted(f for f in os.listdir(landed / "all") if f.endswith(".parquet"))
    for part in (files[:2], files[2:], files[:1]):
        for f in part:
            shutil.copy(landed / "all" / f, log / f"{len(os.listdir(log))}-{f}")
        result = streams.dead_letter_republish(spark, str(root), work=str(tmp_path / "work"), max_files_per_trigger=1).collect()
    source = ("dlq_topic", "source_topic", "source_partition", "source_offset", "reason", "key", "value")
    whole = streams.dead_letter_republish(spark, data_dir("odd")).select(*source).collect()
    assert sorted(repr(tuple(r[c] for c in source)) for r in result) == sorted(repr(tuple(r)) for r in whole)
    offsets_of = {}
    for r in result:
        offsets_of.setdefault(r["dlq_topic"], []).append(r["dlq_offset"])
    assert all(sorted(held) == list(range(len(held))) for held in offsets_of.values())


def test_groups_advance_past_what_they_have_read(spark, tmp_path):
    root, log = data_dir("odd"), str(tmp_path / "commits")
    assert offsets.group_consume(spark, root, commit_log=log).count() > 0
    assert offsets.group_consume(spark, root, commit_log=log).count() == 0
    polls = [offsets.group_poll_one(spark, root, commit_log=log).collect() for _ in range(2)]
    assert len(polls[0]) == len(polls[1]) == 1 and polls[0][0]["offset"] < polls[1][0]["offset"]
