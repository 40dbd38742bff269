"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import datetime
import decimal
import math

import duckdb
import pytest

from conftest import data_dir
from tidewater.plans import lake, landing, message_log, offsets, registry_jobs
from tidewater.plans.oracles import ORACLES

JOBS = {
    "strip_wire_header": message_log.strip_wire_header,
    "signups_per_hour": message_log.signups_per_hour,
    "partition_traffic_stats": message_log.partition_traffic_stats,
    "offset_gap_report": message_log.offset_gap_report,
    "late_message_report": message_log.late_message_report,
    "producer_retry_duplicates": message_log.producer_retry_duplicates,
    "schema_version_mix": message_log.schema_version_mix,
    "signup_rollup_cube": message_log.signup_rollup_cube,
    "committed_offsets_latest": offsets.committed_offsets_latest,
    "consumer_group_lag": offsets.consumer_group_lag,
    "offset_reset_audit": offsets.offset_reset_audit,
    "small_file_summary": lake.small_file_summary,
    "compaction_plan": lake.compaction_plan,
    "user_table_compact": lake.user_table_compact,
    "latest_schema": registry_jobs.latest_schema,
    "ingest_reconciliation": landing.ingest_reconciliation,
}

TABLES = ["topic_messages", "schema_versions", "landed_users", "publish_requests", "offset_commits", "data_files", "account_reviews"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _bag(rows):
    out = {}
    for r in rows:
        key = tuple(_norm(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, sf):
    root = data_dir(sf) if sf != "odd" else data_dir("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    df = JOBS[name](spark, root)
    got = df.collect()
    cols = df.columns
    want = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({ORACLES[name]})").fetchall()
    assert _bag(got) == _bag(want)
