"""DuckDB SQL of the jobs whose result plain SQL can state, by job name."""

from __future__ import annotations

from tidewater.plans import lake, landing, message_log, offsets, registry_jobs

ORACLES: dict[str, str] = {
    "strip_wire_header": message_log.STRIP_WIRE_HEADER_SQL,
    "signups_per_hour": message_log.SIGNUPS_PER_HOUR_SQL,
    "partition_traffic_stats": message_log.PARTITION_TRAFFIC_STATS_SQL,
    "offset_gap_report": message_log.OFFSET_GAP_REPORT_SQL,
    "late_message_report": message_log.LATE_MESSAGE_REPORT_SQL,
    "producer_retry_duplicates": message_log.PRODUCER_RETRY_DUPLICATES_SQL,
    "schema_version_mix": message_log.SCHEMA_VERSION_MIX_SQL,
    "signup_rollup_cube": message_log.SIGNUP_ROLLUP_CUBE_SQL,
    "committed_offsets_latest": offsets.COMMITTED_OFFSETS_LATEST_SQL,
    "consumer_group_lag": offsets.CONSUMER_GROUP_LAG_SQL,
    "offset_reset_audit": offsets.OFFSET_RESET_AUDIT_SQL,
    "small_file_summary": lake.SMALL_FILE_SUMMARY_SQL,
    "compaction_plan": lake.COMPACTION_PLAN_SQL,
    "user_table_compact": lake.USER_TABLE_COMPACT_SQL,
    "latest_schema": registry_jobs.LATEST_SCHEMA_SQL,
    "ingest_reconciliation": landing.INGEST_RECONCILIATION_SQL,
}
