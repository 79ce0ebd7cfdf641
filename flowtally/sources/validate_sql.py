"""Reference SQL (DuckDB dialect) for the validated scans and the flow quarantine."""

from __future__ import annotations

from flowtally.plans.usage_sql import FLOW_COLS, FLOW_TS, HOUR_TS, QUOTA_TS

QUOTA_COLS = (
    "tokenized_msisdn, provinsi, \"time\", kabupaten, kecamatan, quota_name, quota_status, reserved_2, cgi, "
    "quota_usage, event_date, event_date_hour"
)


def _reason(ts: str, bad_time: str) -> str:
    return (
        f"CASE WHEN {HOUR_TS.format(c='event_date_hour')} IS NULL THEN 'bad_hour_key' "
        f"WHEN tokenized_msisdn IS NULL THEN 'null_subscriber' WHEN {ts} IS NULL THEN '{bad_time}' END"
    )


FLOWS_CHECKED = f"""
checked AS (
  SELECT {FLOW_COLS}, ts AS event_ts, region, {_reason('ts', 'bad_timestamp')} AS reason
  FROM (
    SELECT *, {FLOW_TS.format(c='"timestamp"')} AS ts FROM (
      SELECT {FLOW_COLS}, 'A' AS region FROM flow_records_a
      UNION ALL SELECT {FLOW_COLS}, 'B' AS region FROM flow_records_b
    )
  )
)"""

SCAN_FLOWS_VALIDATED_SQL = f"WITH {FLOWS_CHECKED} SELECT {FLOW_COLS}, event_ts, region FROM checked WHERE reason IS NULL"

FLOW_QUARANTINE_SQL = f"WITH {FLOWS_CHECKED} SELECT {FLOW_COLS}, region, reason FROM checked WHERE reason IS NOT NULL"

SCAN_QUOTA_VALIDATED_SQL = f"""
SELECT {QUOTA_COLS}, ts AS event_ts FROM (
  SELECT *, {QUOTA_TS.format(c='"time"')} AS ts FROM quota_records
) WHERE {_reason('ts', 'bad_time')} IS NULL"""
