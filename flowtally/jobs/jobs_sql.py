"""Reference SQL (DuckDB dialect) for the scheduled jobs, stating the rows each one writes.

The cursor arithmetic, ready hours and quota windows are spelled out directly, hour by hour;
the tests compare these with what the Spark jobs leave in their target tables.
"""

from __future__ import annotations

from flowtally.plans.usage_sql import DAILY_TOTALS_SELECT, FLOWS_CTE, HOUR_TS, PAIR_SELECT, QUOTA_CTE, BAND
from flowtally.targets import REPORT_LOAD_TS, REPORT_RUN_ID


def shift(col: str, hours: int) -> str:
    """SQL for the hour key `hours` hours after the key in `col`."""
    return f"strftime({HOUR_TS.format(c=col)} + INTERVAL ({hours}) HOUR, '%Y-%m-%d--%H')"


PAIR_DATA = ", ".join(c.strip() for c in PAIR_SELECT.split(",")[:-1])


def audit(run_id: str, load_ts: str, step: str) -> str:
    return (
        f"TIMESTAMP '{load_ts}' AS load_ts, 'etl_user' AS load_user, '{run_id}' AS wrkflw_exec_id, "
        f"'{run_id}' || '.' || {step} AS job_id"
    )


def hourly_enrich_sql(region: str) -> str:
    target = f"proc_temp.flow_quota_joined_{region.lower()}"
    step = f"'model.usage_mart.flow_quota_joined_{region.lower()}'"
    return f"""WITH {FLOWS_CTE},{QUOTA_CTE},
cur AS (SELECT max(lst_tgt_prtn_hr_val) AS c FROM load_cursors WHERE tgt_tbl_name = '{target}'),
h AS (SELECT {shift('c', 1)} AS hk, c AS lo, {shift('c', 2)} AS hi FROM cur)
SELECT {PAIR_DATA}, {audit(REPORT_RUN_ID, REPORT_LOAD_TS, step)}, f.event_date_hour
FROM flow_tags f
JOIN h ON f.event_date_hour = h.hk
JOIN quota_dedup q ON {BAND} AND q.event_date_hour BETWEEN h.lo AND h.hi
WHERE f.region = '{region}'"""


HOURLY_ENRICH_REGION_A_SQL = hourly_enrich_sql("A")
HOURLY_ENRICH_REGION_B_SQL = hourly_enrich_sql("B")

READY_CTE = f"""
qh AS (SELECT DISTINCT event_date_hour AS h FROM quota_records),
ready AS (
  SELECT f.region, max(f.event_date_hour) AS u
  FROM (SELECT DISTINCT region, event_date_hour FROM flows) f
  WHERE EXISTS (SELECT 1 FROM qh WHERE qh.h = {shift('f.event_date_hour', 1)})
  GROUP BY f.region
)"""


def catchup_sql(run_id: str, load_ts: str) -> str:
    """Rows one clean catch-up run writes: every hour after each cursor up to the ready hour."""
    return f"""WITH {FLOWS_CTE},{QUOTA_CTE},{READY_CTE},
regions AS (
  SELECT * FROM (VALUES ('A', 'proc_temp.flow_quota_joined_a', 'model.usage_mart.flow_quota_joined_a'),
                        ('B', 'proc_temp.flow_quota_joined_b', 'model.usage_mart.flow_quota_joined_b')) v(region, tgt, step)
),
cur AS (
  SELECT r.region, r.tgt, r.step,
         coalesce((SELECT max(lst_tgt_prtn_hr_val) FROM load_cursors c WHERE c.tgt_tbl_name = r.tgt), '2024-01-30--23') AS c
  FROM regions r
)
SELECT {PAIR_DATA}, {audit(run_id, load_ts, 'cur.step')}, f.event_date_hour, cur.tgt AS tgt_tbl_name
FROM flow_tags f
JOIN cur ON cur.region = f.region
JOIN ready ON ready.region = f.region
JOIN quota_dedup q ON {BAND}
 AND q.event_date_hour BETWEEN {shift('f.event_date_hour', -1)} AND {shift('f.event_date_hour', 1)}
WHERE f.event_date_hour > cur.c AND f.event_date_hour <= ready.u AND {HOUR_TS.format(c='f.event_date_hour')} IS NOT NULL"""


INCREMENTAL_CATCHUP_SQL = catchup_sql(REPORT_RUN_ID, REPORT_LOAD_TS)

HOUR_BY_HOUR_REPLAY_SQL = f"""WITH {FLOWS_CTE},{QUOTA_CTE},{READY_CTE},
pairs AS (
  SELECT f.region, {PAIR_SELECT}
  FROM flow_tags f
  JOIN ready ON ready.region = f.region
  JOIN quota_dedup q ON {BAND}
   AND q.event_date_hour BETWEEN {shift('f.event_date_hour', -1)} AND {shift('f.event_date_hour', 1)}
  WHERE f.event_date_hour >= '2024-01-31--00' AND f.event_date_hour <= ready.u
    AND {HOUR_TS.format(c='f.event_date_hour')} IS NOT NULL
)
{DAILY_TOTALS_SELECT}"""

REPAIR_LATE_HOURS_SQL = f"""WITH {FLOWS_CTE},{QUOTA_CTE},
cur AS (
  SELECT v.*, (SELECT max(lst_tgt_prtn_hr_val) FROM load_cursors c WHERE c.tgt_tbl_name = v.tgt) AS c
  FROM (VALUES ('A', 'flow_records_a', 'proc_temp.flow_quota_joined_a', 'model.usage_mart.flow_quota_joined_a'),
               ('B', 'flow_records_b', 'proc_temp.flow_quota_joined_b', 'model.usage_mart.flow_quota_joined_b')) v(region, feed, tgt, step)
),
landed AS (SELECT table_name AS feed, event_date_hour AS h, min(landed_at) AS landed FROM feed_landings GROUP BY ALL),
late AS (
  SELECT cur.*, f.event_date_hour AS hk
  FROM cur JOIN (SELECT DISTINCT region, event_date_hour FROM flows) f ON f.region = cur.region AND f.event_date_hour <= cur.c
  WHERE EXISTS (
    SELECT 1 FROM landed l
    WHERE l.landed > {HOUR_TS.format(c='f.event_date_hour')} + INTERVAL 3 HOUR
      AND (l.feed = cur.feed AND l.h = f.event_date_hour
           OR l.feed = 'quota_records' AND l.h BETWEEN {shift('f.event_date_hour', -1)} AND {shift('f.event_date_hour', 1)}))
)
SELECT {PAIR_DATA}, {audit(REPORT_RUN_ID, REPORT_LOAD_TS, 'late.step')}, f.event_date_hour, late.tgt AS tgt_tbl_name
FROM flow_tags f
JOIN late ON late.region = f.region AND late.hk = f.event_date_hour
JOIN quota_dedup q ON {BAND}
 AND q.event_date_hour BETWEEN {shift('f.event_date_hour', -1)} AND {shift('f.event_date_hour', 1)}
WHERE EXISTS (SELECT 1 FROM landed l WHERE l.feed = late.feed AND l.h = f.event_date_hour)
  AND EXISTS (SELECT 1 FROM landed l WHERE l.feed = 'quota_records' AND l.h = q.event_date_hour)"""


def _test_sql(table: str, kind: str, column: str) -> str:
    broken = f"count(*) FILTER ({column} IS NULL)" if kind == "not_null" else f"count({column}) - count(DISTINCT {column})"
    return (
        f"SELECT 'test.usage_mart.{kind}_{table}_{column}' AS job_id, '{table}' AS name, 'test' AS resource_type, "
        f"CASE WHEN {broken} = 0 THEN 'pass' ELSE 'fail' END AS status, CAST({broken} AS INTEGER) AS failing_rows FROM {table}"
    )


FEED_TEST_RESULTS_SQL = " UNION ALL ".join(
    [_test_sql(t, "not_null", "event_date_hour") for t in ("flow_records_a", "flow_records_b", "quota_records")]
    + [_test_sql(t, "not_null", "tokenized_msisdn") for t in ("flow_records_a", "flow_records_b")]
    + [_test_sql("quota_records", "not_null", "reserved_2"), _test_sql("run_log", "not_null", "result_id"), _test_sql("run_log", "unique", "result_id")]
)
