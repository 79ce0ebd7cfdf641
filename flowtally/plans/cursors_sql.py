"""Reference SQL (DuckDB dialect) for the cursor reports, compared with the Spark jobs in tests."""

from __future__ import annotations

from flowtally.plans.usage_sql import HOUR_TS
from flowtally.targets import REPORT_RUN_ID

POSITIONS = "pos AS (SELECT tgt_tbl_name, max(lst_tgt_prtn_hr_val) AS c FROM load_cursors GROUP BY tgt_tbl_name)"


def _shift(col: str, hours: int) -> str:
    return f"strftime({HOUR_TS.format(c=col)} + INTERVAL {hours} HOUR, '%Y-%m-%d--%H')"


CURSOR_POSITIONS_SQL = f"WITH {POSITIONS} SELECT tgt_tbl_name, c AS last_hour, substr(c, 1, 10) AS last_date FROM pos"

CURSOR_WINDOWS_SQL = f"""WITH {POSITIONS}
SELECT tgt_tbl_name, c AS prev_hour, {_shift('c', 1)} AS current_hour, {_shift('c', 2)} AS next_hour,
       substr({_shift('c', 1)}, 1, 10) AS current_date
FROM pos"""

CURSOR_START_SQL = f"""WITH {POSITIONS},
names AS (SELECT * FROM (VALUES ('proc_temp.flow_quota_joined_a'), ('proc_temp.flow_quota_joined_b'),
                                ('processed_target.flow_quota_union'), ('processed_target.flow_quota_daily')) v(tgt_tbl_name))
SELECT n.tgt_tbl_name, coalesce(p.c, '2024-01-31--00') AS position,
       CASE WHEN p.c IS NOT NULL THEN 'committed' ELSE 'default' END AS origin
FROM names n LEFT JOIN pos p ON p.tgt_tbl_name = n.tgt_tbl_name"""

CURSOR_COMMIT_STEP_SQL = f"""WITH {POSITIONS},
names AS (SELECT * FROM (VALUES ('proc_temp.flow_quota_joined_a', 'model.usage_mart.flow_quota_joined_a'),
                                ('proc_temp.flow_quota_joined_b', 'model.usage_mart.flow_quota_joined_b')) v(tgt_tbl_name, step))
SELECT n.tgt_tbl_name, {_shift('p.c', 1)} AS lst_tgt_prtn_hr_val, substr({_shift('p.c', 1)}, 1, 10) AS lst_tgt_prtn_dt_val,
       '{REPORT_RUN_ID}' || '.' || n.step AS lst_updtd_job_id
FROM names n LEFT JOIN pos p ON p.tgt_tbl_name = n.tgt_tbl_name"""

CURSOR_LAG_SQL = f"""WITH {POSITIONS},
latest AS (
  SELECT 'proc_temp.flow_quota_joined_a' AS tgt_tbl_name, max(event_date_hour) AS latest_hour FROM flow_records_a
  UNION ALL SELECT 'proc_temp.flow_quota_joined_b', max(event_date_hour) FROM flow_records_b
)
SELECT l.tgt_tbl_name, p.c AS cursor_hour, l.latest_hour,
       CAST(floor((epoch({HOUR_TS.format(c='l.latest_hour')}) - epoch({HOUR_TS.format(c='p.c')})) / 3600) AS INTEGER)
         AS lag_hours
FROM latest l LEFT JOIN pos p ON p.tgt_tbl_name = l.tgt_tbl_name"""

READY_THROUGH_HOUR_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r}' AS region, max(f.h) AS ready_hour, substr(max(f.h), 1, 10) AS ready_date
FROM (SELECT DISTINCT event_date_hour AS h FROM {t}) f
WHERE EXISTS (SELECT 1 FROM quota_records q WHERE q.event_date_hour = {_shift('f.h', 1)})"""
    for r, t in (("A", "flow_records_a"), ("B", "flow_records_b"))
)

CURSOR_LINEAGE_CHECK_SQL = """
SELECT * FROM load_cursors c
WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.result_id = c.lst_updtd_job_id)"""
