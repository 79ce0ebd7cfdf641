"""Reference SQL (DuckDB dialect) for the run-log reports and data tests."""

from __future__ import annotations

from flowtally.plans.usage_sql import FLOW_COLS

FLATTENED = """
SELECT invocation_id || '.' || node_unique_id AS result_id, invocation_id, node_unique_id AS job_id,
       node_database AS database_name, node_schema AS schema_name, node_name AS name,
       node_resource_type AS resource_type, status, CAST(execution_time AS FLOAT) AS execution_time,
       CAST(coalesce(rows_affected, 0) AS INTEGER) AS rows_affected
FROM run_results"""

FLATTEN_RUN_RESULTS_SQL = FLATTENED

RUN_LOG_APPEND_SQL = f"SELECT * FROM run_log UNION ALL {FLATTENED}"

CHECK_UNIQUE_RESULT_ID_SQL = """
SELECT result_id, count(*) AS occurrences FROM run_log WHERE result_id IS NOT NULL
GROUP BY result_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SUBSCRIBER_SQL = f"SELECT {FLOW_COLS} FROM flow_records_a WHERE tokenized_msisdn IS NULL"

RUN_HEALTH_SUMMARY_SQL = """
SELECT invocation_id, count(*) AS steps, count(*) FILTER (WHERE status IN ('error', 'fail')) AS failed,
       sum(CAST(execution_time AS DOUBLE)) AS total_time, CAST(sum(rows_affected) AS BIGINT) AS rows_affected
FROM (SELECT DISTINCT * FROM run_log) GROUP BY invocation_id"""

SLOWEST_STEPS_TOP_K_SQL = """
SELECT job_id, rank, result_id, execution_time, status FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_id ORDER BY execution_time DESC, result_id ASC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT * FROM run_log)
) WHERE rank <= 3"""
