"""Reference SQL (DuckDB dialect) for the data-quality profiles, compared with the Spark jobs in tests."""

from __future__ import annotations

from flowtally.plans.usage_sql import FLOW_COLS, FLOW_TS, HOUR_TS, QUOTA_TS, WEEK_CTE
from flowtally.schemas import RAW_SCHEMAS

RAW = ["flow_records_a", "flow_records_b", "quota_records"]

EVENT_TIMES_CTE = f"""
t AS (
  SELECT 'flow_records_a' AS table_name, event_date_hour, {FLOW_TS.format(c='"timestamp"')} AS ts FROM flow_records_a
  UNION ALL
  SELECT 'flow_records_b', event_date_hour, {FLOW_TS.format(c='"timestamp"')} FROM flow_records_b
  UNION ALL
  SELECT 'quota_records', event_date_hour, {QUOTA_TS.format(c='"time"')} FROM quota_records
)"""

PARSE_FLOW_TIMES_SQL = f"""
SELECT "timestamp", ts AS event_ts, ts IS NOT NULL AS valid
FROM (SELECT "timestamp", {FLOW_TS.format(c='"timestamp"')} AS ts
      FROM (SELECT "timestamp" FROM flow_records_a UNION SELECT "timestamp" FROM flow_records_b))"""

PARSE_QUOTA_TIMES_SQL = f"""
SELECT "time", ts AS event_ts, ts IS NOT NULL AS valid
FROM (SELECT "time", {QUOTA_TS.format(c='"time"')} AS ts FROM (SELECT DISTINCT "time" FROM quota_records))"""

HOUR_KEY_CALENDAR_SQL = f"""
SELECT event_date_hour, hs AS hour_start,
       strftime(hs - INTERVAL 1 HOUR, '%Y-%m-%d--%H') AS prev_hour,
       strftime(hs + INTERVAL 1 HOUR, '%Y-%m-%d--%H') AS next_hour,
       strftime(hs + INTERVAL 2 HOUR, '%Y-%m-%d--%H') AS next2_hour,
       CASE WHEN hs IS NOT NULL THEN substr(event_date_hour, 1, 10) END AS event_date
FROM (SELECT event_date_hour, {HOUR_TS.format(c='event_date_hour')} AS hs
      FROM (SELECT event_date_hour FROM flow_records_a UNION SELECT event_date_hour FROM flow_records_b
            UNION SELECT event_date_hour FROM quota_records))"""

MISFILED_ROWS_SQL = f"""WITH {EVENT_TIMES_CTE}
SELECT table_name, event_date_hour, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE date_trunc('hour', ts) < {HOUR_TS.format(c='event_date_hour')}) AS late,
       count(*) FILTER (WHERE date_trunc('hour', ts) > {HOUR_TS.format(c='event_date_hour')}) AS early
FROM t GROUP BY table_name, event_date_hour"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {EVENT_TIMES_CTE},
p AS (
  SELECT table_name,
         CAST(floor((epoch({HOUR_TS.format(c='event_date_hour')}) - epoch(date_trunc('hour', ts))) / 3600) AS INTEGER)
           AS lag_hours
  FROM t WHERE ts IS NOT NULL
)
SELECT table_name, lag_hours, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM p GROUP BY table_name, lag_hours"""

DUPLICATE_RATE_BY_HOUR_SQL = (
    "WITH a AS ("
    + " UNION ALL ".join(f"SELECT '{n}' AS table_name, event_date_hour, count(*) AS rows FROM {n} GROUP BY ALL" for n in RAW)
    + "), d AS ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, event_date_hour, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {n}) GROUP BY ALL"
        for n in RAW
    )
    + """)
SELECT a.table_name, a.event_date_hour, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeats
FROM a JOIN d ON a.table_name = d.table_name AND a.event_date_hour = d.event_date_hour"""
)

TAG_LIST_ANOMALIES_SQL = """
WITH f AS (
  SELECT 'A' AS region, monitoring_key_tag AS t FROM flow_records_a
  UNION ALL SELECT 'B', monitoring_key_tag FROM flow_records_b
),
k AS (SELECT region, t, string_split(t, ',') AS items FROM f),
flags AS (
  SELECT region,
         t IS NULL AS f_null,
         coalesce(t = '', false) AS f_empty,
         coalesce(list_contains(items, '0'), false) AS f_zero,
         coalesce(len(list_filter(items, lambda x: x LIKE ' %' OR x LIKE '% ')) > 0, false) AS f_padded,
         coalesce(t LIKE '%,%' AND list_contains(items, ''), false) AS f_empty_item,
         coalesce(len(items) <> len(list_distinct(items)), false) AS f_repeated
  FROM k
),
regions AS (SELECT * FROM (VALUES ('A'), ('B')) v(region)),
kinds AS (SELECT * FROM (VALUES ('null'), ('empty'), ('zero'), ('padded'), ('empty_item'), ('repeated')) v(anomaly))
SELECT r.region, k.anomaly,
       (SELECT count(*) FROM flags g WHERE g.region = r.region AND CASE k.anomaly
          WHEN 'null' THEN g.f_null WHEN 'empty' THEN g.f_empty WHEN 'zero' THEN g.f_zero
          WHEN 'padded' THEN g.f_padded WHEN 'empty_item' THEN g.f_empty_item ELSE g.f_repeated END) AS rows
FROM regions r, kinds k"""

CROSS_REGION_DUPLICATES_SQL = (
    f"""WITH a AS (SELECT {FLOW_COLS}, count(*) AS rows_a FROM flow_records_a GROUP BY ALL),
b AS (SELECT {FLOW_COLS}, count(*) AS rows_b FROM flow_records_b GROUP BY ALL)
SELECT a.*, b.rows_b FROM a JOIN b ON """
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in [c.strip() for c in FLOW_COLS.split(",")])
)

MISSING_HOURS_SQL = f"""WITH {WEEK_CTE},
names AS (SELECT * FROM (VALUES ('flow_records_a'), ('flow_records_b'), ('quota_records')) v(table_name)),
present AS (
  SELECT DISTINCT 'flow_records_a' AS table_name, event_date_hour FROM flow_records_a
  UNION ALL SELECT DISTINCT 'flow_records_b', event_date_hour FROM flow_records_b
  UNION ALL SELECT DISTINCT 'quota_records', event_date_hour FROM quota_records
)
SELECT n.table_name, w.hk AS event_date_hour
FROM names n, week w
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.table_name = n.table_name AND p.event_date_hour = w.hk)"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS nulls FROM {n}"
    for n in RAW
    for c in RAW_SCHEMAS[n].fieldNames()
)

MAX_HOUR_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, max(event_date_hour) AS max_hour, substr(max(event_date_hour), 1, 10) AS max_date FROM {n}"
    for n in RAW
)
