"""Reference SQL (DuckDB dialect) for the traffic and quota reports with exact answers."""

from __future__ import annotations

from flowtally.plans.usage_sql import FLOW_TS, QUOTA_CTE

REGION_FLOWS = """
f AS (
  SELECT 'A' AS region, * FROM flow_records_a
  UNION ALL SELECT 'B' AS region, * FROM flow_records_b
)"""

DISTINCT_REGION_FLOWS = """
f AS (
  SELECT DISTINCT 'A' AS region, * FROM flow_records_a
  UNION ALL SELECT DISTINCT 'B' AS region, * FROM flow_records_b
)"""

HOT_SUBSCRIBERS_TOP_K_SQL = f"""WITH {REGION_FLOWS},
c AS (SELECT region, tokenized_msisdn AS msisdn, count(*) AS rows FROM f GROUP BY ALL),
t AS (SELECT region, sum(rows) AS n FROM c GROUP BY region),
r AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY rows DESC, msisdn ASC) AS INTEGER) AS rank,
         msisdn, rows
  FROM c WHERE msisdn IS NOT NULL
)
SELECT r.region, r.rank, r.msisdn, r.rows, CAST(r.rows AS DOUBLE) / t.n AS share
FROM r JOIN t ON r.region = t.region WHERE r.rank <= 10"""

TOP_APPLICATIONS_DAILY_SQL = f"""WITH {DISTINCT_REGION_FLOWS},
g AS (
  SELECT region, substr(event_date_hour, 1, 10) AS flow_date, application,
         CAST(sum(coalesce(vol_inc, 0)) + sum(coalesce(vol_out, 0)) AS BIGINT) AS traffic
  FROM f WHERE application IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, flow_date ORDER BY traffic DESC, application ASC) AS INTEGER)
         AS rank
  FROM g
)
SELECT region, flow_date, rank, application, traffic FROM r WHERE rank <= 5"""

SUBSCRIBER_DAILY_TRAFFIC_SQL = f"""WITH {DISTINCT_REGION_FLOWS},
p AS (
  SELECT region, tokenized_msisdn AS msisdn, {FLOW_TS.format(c='"timestamp"')} AS ts, vol_inc, vol_out
  FROM f WHERE tokenized_msisdn IS NOT NULL
)
SELECT region, msisdn, strftime(ts, '%Y-%m-%d') AS event_day, count(*) AS flows,
       CAST(sum(vol_inc) AS BIGINT) AS vol_inc, CAST(sum(vol_out) AS BIGINT) AS vol_out
FROM p WHERE ts IS NOT NULL GROUP BY ALL"""

QUOTA_USAGE_BY_PLAN_DAILY_SQL = f"""WITH {QUOTA_CTE}
SELECT event_date, quota_name, quota_status, count(*) AS records, count(DISTINCT msisdn) AS subscribers,
       CAST(sum(quota_usage) AS BIGINT) AS quota_usage
FROM quota_dedup GROUP BY ALL"""

HOT_KEY_SHARE_BY_HOUR_SQL = f"""WITH {REGION_FLOWS},
c AS (SELECT region, event_date_hour, tokenized_msisdn AS m, count(*) AS n FROM f GROUP BY ALL),
t AS (SELECT region, event_date_hour, CAST(sum(n) AS BIGINT) AS rows FROM c GROUP BY ALL),
top AS (
  SELECT region, event_date_hour, m, n,
         row_number() OVER (PARTITION BY region, event_date_hour ORDER BY n DESC, m ASC) AS rk
  FROM c WHERE m IS NOT NULL
)
SELECT t.region, t.event_date_hour, t.rows, top.m AS top_msisdn, top.n AS top_rows,
       CAST(top.n AS DOUBLE) / t.rows AS share
FROM t LEFT JOIN top ON top.region = t.region AND top.event_date_hour = t.event_date_hour AND top.rk = 1"""
