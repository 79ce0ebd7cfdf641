"""Reference SQL (DuckDB dialect) for the enrichment and usage reports.

Each constant states, by brute force over views named after the raw tables, what the Spark job
of the same name returns; the tests compare the two. The band join here enumerates every hour
of the week and checks each quota row's window directly, with none of the bucketing the Spark
plan uses.
"""

from __future__ import annotations

# A flow time 'yyyyMMddHHmmss' as a timestamp when it is exactly 14 digits and a real time.
FLOW_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') THEN try_cast(substr({c},1,4)||'-'||substr({c},5,2)||'-'||"
    "substr({c},7,2)||' '||substr({c},9,2)||':'||substr({c},11,2)||':'||substr({c},13,2) AS TIMESTAMP) END"
)
# A quota time 'yyyy-MM-dd HH:mm:ss', every field padded, as a timestamp.
QUOTA_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_cast({c} AS TIMESTAMP) END"
)
# An hour key 'yyyy-MM-dd--HH' as the timestamp of the hour's start.
HOUR_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}--[0-9]{{2}}') "
    "THEN try_cast(substr({c},1,10)||' '||substr({c},13,2)||':00:00' AS TIMESTAMP) END"
)
HOUR_KEY = "strftime({c}, '%Y-%m-%d--%H')"

FLOW_COLS = (
    "tokenized_msisdn, \"timestamp\", rat, application, application_category, vol_inc, vol_out, "
    "client_ip, client_port, location, monitoring_key_tag, event_date_hour"
)
DEDUP_FLOW_COLS = (
    "msisdn, \"timestamp\", timestamp_ts, rat, application, application_category, vol_inc, vol_out, "
    "client_ip, client_port, location, monitoring_key_tag, monitoring_key_tag_exploded, event_date_hour"
)

FLOWS_CTE = f"""
flows AS (
  SELECT 'A' AS region, {FLOW_COLS} FROM flow_records_a
  UNION ALL
  SELECT 'B' AS region, {FLOW_COLS} FROM flow_records_b
),
flow_items AS (
  SELECT region, {FLOW_COLS}, unnest(string_split(monitoring_key_tag, ',')) AS monitoring_key_tag_exploded
  FROM flows
  WHERE monitoring_key_tag IS NOT NULL
),
flow_tags AS (
  SELECT DISTINCT region, tokenized_msisdn AS msisdn, "timestamp", {FLOW_TS.format(c='"timestamp"')} AS timestamp_ts,
         rat, application, application_category, vol_inc, vol_out, client_ip, client_port, location,
         monitoring_key_tag, monitoring_key_tag_exploded, event_date_hour
  FROM flow_items
)"""

QUOTA_CTE = f"""
quota_dedup AS (
  SELECT DISTINCT tokenized_msisdn AS msisdn, provinsi, "time", {QUOTA_TS.format(c='"time"')} AS time_ts,
         kabupaten, kecamatan, quota_name, quota_status, coalesce(reserved_2, '0') AS reserved_2, cgi,
         quota_usage, event_date, event_date_hour
  FROM quota_records
)"""

WEEK_CTE = f"""
week AS (
  SELECT {HOUR_KEY.format(c='h')} AS hk,
         {HOUR_KEY.format(c="h - INTERVAL 1 HOUR")} AS lo,
         {HOUR_KEY.format(c="h + INTERVAL 1 HOUR")} AS hi
  FROM generate_series(TIMESTAMP '2024-01-31 00:00:00', TIMESTAMP '2024-02-06 23:00:00', INTERVAL 1 HOUR) AS g(h)
)"""

PAIR_SELECT = """
  f.msisdn, f.rat, f.application, f.application_category, f.vol_inc, f.vol_out, f.client_ip, f.client_port,
  f.location, f.monitoring_key_tag, f.monitoring_key_tag_exploded, q.provinsi, q.kabupaten, q.kecamatan,
  q.quota_name, q.quota_status, q.reserved_2, q.cgi, q.quota_usage, q.event_date, f.event_date_hour"""

BAND = """q.msisdn = f.msisdn AND q.reserved_2 = f.monitoring_key_tag_exploded
   AND f.timestamp_ts BETWEEN q.time_ts - INTERVAL 1 HOUR AND q.time_ts + INTERVAL 1 HOUR"""

PAIRS_CTE = f"""
pairs AS (
  SELECT f.region, {PAIR_SELECT}
  FROM flow_tags f
  JOIN week w ON f.event_date_hour = w.hk
  JOIN quota_dedup q ON {BAND} AND q.event_date_hour BETWEEN w.lo AND w.hi
)"""

MATCHES_CTE = f"""
matches AS (
  SELECT f.region, {", ".join("f." + c.strip() for c in DEDUP_FLOW_COLS.split(","))}, count(q.msisdn) AS matches
  FROM flow_tags f
  JOIN week w ON f.event_date_hour = w.hk
  LEFT JOIN quota_dedup q ON {BAND} AND q.event_date_hour BETWEEN w.lo AND w.hi
  GROUP BY ALL
)"""

ALL = f"WITH {FLOWS_CTE},{QUOTA_CTE},{WEEK_CTE},{PAIRS_CTE},{MATCHES_CTE}"

DAILY_TOTALS_SELECT = """
SELECT msisdn, rat, application, application_category, CAST(sum(vol_inc) AS BIGINT) AS vol_inc,
       CAST(sum(vol_out) AS BIGINT) AS vol_out, client_ip, client_port, location, monitoring_key_tag_exploded,
       provinsi, kabupaten, kecamatan, quota_name, quota_status, reserved_2, cgi,
       CAST(sum(quota_usage) AS BIGINT) AS quota_usage, event_date
FROM pairs
GROUP BY msisdn, rat, application, application_category, client_ip, client_port, location,
         monitoring_key_tag_exploded, provinsi, kabupaten, kecamatan, quota_name, quota_status, reserved_2, cgi,
         event_date"""

EXPLODE_FLOW_TAGS_SQL = """
SELECT tokenized_msisdn, "timestamp", rat, application, application_category, vol_inc, vol_out, client_ip,
       client_port, location, monitoring_key_tag, event_date_hour,
       unnest(string_split(monitoring_key_tag, ',')) AS monitoring_key_tag_exploded
FROM flow_records_a
WHERE monitoring_key_tag IS NOT NULL"""

DEDUP_FLOWS_SQL = f"WITH {FLOWS_CTE} SELECT {DEDUP_FLOW_COLS} FROM flow_tags WHERE region = 'A'"

DEDUP_QUOTA_SQL = f"WITH {QUOTA_CTE} SELECT * FROM quota_dedup"

BAND_JOIN_ONE_HOUR_SQL = f"""WITH {FLOWS_CTE},{QUOTA_CTE}
SELECT {PAIR_SELECT}
FROM flow_tags f
JOIN quota_dedup q ON {BAND}
 AND q.event_date_hour BETWEEN '2024-02-02--10' AND '2024-02-02--12'
WHERE f.region = 'A' AND f.event_date_hour = '2024-02-02--11'"""

BAND_JOIN_ALL_HOURS_SQL = f"""WITH {FLOWS_CTE},{QUOTA_CTE}
SELECT {PAIR_SELECT}
FROM flow_tags f
JOIN quota_dedup q ON {BAND}
WHERE f.region = 'A'"""

USAGE_BACKFILL_SQL = f"{ALL} {DAILY_TOTALS_SELECT}"

GEOGRAPHY_DAILY_TOTALS_SQL = f"""{ALL}
SELECT event_date, provinsi, kabupaten, CAST(sum(vol_inc) AS BIGINT) AS vol_inc,
       CAST(sum(vol_out) AS BIGINT) AS vol_out, CAST(sum(quota_usage) AS BIGINT) AS quota_usage
FROM pairs GROUP BY event_date, provinsi, kabupaten"""

UNMATCHED_FLOWS_SQL = f"{ALL} SELECT region, {DEDUP_FLOW_COLS} FROM matches WHERE matches = 0"

BAND_CANDIDATES_PER_FLOW_SQL = f"""{ALL}
SELECT region, CAST(matches AS BIGINT) AS matches, count(*) AS flow_tags FROM matches GROUP BY region, matches"""

MATCH_RATE_BY_HOUR_SQL = f"""{ALL},
hours AS (SELECT DISTINCT region, event_date_hour FROM flows)
SELECT h.region, h.event_date_hour,
       CAST(count(m.region) AS BIGINT) AS flow_tags,
       CAST(count(CASE WHEN m.matches > 0 THEN 1 END) AS BIGINT) AS matched_tags,
       CAST(coalesce(sum(m.matches), 0) AS BIGINT) AS pairs
FROM hours h LEFT JOIN matches m ON m.region = h.region AND m.event_date_hour = h.event_date_hour
GROUP BY h.region, h.event_date_hour"""

FANOUT_INFLATION_SQL = f"""{ALL},
raw AS (
  SELECT region, substr(event_date_hour, 1, 10) AS flow_date, CAST(coalesce(sum(vol_inc), 0) AS BIGINT) AS raw_vol_inc
  FROM (SELECT DISTINCT * FROM flows) GROUP BY region, flow_date
),
enriched AS (
  SELECT region, substr(event_date_hour, 1, 10) AS flow_date, sum(vol_inc) AS enriched_vol_inc
  FROM pairs GROUP BY region, flow_date
)
SELECT r.region, r.flow_date, r.raw_vol_inc, CAST(coalesce(e.enriched_vol_inc, 0) AS BIGINT) AS enriched_vol_inc,
       CASE WHEN r.raw_vol_inc <> 0 THEN CAST(coalesce(e.enriched_vol_inc, 0) AS DOUBLE) / r.raw_vol_inc END AS inflation
FROM raw r LEFT JOIN enriched e ON e.region = r.region AND e.flow_date = r.flow_date"""

DATE_BOUNDARY_PAIRS_SQL = f"""{ALL}
SELECT region, substr(event_date_hour, 1, 10) AS flow_date, event_date, count(*) AS pairs,
       CAST(sum(vol_inc) AS BIGINT) AS vol_inc
FROM pairs
WHERE event_date IS NULL OR event_date <> substr(event_date_hour, 1, 10)
GROUP BY region, flow_date, event_date"""

QUOTA_KEY_COVERAGE_SQL = f"""{ALL},
known AS (SELECT DISTINCT msisdn, reserved_2 FROM quota_dedup)
SELECT m.region, substr(m.event_date_hour, 1, 10) AS flow_date, count(*) AS flow_tags,
       count(k.msisdn) AS known_key_tags, count(*) FILTER (WHERE m.matches > 0) AS matched_tags
FROM matches m
LEFT JOIN known k ON k.msisdn = m.msisdn AND k.reserved_2 = m.monitoring_key_tag_exploded
GROUP BY m.region, flow_date"""

USAGE_RECONCILIATION_DAILY_SQL = f"""{ALL},
raw AS (
  SELECT region, substr(event_date_hour, 1, 10) AS flow_date, CAST(coalesce(sum(vol_inc), 0) AS BIGINT) AS raw_vol_inc
  FROM (SELECT DISTINCT * FROM flows) GROUP BY region, flow_date
),
matched_rows AS (
  SELECT region, msisdn, "timestamp", rat, application, application_category, vol_inc, vol_out, client_ip,
         client_port, location, monitoring_key_tag, event_date_hour
  FROM matches GROUP BY ALL HAVING max(matches) > 0
),
matched AS (
  SELECT region, substr(event_date_hour, 1, 10) AS flow_date, sum(vol_inc) AS matched_vol_inc
  FROM matched_rows GROUP BY region, flow_date
),
enriched AS (
  SELECT region, substr(event_date_hour, 1, 10) AS flow_date, sum(vol_inc) AS enriched_vol_inc
  FROM pairs GROUP BY region, flow_date
)
SELECT r.region, r.flow_date, r.raw_vol_inc,
       CAST(coalesce(m.matched_vol_inc, 0) AS BIGINT) AS matched_vol_inc,
       CAST(coalesce(e.enriched_vol_inc, 0) AS BIGINT) AS enriched_vol_inc,
       CASE WHEN r.raw_vol_inc <> 0 THEN CAST(coalesce(m.matched_vol_inc, 0) AS DOUBLE) / r.raw_vol_inc END AS match_share,
       CASE WHEN coalesce(m.matched_vol_inc, 0) <> 0
            THEN CAST(coalesce(e.enriched_vol_inc, 0) AS DOUBLE) / m.matched_vol_inc END AS fanout
FROM raw r
LEFT JOIN matched m ON m.region = r.region AND m.flow_date = r.flow_date
LEFT JOIN enriched e ON e.region = r.region AND e.flow_date = r.flow_date"""

PLAN_TRAFFIC_DAILY_SQL = f"""WITH {QUOTA_CTE},
flows AS (
  SELECT DISTINCT 'A' AS region, {FLOW_COLS} FROM flow_records_a
  UNION ALL
  SELECT DISTINCT 'B' AS region, {FLOW_COLS} FROM flow_records_b
),
numbered AS (
  SELECT row_number() OVER () AS id, *, {FLOW_TS.format(c='"timestamp"')} AS ts, {HOUR_TS.format(c="event_date_hour")} AS hour
  FROM flows
),
candidates AS (
  SELECT n.id, q.quota_name, q.quota_status, abs(epoch(n.ts) - epoch(q.time_ts)) AS apart
  FROM numbered n
  JOIN quota_dedup q ON q.msisdn = n.tokenized_msisdn
   AND list_contains(string_split(n.monitoring_key_tag, ','), q.reserved_2)
   AND n.ts BETWEEN q.time_ts - INTERVAL 1 HOUR AND q.time_ts + INTERVAL 1 HOUR
   AND q.event_date_hour BETWEEN {HOUR_KEY.format(c="n.hour - INTERVAL 1 HOUR")} AND {HOUR_KEY.format(c="n.hour + INTERVAL 1 HOUR")}
),
nearest AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY apart, quota_name NULLS LAST, quota_status NULLS LAST) = 1
)
SELECT n.region, substr(n.event_date_hour, 1, 10) AS flow_date, c.id IS NOT NULL AS matched, c.quota_name, c.quota_status,
       count(*) AS flows, CAST(sum(n.vol_inc) AS BIGINT) AS vol_inc, CAST(sum(n.vol_out) AS BIGINT) AS vol_out
FROM numbered n
LEFT JOIN nearest c ON c.id = n.id
GROUP BY ALL"""

TRAFFIC_AFTER_EXHAUSTION_SQL = f"""WITH {FLOWS_CTE},{QUOTA_CTE},
states AS (
  SELECT msisdn, reserved_2, time_ts, bool_or(quota_status = 'exhausted') AS exhausted
  FROM quota_dedup WHERE msisdn IS NOT NULL AND time_ts IS NOT NULL AND quota_status IS NOT NULL GROUP BY ALL
),
spells AS (
  SELECT s.msisdn, s.reserved_2, s.time_ts AS spell_start,
         (SELECT min(n.time_ts) FROM states n
          WHERE n.msisdn = s.msisdn AND n.reserved_2 = s.reserved_2 AND n.time_ts > s.time_ts AND NOT n.exhausted) AS spell_end
  FROM states s
  WHERE s.exhausted AND NOT coalesce(
    (SELECT arg_max(p.exhausted, p.time_ts) FROM states p
     WHERE p.msisdn = s.msisdn AND p.reserved_2 = s.reserved_2 AND p.time_ts < s.time_ts), false)
)
SELECT s.msisdn, s.reserved_2, s.spell_start, s.spell_end, count(f.msisdn) AS flows,
       CAST(sum(f.vol_inc) AS BIGINT) AS vol_inc, CAST(sum(f.vol_out) AS BIGINT) AS vol_out
FROM spells s
LEFT JOIN flow_tags f ON f.msisdn = s.msisdn AND f.monitoring_key_tag_exploded = s.reserved_2
 AND f.timestamp_ts >= s.spell_start AND (s.spell_end IS NULL OR f.timestamp_ts < s.spell_end)
GROUP BY ALL"""
