"""Reference SQL (DuckDB dialect) for the late-row profile, with a three-hour delay."""

from __future__ import annotations

from flowtally.plans.profiles_sql import EVENT_TIMES_CTE
from flowtally.plans.usage_sql import HOUR_TS

STREAM_LATE_ROW_LOSS_SQL = f"""WITH {EVENT_TIMES_CTE},
per AS (SELECT table_name, event_date_hour, max(ts) AS m FROM t GROUP BY ALL),
wm AS (
  SELECT table_name, event_date_hour,
         max(m) OVER (PARTITION BY table_name ORDER BY event_date_hour
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 HOUR AS watermark
  FROM per
)
SELECT t.table_name, t.event_date_hour, count(*) AS rows,
       count(*) FILTER (WHERE t.ts <= wm.watermark) AS late_rows,
       count(*) FILTER (WHERE abs(epoch({HOUR_TS.format(c='t.event_date_hour')}) - epoch(date_trunc('hour', t.ts))) >= 7200)
         AS far_filed_rows
FROM t JOIN wm ON wm.table_name = t.table_name AND wm.event_date_hour = t.event_date_hour
GROUP BY t.table_name, t.event_date_hour"""
