"""Reference SQL (DuckDB dialect) for the streaming queries once every row has arrived."""

from __future__ import annotations

from flowtally.plans.usage_sql import ALL, DEDUP_FLOW_COLS, FLOWS_CTE, PAIR_SELECT, USAGE_BACKFILL_SQL

PAIR_COLS = ", ".join(c.strip().split(".")[-1] for c in PAIR_SELECT.split(","))

ENRICH_STREAM_SQL = f"{ALL} SELECT {PAIR_COLS}, region FROM pairs"

STREAM_DEDUP_FLOWS_SQL = f"WITH {FLOWS_CTE} SELECT region, {DEDUP_FLOW_COLS} FROM flow_tags"

STREAM_USAGE_TOTALS_SQL = USAGE_BACKFILL_SQL
