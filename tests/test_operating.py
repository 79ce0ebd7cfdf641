"""The documented operating sequence: catch-up from empty, daily partials, final totals, rerun."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flowtally.jobs.catchup import HourlyCatchup
from flowtally.jobs.steps import daily_partials, run_daily
from flowtally.jobs.warehouse import Warehouse
from flowtally.plans import enrich
from flowtally.plans.cursors import read_positions
from flowtally.plans.usage import daily_totals, regional_inputs
from flowtally.schemas import CONSOLIDATED_SCHEMA
from flowtally.sources.usage import UsageTables
from flowtally.targets import REGION_TARGETS, UNION_TARGET

from support import tables_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_catchup_daily_and_totals(spark, tmp_path):
    tables = UsageTables(spark, tables_dir("sf0.001"))
    wh = Warehouse.create(spark, str(tmp_path / "lake"))
    first = HourlyCatchup(tables, wh, "run1", "2024-02-07 00:00:00", start_hour="2024-01-31--00")
    batches = first.run()
    run_daily(wh, "run1", "2024-02-07 00:00:00")
    positions = read_positions(wh.cursors(), [REGION_TARGETS["A"], REGION_TARGETS["B"], UNION_TARGET])
    through = positions[UNION_TARGET]
    assert through == min(positions[REGION_TARGETS["A"]], positions[REGION_TARGETS["B"]])

    # The totals cover exactly the consolidated hours: every region's pairs through the union cursor.
    flows, quota = regional_inputs(tables)
    expected = daily_totals(enrich.band_pairs(flows, quota, "2024-01-31--00", through, extra_keys=("region",)))
    assert rows(daily_totals(daily_partials(wh))) == rows(expected)

    # A second run finds no new ready hour and leaves the targets as they were.
    before = rows(wh.table(UNION_TARGET, CONSOLIDATED_SCHEMA).drop("load_ts"))
    second = HourlyCatchup(tables, wh, "run2", "2024-02-07 01:00:00", start_hour="2024-01-31--00").run()
    assert all(not hours for hours in second.values()) and any(batches.values())
    assert rows(wh.table(UNION_TARGET, CONSOLIDATED_SCHEMA).drop("load_ts")) == before
    assert wh.table(UNION_TARGET, CONSOLIDATED_SCHEMA).where(F.col("wrkflw_exec_id") == "run2").count() == 0
