"""Scheduled catch-up: enrich every ready hour after each regional cursor, safely.

Differences from running the plain hourly step once per hour:

* a region's batch stops at its *ready* hour, the last flow hour whose following quota hour
  has landed, so no hour is enriched with quota records still missing;
* all batch hours of a region are enriched in one plan (the flow hour is a join key) and
  written by replacing exactly those partitions, so a retry after a crash rewrites the batch
  instead of appending it twice;
* cursors are committed only after every write, each at its region's last processed hour;
* consolidation stops at the lowest regional cursor and commits that, so a lagging region
  never has its hours skipped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.hours import add_hours, hour_range
from flowtally.jobs.steps import LoadTime, enriched_rows, region_hour_pairs, run_consolidation, seeded_warehouse
from flowtally.jobs.warehouse import StepTimer, Warehouse, hours_of
from flowtally.operators.aggregates import union_all
from flowtally.plans.enrich import spans_a_day
from flowtally.plans.cursors import read_positions, ready_hours
from flowtally.schemas import CURSOR_SCHEMA, ENRICHED_COLUMNS, ENRICHED_SCHEMA
from flowtally.sources.tables import inline_rows, replace_partitions
from flowtally.sources.usage import UsageTables
from flowtally.targets import DEFAULT_START_HOUR, REGION_STEPS, REGION_TARGETS, REPORT_LOAD_TS, REPORT_RUN_ID, UNION_STEP, UNION_TARGET


@dataclass
class HourlyCatchup:
    """One catch-up run over the regions' ready hours."""

    tables: UsageTables
    wh: Warehouse
    run_id: str
    load_ts: LoadTime
    start_hour: str = DEFAULT_START_HOUR
    regions: tuple[str, ...] = ("A", "B")
    batches: dict[str, list[str]] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)
    failed: dict[str, BaseException] = field(default_factory=dict)
    timers: dict[str, StepTimer] = field(default_factory=dict)

    def plan(self) -> dict[str, list[str]]:
        """Each region's batch: the hours after its cursor up to its ready hour."""
        targets = [REGION_TARGETS[r] for r in self.regions]
        positions = read_positions(self.wh.cursors(), targets)
        quota = self.tables.quota()
        self.batches = {}
        for region in self.regions:
            self.timers[region] = StepTimer(self.run_id, REGION_STEPS[region], REGION_TARGETS[region])
            cursor = positions[REGION_TARGETS[region]] or add_hours(self.start_hour, -1)
            later = F.col("event_date_hour") > cursor
            ready = ready_hours(self.tables.flows(region).where(later), quota.where(later)).first()["ready_hour"]
            self.batches[region] = hour_range(add_hours(cursor, 1), ready) if ready is not None and ready > cursor else []
        return self.batches

    def write(self) -> dict[str, int]:
        """Replace each region's batch partitions with the batch's enriched rows.

        The regions' writes are independent Spark jobs and are submitted concurrently.
        """
        if not self.batches:
            self.plan()

        def write_region(region: str) -> int:
            hours = self.batches[region]
            if not hours:
                return 0
            target, step = REGION_TARGETS[region], REGION_STEPS[region]
            out = enriched_rows(region_hour_pairs(self.tables, region, hours[0], hours[-1]), self.run_id, step, self.load_ts)
            return replace_partitions(out, self.wh.table_path(target), ENRICHED_SCHEMA, "event_date_hour", hours, rebalance=not spans_a_day(hours[0], hours[-1]))

        with ThreadPoolExecutor(max_workers=max(1, len(self.batches))) as pool:
            running = {region: pool.submit(write_region, region) for region in self.batches}
        self.failed = {region: task.exception() for region, task in running.items() if task.exception()}
        self.written = {region: task.result() for region, task in running.items() if region not in self.failed}
        return self.written

    def commit(self) -> None:
        """Append one cursor row per region whose hours were written, at its last batch hour."""
        rows = [
            (REGION_TARGETS[r], hours[-1], hours[-1][:10], f"{self.run_id}.{REGION_STEPS[r]}")
            for r, hours in self.batches.items()
            if hours and r not in self.failed
        ]
        if rows:
            self.wh.commit(inline_rows(self.wh.spark, rows, CURSOR_SCHEMA))

    def run(self) -> dict[str, list[str]]:
        """Plan, write every batch, commit the cursors, consolidate, and log each step.

        A region that fails keeps its cursor and doesn't hold up the other one. The consolidation, which
        reads both, is then logged as skipped, and the region's error is raised.
        """
        self.plan()
        self.write()
        self.commit()
        status = {r: "error" if r in self.failed else "success" for r in self.regions}
        logs = [self.timers[r].row(self.wh.spark, self.written.get(r, 0), status=status[r]) for r in self.regions]
        if self.failed:
            logs.append(StepTimer(self.run_id, UNION_STEP, UNION_TARGET).row(self.wh.spark, 0, status="skipped"))
        self.wh.log(union_all(logs))
        for error in self.failed.values():
            raise error
        positions = read_positions(self.wh.cursors(), [REGION_TARGETS[r] for r in self.regions])
        known = [p for p in positions.values() if p is not None]
        if known and len(known) == len(positions):
            run_consolidation(self.wh, self.run_id, self.load_ts, self.regions, upper=min(known), start_hour=self.start_hour)
        return self.batches

    def batch_rows(self) -> DataFrame:
        """The regional targets' rows for this run's batch hours, with `tgt_tbl_name`."""
        parts = [
            hours_of(self.wh.table(REGION_TARGETS[r], ENRICHED_SCHEMA), hours)
            .select(*ENRICHED_COLUMNS)
            .withColumn("tgt_tbl_name", F.lit(REGION_TARGETS[r]))
            for r, hours in self.batches.items()
        ]
        return union_all(parts)


def incremental_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled catch-up from the shipped cursors: the rows written for every batch hour."""
    tables = UsageTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables, "catchup")
    job = HourlyCatchup(tables, wh, REPORT_RUN_ID, REPORT_LOAD_TS)
    job.run()
    return job.batch_rows()
