"""The daily chain on catalog tables: consolidate both regions, total the new hours, commit, log.

Targets, cursors and run log are tables of the session's catalog, so other tools find them by name.
Jobs only append to them. A step's rows carry its job id, and its cursor commit names the same id:
rows count from the moment their commit is there. Readers see all of a batch or none of it, and a run
that stops in between leaves rows that nobody reads, so the next run simply takes the batch again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.functions.columns import with_audit
from flowtally.jobs.step_graph import DataTest, Step, run_steps
from flowtally.jobs.steps import LoadTime
from flowtally.jobs.warehouse import Warehouse
from flowtally.operators.aggregates import union_all
from flowtally.plans.cursors import cursor_row, read_positions
from flowtally.plans.usage import consolidated_rows, daily_totals, laid_out_by_date
from flowtally.schemas import (
    CONSOLIDATED_SCHEMA,
    CURSOR_SCHEMA,
    DAILY_PARTIAL_SCHEMA,
    ENRICHED_SCHEMA,
    RUN_LOG_SCHEMA,
)
from flowtally.sources.tables import insert_select, staging_view
from flowtally.sources.usage import UsageTables
from flowtally.targets import DAILY_STEP, DAILY_TARGET, REGION_TARGETS, STAGING_SCHEMA, UNION_STEP, UNION_TARGET

CURSOR_TABLE = "ctl.load_cursors"
RUN_LOG_TABLE = "ctl.run_log"
STAGED_TABLES = ("flow_records_a", "flow_records_b", "quota_records")

# Every table of the chain, with its columns and what it is partitioned by.
CATALOG_TABLES: dict[str, tuple[T.StructType, str | None]] = {
    **{target: (ENRICHED_SCHEMA, "event_date_hour") for target in REGION_TARGETS.values()},
    UNION_TARGET: (CONSOLIDATED_SCHEMA, "event_date_hour"),
    DAILY_TARGET: (DAILY_PARTIAL_SCHEMA, "event_date"),
    CURSOR_TABLE: (CURSOR_SCHEMA, None),
    RUN_LOG_TABLE: (RUN_LOG_SCHEMA, None),
}


class CatalogWarehouse(Warehouse):
    """A warehouse whose tables are named in the catalog; their files lie under `root`."""

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        cursors: DataFrame | None = None,
        run_log: DataFrame | None = None,
        fmt: str = "parquet",
    ) -> CatalogWarehouse:
        """Create the tables that the catalog lacks, and add given history to the control tables.

        `fmt` is any format that the catalog can append to. Tables it already knows stay as they are.
        """
        wh = cls(spark, root.rstrip("/"))
        for name, (schema, partition) in CATALOG_TABLES.items():
            wh.create_schema(name.split(".")[0])
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            parts = f"PARTITIONED BY ({partition})" if partition else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} {parts} LOCATION '{wh.table_path(name)}'")
        for table, seed in ((CURSOR_TABLE, cursors), (RUN_LOG_TABLE, run_log)):
            if seed is not None:
                insert_select(seed, table)
        return wh

    def create_schema(self, name: str) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{self.root}/{name}'")

    def cursors(self) -> DataFrame:
        return self.spark.table(CURSOR_TABLE)

    def run_log(self) -> DataFrame:
        return self.spark.table(RUN_LOG_TABLE)

    def table(self, target: str, schema: T.StructType | None = None) -> DataFrame:
        """A target's committed rows: those of jobs that the cursor history names."""
        jobs = self.cursors().where(F.col("tgt_tbl_name") == target).select(F.col("lst_updtd_job_id").alias("job_id")).distinct()
        rows = self.spark.table(target)
        # One id a commit: few enough to send to the rows, which mostly share one and would meet in one task.
        return rows.join(F.broadcast(jobs), "job_id", "left_semi").select(rows.columns)

    def commit(self, rows: DataFrame) -> None:
        insert_select(rows, CURSOR_TABLE)

    def log(self, rows: DataFrame) -> None:
        insert_select(rows, RUN_LOG_TABLE)


def create_staging_view(tables: UsageTables, wh: CatalogWarehouse, name: str) -> str:
    """Expose a raw feed unchanged as an SQL view, such as `staging.flow_records_a`."""
    wh.create_schema(STAGING_SCHEMA)
    return staging_view(tables.spark, tables.root, name, f"{STAGING_SCHEMA}.{name}")


def _hours(after: str, upper: str) -> Column:
    return (F.col("event_date_hour") > after) & (F.col("event_date_hour") <= upper)


def consolidate_through(wh: CatalogWarehouse, after: str, upper: str, run_id: str, load_ts: LoadTime) -> int:
    """Append both regions' enriched hours after `after` through `upper` to the consolidated table."""
    if after >= upper:
        return 0
    rows = consolidated_rows(union_all([wh.table(target).where(_hours(after, upper)) for target in REGION_TARGETS.values()]))
    written = insert_select(with_audit(rows, run_id, UNION_STEP, load_ts), UNION_TARGET)  # read hour by hour
    wh.commit(cursor_row(wh.spark, UNION_TARGET, upper, f"{run_id}.{UNION_STEP}"))
    return written


def total_through(wh: CatalogWarehouse, after: str, upper: str, run_id: str, load_ts: LoadTime) -> int:
    """Append the partial daily totals of the consolidated hours after `after` through `upper`."""
    if after >= upper:
        return 0
    totals = daily_totals(laid_out_by_date(wh.table(UNION_TARGET).where(_hours(after, upper))))
    written = insert_select(with_audit(totals, run_id, DAILY_STEP, load_ts), DAILY_TARGET)
    wh.commit(cursor_row(wh.spark, DAILY_TARGET, upper, f"{run_id}.{DAILY_STEP}"))
    return written


def run_daily_chain(tables: UsageTables, wh: CatalogWarehouse, run_id: str, load_ts: LoadTime) -> str:
    """Views, consolidation and daily totals up to the hour that both regions have reached.

    That hour is returned. The leading region's later hours wait for the next run, so none is skipped
    or totalled twice. Nothing is totalled while a consolidated row lacks its subscriber. Every target
    needs a committed hour to start from.
    """
    positions = read_positions(wh.cursors(), [*REGION_TARGETS.values(), UNION_TARGET, DAILY_TARGET])
    if missing := [target for target, hour in positions.items() if hour is None]:
        raise ValueError(f"no committed hour to start from: {', '.join(missing)}")
    upper = min(positions[target] for target in REGION_TARGETS.values())

    def expose(name: str) -> Callable[[dict[str, int]], None]:
        return lambda result: create_staging_view(tables, wh, name)

    def consolidate(result: dict[str, int]) -> None:
        result["rows"] = consolidate_through(wh, positions[UNION_TARGET], upper, run_id, load_ts)

    def total(result: dict[str, int]) -> None:
        result["rows"] = total_through(wh, positions[DAILY_TARGET], upper, run_id, load_ts)

    new_rows = lambda: wh.table(UNION_TARGET).where(_hours(positions[DAILY_TARGET], upper))
    steps = [Step(f"model.usage_mart.{name}", f"{STAGING_SCHEMA}.{name}", expose(name)) for name in STAGED_TABLES]
    steps += [
        Step(UNION_STEP, UNION_TARGET, consolidate, tests=(DataTest("not_null", "msisdn"),), output=new_rows),
        Step(DAILY_STEP, DAILY_TARGET, total, inputs=(UNION_STEP,)),
    ]
    run_steps(wh, run_id, steps)
    return upper
