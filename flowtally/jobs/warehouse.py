"""Where the jobs keep what they write: target tables, the cursor history and the run log.

A warehouse is a folder in shared storage holding one Parquet table per target (named after
the target, e.g. `proc_temp.flow_quota_joined_a`), the append-only cursor table and the run log.
Jobs only append to the control tables; data tables are appended to or have whole partitions
replaced.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.plans.runlog import MOST_ROWS
from flowtally.schemas import CURSOR_SCHEMA, RUN_LOG_SCHEMA
from flowtally.sources.tables import append_rows, empty_table, inline_rows, overwrite, read_back
from flowtally.targets import DATABASE_NAME, schema_and_name


@dataclass
class Warehouse:
    """A folder of job-owned tables with its cursor table and run log."""

    spark: SparkSession
    root: str

    @property
    def cursor_path(self) -> str:
        return f"{self.root}/ctl.load_cursors"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/ctl.run_log"

    def table_path(self, target: str) -> str:
        return f"{self.root}/{target}"

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        cursors: DataFrame | None = None,
        run_log: DataFrame | None = None,
    ) -> Warehouse:
        """Open a warehouse, creating empty control tables, or seeding them from given history."""
        wh = cls(spark, root.rstrip("/"))
        for path, schema, seed in ((wh.cursor_path, CURSOR_SCHEMA, cursors), (wh.run_log_path, RUN_LOG_SCHEMA, run_log)):
            if seed is not None:
                overwrite(seed.select(*schema.fieldNames()), path)
            else:
                empty_table(spark, schema, path)
        return wh

    def cursors(self) -> DataFrame:
        return read_back(self.spark, self.cursor_path, CURSOR_SCHEMA)

    def run_log(self) -> DataFrame:
        return read_back(self.spark, self.run_log_path, RUN_LOG_SCHEMA)

    def table(self, target: str, schema) -> DataFrame:
        return read_back(self.spark, self.table_path(target), schema)

    def commit(self, rows: DataFrame) -> None:
        """Append commit rows to the cursor history."""
        append_rows(rows.select(*CURSOR_SCHEMA.fieldNames()), self.cursor_path)

    def log(self, rows: DataFrame) -> None:
        """Append rows to the run log."""
        append_rows(rows.select(*RUN_LOG_SCHEMA.fieldNames()), self.run_log_path)


@dataclass
class StepTimer:
    """Times one step of a run and builds its run-log row."""

    run_id: str
    step_id: str
    target: str
    started: float = field(default_factory=time.monotonic)

    def row(self, spark: SparkSession, rows: int, status: str = "success", resource_type: str = "model") -> DataFrame:
        schema, name = schema_and_name(self.target)
        seconds = float(time.monotonic() - self.started)
        values = [
            (
                f"{self.run_id}.{self.step_id}",
                self.run_id,
                self.step_id,
                DATABASE_NAME,
                schema,
                name,
                resource_type,
                status,
                seconds,
                min(int(rows), MOST_ROWS),
            )
        ]
        return inline_rows(spark, values, RUN_LOG_SCHEMA)


@contextmanager
def logged_step(wh: Warehouse, timer: StepTimer) -> Iterator[dict[str, int]]:
    """Log one run-log row for a step: `success` with the rows it reports, or `error` if it fails.

    The step sets `result["rows"]`; a failure is logged and then raised again.
    """
    result = {"rows": 0}
    try:
        yield result
    except Exception:
        wh.log(timer.row(wh.spark, result["rows"], status="error"))
        raise
    wh.log(timer.row(wh.spark, result["rows"]))


def hours_of(df: DataFrame, hours: list[str], column: str = "event_date_hour") -> DataFrame:
    """Rows of a partitioned table for a set of partition hours (pruned at the scan)."""
    return df.where(F.col(column).isin(hours)) if hours else df.where(F.lit(False))
