"""Steps that know their inputs, and data tests that decide whether the steps after them run.

A run takes its steps in order. Each logs one row. When a step fails, or a test of its output does, the
steps that read this output are logged as skipped, and all others still run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.jobs.steps import seeded_warehouse
from flowtally.jobs.warehouse import StepTimer, Warehouse, logged_step
from flowtally.operators.aggregates import union_all
from flowtally.sources.usage import UsageTables
from flowtally.targets import REPORT_RUN_ID, schema_and_name


@dataclass(frozen=True)
class DataTest:
    """A condition on one column: `not_null`, or `unique` among the values that are there."""

    kind: str
    column: str

    def failures(self) -> Column:
        """How many rows break it, as an aggregate, so that one scan serves many tests."""
        values = F.count(self.column)
        return {"not_null": F.count(F.lit(1)) - values, "unique": values - F.count_distinct(self.column)}[self.kind]

    def step_id(self, target: str) -> str:
        return f"test.usage_mart.{self.kind}_{schema_and_name(target)[1]}_{self.column}"


@dataclass(frozen=True)
class Step:
    """One step: `action` sets `result["rows"]`; `inputs` are the ids of steps whose output it reads.

    `tests` are evaluated on `output()` once the step has succeeded.
    """

    step_id: str
    target: str
    action: Callable[[dict[str, int]], None]
    inputs: tuple[str, ...] = ()
    tests: tuple[DataTest, ...] = ()
    output: Callable[[], DataFrame] | None = None


def run_data_tests(wh: Warehouse, run_id: str, target: str, table: DataFrame, tests: Sequence[DataTest]) -> dict[str, str]:
    """Evaluate tests of a table in one scan and log each as a step; returns `pass` or `fail` by step id."""
    timers = [StepTimer(run_id, test.step_id(target), target) for test in tests]
    failures = table.agg(*[test.failures().alias(f"test_{i}") for i, test in enumerate(tests)]).first()
    outcomes = ["fail" if broken else "pass" for broken in failures]
    wh.log(union_all([t.row(wh.spark, broken, outcome, "test") for t, broken, outcome in zip(timers, failures, outcomes)]))
    return {timer.step_id: outcome for timer, outcome in zip(timers, outcomes)}


def run_steps(wh: Warehouse, run_id: str, steps: Sequence[Step]) -> dict[str, str]:
    """Run steps in the given order and return how each ended: success, error, fail or skipped.

    `fail` means that a test of the step's output failed. The first error is raised once all steps that
    don't depend on it have run.
    """
    outcomes: dict[str, str] = {}
    errors = []
    for step in steps:
        timer = StepTimer(run_id, step.step_id, step.target)
        if any(outcomes[i] != "success" for i in step.inputs):
            wh.log(timer.row(wh.spark, 0, status="skipped"))
            outcomes[step.step_id] = "skipped"
            continue
        try:
            with logged_step(wh, timer) as result:
                step.action(result)
            tested = run_data_tests(wh, run_id, step.target, step.output(), step.tests) if step.tests else {}
            outcomes[step.step_id] = "fail" if "fail" in tested.values() else "success"
        except Exception as error:
            outcomes[step.step_id] = "error"
            errors.append(error)
    if errors:
        raise errors[0]
    return outcomes


# What every load relies on; NULL subscribers are allowed but worth counting.
FEED_TESTS = {
    "flow_records_a": (DataTest("not_null", "event_date_hour"), DataTest("not_null", "tokenized_msisdn")),
    "flow_records_b": (DataTest("not_null", "event_date_hour"), DataTest("not_null", "tokenized_msisdn")),
    "quota_records": (DataTest("not_null", "event_date_hour"), DataTest("not_null", "reserved_2")),
    "run_log": (DataTest("not_null", "result_id"), DataTest("unique", "result_id")),
}


def feed_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data tests of the raw feeds and the run log: each test's logged outcome and its failing rows."""
    tables = UsageTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables, "feed-tests")
    for name, tests in FEED_TESTS.items():
        run_data_tests(wh, REPORT_RUN_ID, f"raw.{name}", tables.read(name), tests)
    logged = wh.run_log().where(F.col("invocation_id") == REPORT_RUN_ID)
    return logged.select("job_id", "name", "resource_type", "status", F.col("rows_affected").alias("failing_rows"))
