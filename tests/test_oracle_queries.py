"""Every query that has reference SQL returns the same rows as that SQL, on small and odd tables."""

from __future__ import annotations

import importlib
import inspect
from functools import partial

import pytest

from support import assert_same_rows, tables_dir

from flowtally.targets import WEEK_FIRST_HOUR, WEEK_LAST_HOUR

# Modules pairing job functions `name(spark, tables_dir)` with constants `NAME_SQL`.
PAIRS = [
    ("flowtally.plans.usage", "flowtally.plans.usage_sql"),
    ("flowtally.plans.profiles", "flowtally.plans.profiles_sql"),
    ("flowtally.plans.reports", "flowtally.plans.reports_sql"),
    ("flowtally.plans.cursors", "flowtally.plans.cursors_sql"),
    ("flowtally.plans.runlog", "flowtally.plans.runlog_sql"),
    ("flowtally.sources.validate", "flowtally.sources.validate_sql"),
    ("flowtally.jobs.steps", "flowtally.plans.runlog_sql"),
    ("flowtally.jobs.steps", "flowtally.plans.cursors_sql"),
    ("flowtally.jobs.steps", "flowtally.jobs.jobs_sql"),
    ("flowtally.jobs.catchup", "flowtally.jobs.jobs_sql"),
    ("flowtally.jobs.replay", "flowtally.jobs.jobs_sql"),
    ("flowtally.jobs.repair", "flowtally.jobs.jobs_sql"),
    ("flowtally.jobs.step_graph", "flowtally.jobs.jobs_sql"),
    ("flowtally.streaming.usage_stream", "flowtally.streaming.usage_stream_sql"),
    ("flowtally.streaming.lateness", "flowtally.streaming.lateness_sql"),
]

# Slow iterative replay: checked at the smallest scale only.
SMALL_ONLY = {"hour_by_hour_replay"}


def _cases():
    cases = []
    for mod_name, sql_name in PAIRS:
        mod, sql = importlib.import_module(mod_name), importlib.import_module(sql_name)
        for const in sorted(n for n in dir(sql) if n.endswith("_SQL")):
            fn = const[: -len("_SQL")].lower()
            if hasattr(mod, fn):
                cases.append(pytest.param(mod_name, fn, sql_name, const, id=fn))
    return cases


CASES = _cases()


def test_every_job_module_has_cases():
    names = {c.id for c in CASES}
    assert {"usage_backfill", "band_join_one_hour", "incremental_catchup", "enrich_stream", "flow_quarantine"} <= names


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,fn,sql_name,const", CASES)
def test_query_matches_reference_sql(spark, mod_name, fn, sql_name, const, folder):
    if fn in SMALL_ONLY and folder != "sf0.001":
        pytest.skip("iterative replay checked at the smallest scale")
    func = getattr(importlib.import_module(mod_name), fn)
    sql = getattr(importlib.import_module(sql_name), const)
    if "first" in inspect.signature(func).parameters:  # the SQL states the totals of one week
        func = partial(func, first=WEEK_FIRST_HOUR, last=WEEK_LAST_HOUR)
    assert_same_rows(func(spark, tables_dir(folder)), sql, tables_dir(folder))
