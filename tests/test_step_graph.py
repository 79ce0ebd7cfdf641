"""Steps run, fail or are skipped by what they read; data tests share one scan and are logged."""

from __future__ import annotations

import pytest
from flowtally.jobs.step_graph import DataTest, Step, run_data_tests, run_steps
from flowtally.jobs.warehouse import Warehouse

from tables import  quota


def test_only_steps_that_read_a_failed_output_are_skipped(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path))
    done = []

    def fail(result):
        raise RuntimeError("broken")

    def work(name, rows):
        return lambda result: (done.append(name), result.update(rows=rows))

    some = lambda: spark.createDataFrame([(1, "x"), (1, None)], "id int, name string")
    steps = [
        Step("a", "s.a", fail),
        Step("b", "s.b", work("b", 2), tests=(DataTest("not_null", "id"),), output=some),
        Step("c", "s.c", work("c", 3), inputs=("a", "b")),
        Step("d", "s.d", work("d", 4), inputs=("b",), tests=(DataTest("unique", "id"), DataTest("not_null", "id")), output=some),
        Step("e", "s.e", work("e", 5), inputs=("c",)),
        Step("f", "s.f", work("f", 6), inputs=("d",)),
    ]
    with pytest.raises(RuntimeError, match="broken"):
        run_steps(wh, "run", steps)
    assert done == ["b", "d"]
    models = {r.job_id: (r.status, r.rows_affected) for r in wh.run_log().where("resource_type = 'model'").collect()}
    assert models == {"a": ("error", 0), "b": ("success", 2), "c": ("skipped", 0), "d": ("success", 4), "e": ("skipped", 0), "f": ("skipped", 0)}
    assert run_steps(wh, "again", steps[1:2]) == {"b": "success"}


def test_data_tests_count_failing_rows(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path))
    table = spark.createDataFrame([(1, "x"), (1, None), (1, "y"), (None, None)], "id int, name string")
    tests = [DataTest(kind, column) for kind in ("unique", "not_null") for column in ("id", "name")]
    found = run_data_tests(wh, "run", "raw.t", table, tests)
    assert list(found.values()) == ["fail", "pass", "fail", "fail"]
    log = {r.job_id: (r.resource_type, r.status, r.rows_affected) for r in wh.run_log().collect()}
    assert log == {
        "test.usage_mart.unique_t_id": ("test", "fail", 2),
        "test.usage_mart.unique_t_name": ("test", "pass", 0),
        "test.usage_mart.not_null_t_id": ("test", "fail", 1),
        "test.usage_mart.not_null_t_name": ("test", "fail", 2),
    }
    assert set(run_data_tests(wh, "run2", "raw.t", table.limit(0), tests).values()) == {"pass"}
