"""Cursor positions, windows, starting bounds and commit rows on a small built history."""

from __future__ import annotations

import pytest

from flowtally.plans import cursors
from flowtally.plans.cursors import commit_next_hour, read_position, start_position
from flowtally.sources.usage import UsageTables

from tables import cursor, write_tables

HISTORY = [
    cursor("t.a", "2024-01-31--22", "run1.step"),
    cursor("t.a", "2024-01-31--23", "run2.step"),
    cursor("t.a", "2024-01-31--23", "run2.step"),  # a repeated commit
    cursor("t.a", None, "bootstrap-empty"),  # a commit made on an empty target
    cursor("t.null_only", None, "bootstrap-empty"),
    cursor("t.month", "2024-02-29--23", "seed"),
    cursor("T.A ", "2024-02-05--00", "seed"),  # names are compared exactly
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("cursors")), load_cursors=HISTORY)


def test_positions_ignore_null_hours_and_repeats(spark, folder):
    got = {r.tgt_tbl_name: (r.last_hour, r.last_date) for r in cursors.cursor_positions(spark, folder).collect()}
    assert got == {
        "t.a": ("2024-01-31--23", "2024-01-31"),
        "t.null_only": (None, None),
        "t.month": ("2024-02-29--23", "2024-02-29"),
        "T.A ": ("2024-02-05--00", "2024-02-05"),
    }


def test_windows_roll_over_days_and_months(spark, folder):
    got = {r.tgt_tbl_name: (r.current_hour, r.next_hour, r.current_date) for r in cursors.cursor_windows(spark, folder).collect()}
    assert got["t.a"] == ("2024-02-01--00", "2024-02-01--01", "2024-02-01")
    assert got["t.month"] == ("2024-03-01--00", "2024-03-01--01", "2024-03-01")
    assert got["t.null_only"] == (None, None, None)


def test_start_falls_back_for_absent_and_null_only_targets(spark, folder):
    rows = cursors.cursor_start(spark, folder, targets=["t.a", "t.null_only", "t.absent"], start_hour="2024-01-31--00")
    got = {r.tgt_tbl_name: (r.position, r.origin) for r in rows.collect()}
    assert got == {
        "t.a": ("2024-01-31--23", "committed"),
        "t.null_only": ("2024-01-31--00", "default"),
        "t.absent": ("2024-01-31--00", "default"),
    }
    history = UsageTables(spark, folder).cursors()
    assert read_position(history, "t.absent") is None
    assert start_position(history, "t.absent", "2024-01-31--00") == "2024-01-30--23"


def test_step_commit_advances_one_hour(spark, folder):
    rows = commit_next_hour(UsageTables(spark, folder).cursors(), {"t.a": "model.x", "t.absent": "model.y"}, "R")
    got = {r.tgt_tbl_name: tuple(r)[1:] for r in rows.collect()}
    assert got == {"t.a": ("2024-02-01--00", "2024-02-01", "R.model.x"), "t.absent": (None, None, "R.model.y")}
