"""Column helpers on hand-picked odd values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowtally.functions.columns import concat_job_id, default_null, split_list
from flowtally.functions.hours import (
    add_hours,
    hour_key_date,
    hour_range,
    parse_flow_time,
    parse_hour_key,
    parse_quota_time,
    shift_hour_key,
)


def values(spark, col, data, schema="v string"):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_flow_times(spark):
    got = values(
        spark,
        parse_flow_time("v"),
        [("20240201102859",), ("20240203251620",), ("20240230120000",), ("202402011028",), ("",), (None,), (" 20240201102859",), ("2024-02-01 10:28:59",)],
    )
    assert got == [datetime(2024, 2, 1, 10, 28, 59), None, None, None, None, None, None, None]


def test_quota_times_need_padding(spark):
    got = values(spark, parse_quota_time("v"), [("2024-02-01 00:10:00",), ("2024-2-1 0:10:00",), ("2024-02-30 12:00:00",), ("2024-02-01 24:00:00",)])
    assert got == [datetime(2024, 2, 1, 0, 10), None, None, None]


def test_strict_parse_raises(spark):
    with pytest.raises(Exception):
        values(spark, parse_flow_time("v", strict=True), [("2024020110",)])


def test_hour_keys_roll_over_days_and_months(spark):
    got = values(spark, shift_hour_key("v", 1), [("2024-01-31--23",), ("2024-02-29--23",), ("2024-02-01--5",), ("bad",)])
    assert got == ["2024-02-01--00", "2024-03-01--00", None, None]
    assert values(spark, parse_hour_key("v"), [("2024-02-01--24",)]) == [None]
    assert values(spark, hour_key_date("v"), [("2024-02-01--05",)]) == ["2024-02-01"]
    assert add_hours("2024-01-31--23", 2) == "2024-02-01--01"
    assert hour_range("2024-01-31--23", "2024-02-01--01") == ["2024-01-31--23", "2024-02-01--00", "2024-02-01--01"]


def test_split_keeps_empty_items_and_spaces(spark):
    got = values(spark, split_list("v"), [("k,",), ("1, 2",), ("",), (None,)])
    assert got == [["k", ""], ["1", " 2"], [""], None]


def test_default_and_job_id(spark):
    assert values(spark, default_null("v"), [(None,), ("",), ("7",)]) == ["0", "", "7"]
    assert values(spark, concat_job_id(F.col("v"), F.lit("step")), [("run",), (None,)]) == ["run.step", None]
