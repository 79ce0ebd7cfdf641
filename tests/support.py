"""Helpers shared by the tests: a local session and result comparison against DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ["flow_records_a", "flow_records_b", "quota_records", "load_cursors", "run_log", "run_results", "feed_landings"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def local_session() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[4]")
        .appName("flowtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _norm(v: object) -> object:
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    return cols, rows


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> int:
    """The Spark result and the SQL result hold the same rows (as bags) under the same columns."""
    cols, expected = duckdb_rows(sql, folder)
    assert list(df.columns) == list(cols), (df.columns, cols)
    actual = spark_rows(df)
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(actual)
