"""Writes small usage tables for tests into a fresh folder, one `<name>.parquet` table each."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flowtally.schemas import RAW_SCHEMAS

TEST_BASE = "20240201"


def flow(sub, hhmmss, tags, vin, vout, hour=None, day=TEST_BASE):
    hour = hour or f"{day[:4]}-{day[4:6]}-{day[6:]}--{hhmmss[:2]}"
    return (sub, day + hhmmss, "4G", "app", "cat", vin, vout, "10.0.0.1", 40000, "loc", tags, hour)


def quota(sub, time, key, usage, hour=None):
    hour = hour or f"{time[:10]}--{time[11:13]}"
    return (sub, "prov", time, "kab", "kec", "plan", "active", key, "cell", usage, time[:10], hour)


def cursor(target, hour, job="seed"):
    return (target, hour, None if hour is None else hour[:10], job)


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write each given table (missing ones empty) under `folder` and return it."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
