"""The usage feeds as one folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.aggregates import union_all
from flowtally.schemas import FLOW_COLUMNS
from flowtally.session import use_utc
from flowtally.sources.tables import read_table
from flowtally.targets import REGION_TABLES


@dataclass
class UsageTables:
    """Readers for the raw usage tables kept under one folder, one `<name>.parquet` each."""

    spark: SparkSession
    root: str
    check: bool = True

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def read(self, name: str, all_files: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, check=self.check, all_files=all_files)

    def flows(self, region: str) -> DataFrame:
        """One region's flow records."""
        return self.read(REGION_TABLES[region])

    def all_flows(self, regions: tuple[str, ...] = ("A", "B")) -> DataFrame:
        """Flow records of all regions as one bag, with a `region` column first."""
        return union_all([self.flows(r).select(F.lit(r).alias("region"), *FLOW_COLUMNS) for r in regions])

    def quota(self) -> DataFrame:
        return self.read("quota_records")

    def cursors(self) -> DataFrame:
        return self.read("load_cursors")

    def run_log(self) -> DataFrame:
        return self.read("run_log")

    def feed_landings(self) -> DataFrame:
        """When each delivery of an hourly partition of the raw feeds landed."""
        return self.read("feed_landings")

    def run_results(self) -> DataFrame:
        return self.read("run_results")
