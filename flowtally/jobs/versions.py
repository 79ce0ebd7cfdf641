"""The daily table as a series of versions, each published with its cursor in one step.

Rows are written first, into folders that no version names yet. Then one file with one row publishes
them: the run, the hour its rows reach, and which folders make up the table for which dates. Readers
see a version once that file is there, so a run that stops before leaves the previous version as the
latest, cursor included. Nothing is overwritten, and every earlier version stays readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.functions.columns import with_audit
from flowtally.functions.hours import add_hours
from flowtally.jobs.repair import restated_totals
from flowtally.jobs.steps import LoadTime
from flowtally.plans.usage import daily_totals, laid_out_by_date
from flowtally.schemas import DAILY_MEASURES, DAILY_PARTIAL_COLUMNS, DAILY_PARTIAL_SCHEMA
from flowtally.sources.tables import inline_rows, read_back, rebalanced, write_observed
from flowtally.sources.usage import UsageTables
from flowtally.targets import DAILY_STEP

S = T.StringType()
# A part is what one write holds of one date; dates that are NULL make a part of their own.
PART_SCHEMA = T.StructType([T.StructField("batch", S), T.StructField("date_folder", S)])
VERSION_SCHEMA = T.StructType(
    [T.StructField("version", T.IntegerType()), T.StructField("run_id", S), T.StructField("through_hour", S), T.StructField("parts", T.ArrayType(PART_SCHEMA))]
)
STORED_SCHEMA = T.StructType([*DAILY_PARTIAL_SCHEMA.fields, *PART_SCHEMA.fields])


@dataclass
class DailyVersions:
    """The versions of a daily table under one folder of shared storage."""

    spark: SparkSession
    root: str

    def versions(self) -> DataFrame:
        """One row per version: its number, run, cursor and parts."""
        return read_back(self.spark, f"{self.root}/versions/*", VERSION_SCHEMA)

    def latest(self) -> Row | None:
        return self.versions().orderBy(F.desc("version")).first()

    def _stored(self) -> DataFrame:
        return read_back(self.spark, f"{self.root}/rows", STORED_SCHEMA)

    def publish(self, rows: DataFrame, run_id: str, through_hour: str | None, replaced: tuple[str, str] | None = None, rebalance: bool = True) -> int:
        """Make the next version: the latest one and these rows, which take the place of a range of dates.

        Without a range they are added. Returns the version's number. If another run has published that
        number meanwhile, this one fails and changes nothing. Rows already laid out by date need no `rebalance`.
        """
        latest = self.latest()
        number, parts = (1, []) if latest is None else (latest["version"] + 1, [tuple(p) for p in latest["parts"]])
        if replaced is not None:
            parts = [(batch, date) for batch, date in parts if date is None or not replaced[0] <= date <= replaced[1]]
        batch = f"{number}-{uuid.uuid4().hex}"
        out = rows.select(*DAILY_PARTIAL_COLUMNS, F.lit(batch).alias("batch"), F.when(F.col("event_date") != "", F.col("event_date")).alias("date_folder"))

        def write(d: DataFrame) -> None:
            d.write.mode("append").partitionBy("batch", "date_folder").parquet(f"{self.root}/rows")

        _, dates = write_observed(write, rebalanced(out, ["date_folder"]) if rebalance else out, "date_folder")
        parts += [(batch, date) for date in sorted(dates, key=lambda d: d or "")]
        self._announce(number, run_id, through_hour, parts)
        return number

    def _announce(self, number: int, run_id: str, through_hour: str | None, parts: list[tuple]) -> None:
        row = inline_rows(self.spark, [(number, run_id, through_hour, parts)], VERSION_SCHEMA)
        row.coalesce(1).write.mode("error").parquet(f"{self.root}/versions/{number:09d}")

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table as a version showed it, by default the latest."""
        latest = self.latest()
        wanted = version if version is not None else latest["version"] if latest else 0
        return self._of(self._stored(), self.versions().where(F.col("version") == wanted)).select(*DAILY_PARTIAL_COLUMNS)

    def _of(self, stored: DataFrame, versions: DataFrame) -> DataFrame:
        parts = versions.select("version", "run_id", "through_hour", F.inline("parts")).select(
            "version", "run_id", "through_hour", F.col("batch").alias("part_batch"), F.col("date_folder").alias("part_date")
        )
        return stored.join(parts, (F.col("batch") == F.col("part_batch")) & F.col("date_folder").eqNullSafe(F.col("part_date")))

    def history(self) -> DataFrame:
        """Per version and date: its run and cursor, the rows stored and their sums.

        Versions share most of their parts, so each part is summed once and not once per version.
        """
        sums = self._stored().groupBy("batch", "date_folder", "event_date").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in DAILY_MEASURES])
        keys = ["version", "run_id", "through_hour", "event_date"]
        return self._of(sums, self.versions()).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in ("rows", *DAILY_MEASURES)])


def publish_daily_run(
    table: DailyVersions, consolidated: DataFrame, upper: str, run_id: str, load_ts: LoadTime, start_hour: str
) -> int:
    """Publish the partial totals of the hours after the latest version's cursor through `upper`."""
    latest = table.latest()
    lo = start_hour if latest is None or latest["through_hour"] is None else add_hours(latest["through_hour"], 1)
    totals = daily_totals(laid_out_by_date(consolidated.where(F.col("event_date_hour").between(lo, upper))))
    return table.publish(with_audit(totals, run_id, DAILY_STEP, load_ts), run_id, upper, rebalance=False)


def publish_restatement(table: DailyVersions, tables: UsageTables, first_date: str, last_date: str, run_id: str, load_ts: LoadTime) -> int:
    """Publish final totals of a range of dates in place of what the latest version has; its cursor stays."""
    latest = table.latest()
    totals = with_audit(restated_totals(tables, first_date, last_date), run_id, DAILY_STEP, load_ts)
    return table.publish(totals, run_id, latest["through_hour"] if latest else None, (first_date, last_date))
