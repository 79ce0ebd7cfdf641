"""The command line runs a job and writes its result."""

from __future__ import annotations

from flowtally import cli
from flowtally.plans.usage import usage_backfill

from support import tables_dir


def test_lists_the_jobs(capsys):
    cli.main(["--list"])
    out = capsys.readouterr().out
    assert "usage_backfill:" in out and "incremental_catchup:" in out and "enrich_stream:" in out


def test_runs_a_job_and_writes_it(spark, tmp_path):
    out = str(tmp_path / "daily")
    cli.main(["usage_backfill", tables_dir("sf0.001"), out, "--partition-by", "event_date"])
    written = spark.read.parquet(out)
    assert written.count() == usage_backfill(spark, tables_dir("sf0.001")).count()
