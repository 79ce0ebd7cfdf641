"""Run log: typed step results of every run, and data tests over the tables.

At the end of a run each step's result (node identity, status, duration, rows written) is
flattened into ten typed columns and appended to the run log. `result_id` is the run id plus
the step id, which is exactly the `job_id` the step wrote into its data rows, so every data
row traces back to its log entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.columns import concat_job_id
from flowtally.operators.ranking import top_k_per_group
from flowtally.schemas import FLOW_COLUMNS, RUN_LOG_SCHEMA
from flowtally.sources.usage import UsageTables

# The log's row counts are 32-bit; a larger one is logged as the largest that fits.
MOST_ROWS = 2**31 - 1
RUN_LOG_COLUMNS = RUN_LOG_SCHEMA.fieldNames()


def flatten_results(results: DataFrame) -> DataFrame:
    """Step results as run-log rows; a missing row count becomes 0."""
    return results.select(
        concat_job_id(F.col("invocation_id"), F.col("node_unique_id")).alias("result_id"),
        "invocation_id",
        F.col("node_unique_id").alias("job_id"),
        F.col("node_database").alias("database_name"),
        F.col("node_schema").alias("schema_name"),
        F.col("node_name").alias("name"),
        F.col("node_resource_type").alias("resource_type"),
        "status",
        F.col("execution_time").cast("float").alias("execution_time"),
        F.least(F.coalesce("rows_affected", F.lit(0)), F.lit(MOST_ROWS)).cast("int").alias("rows_affected"),
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of `column` that occur more than once, NULLs ignored; empty means the test passes."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is NULL; empty means the test passes."""
    return df.where(F.col(column).isNull())


# Jobs over a folder of raw tables.


def flatten_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every handed-over step result as a typed run-log row."""
    return flatten_results(UsageTables(spark, tables_dir).run_results())


def check_unique_result_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data test: run-log result ids logged more than once."""
    return check_unique(UsageTables(spark, tables_dir).run_log(), "result_id")


def check_not_null_subscriber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data test: region-A flow rows without a subscriber token."""
    return check_not_null(UsageTables(spark, tables_dir).flows("A"), "tokenized_msisdn").select(*FLOW_COLUMNS)


def run_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged run: steps, failures, total time and rows affected; a run logged twice counts once."""
    log = UsageTables(spark, tables_dir).run_log().distinct()
    return log.groupBy("invocation_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count(F.when(F.col("status").isin("error", "fail"), 1)).alias("failed"),
        F.sum(F.col("execution_time").cast("double")).alias("total_time"),
        F.sum(F.col("rows_affected").cast("bigint")).alias("rows_affected"),
    )


def slowest_steps_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each step id, its `k` slowest logged executions."""
    log = UsageTables(spark, tables_dir).run_log().distinct()
    top = top_k_per_group(log, ["job_id"], [F.desc("execution_time"), F.asc("result_id")], k)
    return top.select("job_id", "rank", "result_id", "execution_time", "status")
