"""Reading declared tables and writing job outputs.

Every read passes the declared schema, so types never depend on inference (an hour or date
partition would otherwise come back as a date, and a table without data files would fail).
The declared schema is also checked against the files: a missing column or another type is an
error, not a column of NULLs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, table: str, partition_cols: set[str] = frozenset()) -> None:
    """Raise unless every declared column is in the files with the declared type, or is a
    partition directory."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name in partition_cols:
            continue
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def every_file_complete(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet so that a file without one of the declared columns fails the query and is named.

    Spark fills such a column with its default value. Here that is a mark made for this read, which the
    scan itself looks for: a text no feed holds, or a negative number no volume or port reaches. So
    every file is checked where its rows are read, for the columns that the query uses.
    """
    mark = uuid.uuid4()
    marks = {T.StringType(): f"missing {mark}", T.LongType(): -(2**62) - mark.int % 2**61, T.IntegerType(): -(2**30) - mark.int % 2**29}
    fields, columns = [], []
    for field in schema:
        column = F.col(field.name)
        if field.dataType in marks:
            value = marks[field.dataType]
            default = f"'{value}'" if isinstance(value, str) else str(value)
            field = T.StructField(field.name, field.dataType, True, {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default})
            error = F.raise_error(F.concat(F.lit(f"missing column {field.name} in "), F.col("_metadata.file_path")))
            column = F.when(column == value, error).otherwise(column).alias(field.name)
        fields.append(field)
        columns.append(column)
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*columns)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    check: bool = True,
    all_files: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Read Parquet with a declared schema.

    `check` compares the declared schema with the one Spark infers from the files: one footer,
    or with `all_files` every footer merged (a distributed job on large tables), so a file with
    a conflicting type fails the read, and one that lacks a column fails when it is read. A column that disagrees only because it is a partition
    directory (`name=value`, whose values Spark would type as dates or numbers) is accepted; one
    sample file path, read by a one-row job, tells which columns are directories.
    """
    df = every_file_complete(spark, path, schema) if check and all_files else spark.read.schema(schema).parquet(path)
    if not check:
        return df
    try:
        inferred = spark.read.option("mergeSchema", "true" if all_files else "false").parquet(path).schema
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return df
        raise
    name = table or path
    try:
        check_schema(inferred, schema, name)
    except SchemaMismatch:
        sample = spark.read.schema(schema).parquet(path).select(F.input_file_name().alias("f")).limit(1).first()
        partition_cols = {seg.split("=", 1)[0] for seg in sample["f"].split("/") if "=" in seg} if sample else set()
        check_schema(inferred, schema, name, partition_cols)
    return df


def read_table(spark: SparkSession, root: str, name: str, check: bool = True, all_files: bool = False) -> DataFrame:
    """Read one of the raw tables (flows, quota, cursors, run log, run results) by name."""
    return read_parquet(spark, table_path(root, name), RAW_SCHEMAS[name], check=check, all_files=all_files, table=name)


def staging_view(spark: SparkSession, root: str, name: str, view: str) -> str:
    """Expose a raw table unchanged as a view of the catalog, for SQL users; returns the view's name."""
    columns = ", ".join(f"`{c}`" for c in read_table(spark, root, name).columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{table_path(root, name)}`")
    return view


def inline_rows(spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType) -> DataFrame:
    """A small relation built from literal rows, NULLs included."""
    return spark.createDataFrame(list(rows), schema)


def empty_table(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Create a typed table with no rows at `path`; an existing table is left as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def rebalanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows for. The rebalance
    hint lets adaptive execution size the output: small partitions are coalesced and a hot
    partition is split over several tasks instead of landing in one.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def append_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append Parquet files partitioned by the given columns."""
    rebalanced(df, partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def append_observed(df: DataFrame, path: str, partition_cols: Sequence[str] = (), rebalance: bool = True) -> int:
    """Append like :func:`append_partitioned` and return the number of rows written.

    A write that holds a single partition value gains nothing from the rebalance (each task
    writes one file into that partition either way) and can skip it with `rebalance=False`. So can
    rows read from a table with the same partitions, or laid out by them: each task holds few values.
    """

    def write(d: DataFrame) -> None:
        writer = d.write.mode("append")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(path)

    rows, _ = write_observed(write, rebalanced(df, partition_cols) if rebalance else df)
    return rows


def append_rows(df: DataFrame, path: str) -> None:
    """Append a result to an unpartitioned table, columns by position of the declared order."""
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str, partition_cols: Sequence[str] = (), rebalance: bool = True) -> None:
    """Replace a whole table with a result. For `rebalance` see :func:`append_observed`."""
    writer = (rebalanced(df, partition_cols) if rebalance else df).write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def insert_select(df: DataFrame, table: str, partition_cols: Sequence[str] = ()) -> int:
    """Append a result to a catalog table and return its number of rows.

    Inserts go by position, and the table stores its partition columns last, so the result is first
    brought into the stored order by name.
    """
    stored = df.sparkSession.table(table).columns
    rows, _ = write_observed(lambda d: d.write.insertInto(table), rebalanced(df.select(*stored), partition_cols))
    return rows


def partition_values(spark: SparkSession, path: str, schema: T.StructType, column: str, values: Iterable[str]) -> set[str]:
    """Which of the given partition values already hold rows at `path`.

    Partition pruning keeps the scan to those partitions and only the partition column is
    read; at most `len(values)` values come back to the driver.
    """
    wanted = sorted(set(values))
    table = try_read(spark, path, schema) if wanted else None
    if table is None:
        return set()
    rows = table.where(F.col(column).isin(wanted)).select(column).distinct().collect()
    return {r[0] for r in rows}


# Directory name Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_observed(writer_of: Callable[[DataFrame], None], df: DataFrame, column: str | None = None) -> tuple[int, set[str | None]]:
    """Run a write and return the rows it wrote and, if `column` is given, the values it wrote.

    The counts ride along the write as observed metrics, so the plan runs once. The set of
    values (None standing for NULL) is bounded by the number of partitions written. Observe
    above any exchange (pass an already rebalanced frame): metrics of the writing stage count
    each row once, while a map stage recomputed after a lost executor would count its rows again.
    """
    obs = Observation(f"write-{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if column is not None:
        metrics.append(F.collect_set(column).alias("values"))
        metrics.append(F.count(F.when(F.col(column).isNull(), 1)).alias("nulls"))
    writer_of(df.observe(obs, *metrics))
    try:
        got = obs.get
    except Py4JJavaError as err:
        # Adaptive execution replaces a subtree it finds empty at run time, metrics collector
        # included; no metrics row then means the write produced no rows.
        # Callers clear partitions that got no rows, so the result has to be empty beyond doubt.
        if "assertion failed" not in str(err) or not df.isEmpty():
            raise
        return 0, set()
    values: set[str | None] = set(got.get("values", []) or [])
    if got.get("nulls"):
        values.add(None)
    return int(got.get("rows", 0) or 0), values


# Characters that Spark writes as % and their code in the names of partition folders.
ESCAPED_IN_PATHS = "\"#%'*/:=?\\\x7f{[]^"


def _partition_dir(column: str, value: str | None) -> str:
    if not value:
        return f"{column}={NULL_PARTITION}"
    return f"{column}=" + "".join(f"%{ord(c):02X}" if c < " " or c in ESCAPED_IN_PATHS else c for c in value)


def replace_partitions(
    df: DataFrame, path: str, schema: T.StructType, column: str, values: Iterable[str], rebalance: bool = True
) -> int:
    """Make the partitions `values` of the table at `path` hold exactly the rows of `df`.

    Partitions that receive rows are replaced by a dynamic overwrite, so a retry after a crash
    rewrites them instead of appending a second copy. A batch value that gets no rows now but
    already held rows (left by an earlier, stopped attempt) is then overwritten with an empty
    result, because a dynamic overwrite leaves partitions without new rows untouched. Returns
    the number of rows written. For `rebalance` see :func:`append_observed`.
    """
    spark = df.sparkSession
    existing = partition_values(spark, path, schema, column, list(values))

    def write(d: DataFrame) -> None:
        d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)

    rows, written = write_observed(write, rebalanced(df, [column]) if rebalance else df, column)
    _clear(spark, path, schema, [column], [(_partition_dir(column, v),) for v in existing - written])
    return rows


def replace_batch(df: DataFrame, path: str, schema: T.StructType, column: str, batch_col: str, batch: str, rebalance: bool = True) -> int:
    """Make batch `batch` of a table partitioned by `column`, then `batch_col`, hold exactly `df`.

    For tables whose first partition (a date, say) is shared by many runs: each run owns the
    sub-partitions of its batch, so a retried run replaces them and never adds its rows twice;
    other batches stay untouched. Returns the number of rows written. For `rebalance` see
    :func:`append_observed`.
    """
    spark = df.sparkSession
    table = try_read(spark, path, schema)
    existing = set()
    if table is not None:
        existing = {r[0] for r in table.where(F.col(batch_col) == batch).select(column).distinct().collect()}
    out = df.withColumn(batch_col, F.lit(batch))

    def write(d: DataFrame) -> None:
        d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column, batch_col).parquet(path)

    rows, written = write_observed(write, rebalanced(out, [column]) if rebalance else out, column)
    stale = [(_partition_dir(column, v), f"{batch_col}={batch}") for v in existing - written]
    _clear(spark, path, schema, [column, batch_col], stale)
    return rows


def replace_range(
    df: DataFrame, path: str, schema: T.StructType, column: str, first: str, last: str, batch_col: str, batch: str
) -> int:
    """Make the partitions `first..last` of such a table hold exactly `df`, whatever batches they had.

    The rows become batch `batch`; then the range's other batches are emptied. Values outside the range
    stay untouched, and so do rows without a value. Returns the number of rows written.
    """
    spark = df.sparkSession
    table = try_read(spark, path, schema)
    existing = set()
    if table is not None:
        existing = {tuple(r) for r in table.where(F.col(column).between(first, last)).select(column, batch_col).distinct().collect()}

    def write(d: DataFrame) -> None:
        d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column, batch_col).parquet(path)

    rows, written = write_observed(write, rebalanced(df.withColumn(batch_col, F.lit(batch)), [column]), column)
    stale = existing - {(value, batch) for value in written}
    _clear(spark, path, schema, [column, batch_col], [(_partition_dir(column, v), _partition_dir(batch_col, b)) for v, b in stale])
    return rows


def _clear(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str], dirs: list[tuple[str, ...]]) -> None:
    """Overwrite the given partition directories of a job-owned table with an empty result."""
    if not dirs:
        return
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_cols]))
    for parts in sorted(dirs):
        empty.write.mode("overwrite").parquet("/".join([path, *parts]))


def try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a job-owned table with its declared schema; None when nothing exists at `path`."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a job-owned table with its declared schema; an absent table reads as empty."""
    df = try_read(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)
