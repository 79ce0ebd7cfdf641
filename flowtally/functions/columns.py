"""Small column helpers: tag lists, key defaults, job ids and audit columns."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.targets import LOAD_USER


def split_list(value: str | Column, sep: str = ",") -> Column:
    """Split a delimited list, keeping empty items; no trimming. NULL stays NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, re.escape(sep), -1)


def default_null(value: str | Column, default: str = "0") -> Column:
    """NULL becomes the default; an empty string stays."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c, F.lit(default))


def concat_job_id(run_id: str | Column, step_id: str | Column) -> Column:
    """`run id + '.' + step id`; NULL when either part is NULL."""
    r = F.lit(run_id) if isinstance(run_id, str) else run_id
    s = F.lit(step_id) if isinstance(step_id, str) else step_id
    return F.concat(r, F.lit("."), s)


def load_timestamp(load_ts: str | datetime | None) -> Column:
    """The run's load time, equal on every row: a given value, or the query start time."""
    if load_ts is None:
        return F.current_timestamp()
    if isinstance(load_ts, datetime):
        load_ts = load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(load_ts).cast("timestamp")


def with_audit(df: DataFrame, run_id: str, step_id: str, load_ts: str | datetime | None) -> DataFrame:
    """Set the four audit columns, replacing any values an earlier stage wrote."""
    return df.withColumns(
        {
            "load_ts": load_timestamp(load_ts),
            "load_user": F.lit(LOAD_USER),
            "wrkflw_exec_id": F.lit(run_id),
            "job_id": concat_job_id(run_id, step_id),
        }
    )
