"""Row generators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.columns import split_list


def explode_list(df: DataFrame, column: str, out: str, sep: str = ",", distinct_items: bool = False) -> DataFrame:
    """One row per item of a delimited list column, keeping the list itself.

    Items are not trimmed; `''` gives one empty item and `'k,'` gives `'k'` and `''`. A NULL list
    gives no row (this is `explode`, not `explode_outer`). With `distinct_items` repeated items of
    one list give one row.
    """
    items = split_list(column, sep)
    if distinct_items:
        items = F.array_distinct(items)
    return df.withColumn(out, F.explode(items))
