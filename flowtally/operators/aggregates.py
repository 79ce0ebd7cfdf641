"""Grouped sums and unions. The sums combine map-side, so a hot key is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_sums(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key combination. NULL keys form groups; an all-NULL sum is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def union_all(dfs: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    if columns is not None:
        dfs = [d.select(*columns) for d in dfs]
    return reduce(lambda a, b: a.unionByName(b), dfs)
