"""Top-k per group and arg-max per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of each group under `order`, numbered from 1 in `rank_col`.

    `row_number() <= k` lets Spark insert a partial group limit before the shuffle, so each
    task sends at most `k` rows per group onward and a hot group never arrives whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def arg_max_count(count_col: str, key_col: str) -> Column:
    """Aggregate giving the non-NULL key with the largest count, ties to the smallest key.

    As a struct (`n` = negated count, `key`); a plain `min` aggregate, so it combines map-side.
    """
    return F.min(F.when(F.col(key_col).isNotNull(), F.struct((-F.col(count_col)).alias("n"), F.col(key_col).alias("key"))))
