"""Band join: equality keys plus a time band, many-to-many.

Spark has no interval-join operator for batch data, but an equi-join with a residual range
condition plans as a sort-merge (or, when adaptive execution measures one side small, a
broadcast hash) join: the equality keys drive the shuffle and the band is checked on each
candidate pair. Callers add a coarse time bucket to the keys (see
:func:`flowtally.plans.enrich.candidate_flow_hours`) so that a subscriber's pairs are only
formed within neighbouring hours instead of across the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT = "l"
RIGHT = "r"


def band_condition(
    keys: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    before: timedelta,
    after: timedelta,
    left: str = LEFT,
    right: str = RIGHT,
) -> Column:
    """Keys equal and `right_time - before <= left_time <= right_time + after`.

    Both ends are inclusive; NULL keys or times never satisfy it.
    """
    conds = [F.col(f"{left}.{lk}") == F.col(f"{right}.{rk}") for lk, rk in keys]
    lt, rt = F.col(f"{left}.{left_time}"), F.col(f"{right}.{right_time}")
    conds.append(lt >= rt - F.lit(before))
    conds.append(lt <= rt + F.lit(after))
    return reduce(lambda a, b: a & b, conds)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    before: timedelta = timedelta(hours=1),
    after: timedelta = timedelta(hours=1),
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join every left row with every right row within the band; pairs are not deduplicated.

    The result keeps both sides under the aliases `l` and `r`; select from it with
    `F.col("l.x")` / `F.col("r.y")`. `how` may be `inner`, `left` (unmatched left rows kept
    with NULLs on the right) or `left_anti` (only the unmatched left rows). `also` is a further
    condition that a pair has to meet.
    """
    cond = band_condition(keys, left_time, right_time, before, after)
    cond = cond if also is None else cond & also
    return left.alias(LEFT).join(right.alias(RIGHT), cond, how)
