"""Newest row per key.

``keep_latest`` numbers the rows of each key group in a given order and keeps
the first. Catalyst plans ``row_number() == 1`` as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a hot key
reaches its reducer as at most one row per map task rather than all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_latest(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first row in ``order``.

    ``order`` must end with a tie-break that makes it total if the result has
    to be the same under any partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def total_order(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Ascending, NULLs-last order over every other column, used as the final tie-break."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]
