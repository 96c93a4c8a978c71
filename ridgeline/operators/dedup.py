"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group in ``order``.

    ``order`` should end with enough columns to make the choice deterministic.
    Spark plans the rank-equals-one filter as a group limit on both sides of
    the shuffle, so each map task sends at most one row per key: a key that
    holds a large share of the rows does not overload its reducer.
    """
    rank = "_rl_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
