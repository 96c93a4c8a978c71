"""Counting and distinct-value operators used by the quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.text import text_key


def count_per_key(df: DataFrame, keys: Sequence[str], having: Column, name: str = "duplicate_count") -> DataFrame:
    """Rows per key (null is a group of its own), keeping groups that pass ``having``.

    Counting is partial on the map side, so a hot key costs one row per task
    in the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(having)


def distinct_by_text(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a text column, equal ignoring case and trailing
    spaces; each group shows its binary-smallest spelling, null is one value."""
    return df.groupBy(text_key(F.col(column)).alias("_rl_key")).agg(F.min(column).alias(column)).select(column)
