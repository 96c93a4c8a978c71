"""Validity intervals of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.numbering import consecutive_numbers
from ridgeline.operators.skew import hot_keys


def validity_end_date(
    df: DataFrame,
    key: Column,
    order: Sequence[Column],
    start: Column,
    name: str,
    hot_limit: int | None = None,
    last: str | None = None,
) -> DataFrame:
    """End each version the day before the next version of its key starts.

    Versions of one ``key`` are ordered by ``order``; the last one stays open
    (null).  Two versions with the same start give the first an end before its
    start, which the date-order check reports.  With ``last``, a column of this
    name tells which version has no successor.

    Keys with at most ``hot_limit`` versions use a window partitioned by the
    key.  The versions of hotter keys are numbered in one distributed order
    (key, then ``order``) and each row finds its successor by a join on
    position + 1, so no task holds a whole hot key.  Null is a key like any
    other: versions without a key follow one another.
    """
    k, s = "_rl_vkey", "_rl_vstart"
    keyed = df.withColumn(k, key).withColumn(s, start)
    cols = keyed.columns
    hot = hot_keys(keyed, k, hot_limit, nulls=True)
    w = Window.partitionBy(k).orderBy(*order)
    within = {name: F.date_sub(F.lead(s).over(w).cast("date"), 1)} | ({last: F.lead(F.lit(True)).over(w).isNull()} if last else {})
    if hot is None:
        return keyed.withColumns(within).drop(k, s)

    hk = hot.select(F.col(k).alias("_rl_hot"))
    cold = keyed.join(hk, keyed[k].eqNullSafe(hk["_rl_hot"]), "left_anti")
    cold = cold.withColumns(within)

    versions = keyed.join(hk, keyed[k].eqNullSafe(hk["_rl_hot"]), "left_semi")
    numbered = consecutive_numbers(versions, [F.col(k).asc_nulls_first(), *order], "_rl_pos")
    successor = numbered.select(
        (F.col("_rl_pos") - 1).alias("_rl_prev"), F.col(k).alias("_rl_nkey"), F.col(s).alias("_rl_nstart")
    )
    linked = numbered.join(
        successor, (numbered["_rl_pos"] == successor["_rl_prev"]) & numbered[k].eqNullSafe(successor["_rl_nkey"]), "left"
    )
    hot_rows = linked.select(*cols, F.date_sub(F.col("_rl_nstart").cast("date"), 1).alias(name), *([F.col("_rl_prev").isNull().alias(last)] if last else []))
    return cold.unionByName(hot_rows).drop(k, s)
