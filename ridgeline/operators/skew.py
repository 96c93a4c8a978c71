"""Hot keys: find them, and join or window around them without one task
holding a hot key's rows.

A key is *hot* when more than ``HOT_KEY_ROWS`` rows share it.  Hot keys are
found with a partial aggregation; their number is at most
``rows / HOT_KEY_ROWS``, and the list is broadcast only after a row-count
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators import joins
from ridgeline.operators.joins import checked_broadcast, fits

#: Rows sharing one key above which the key is handled as hot.
HOT_KEY_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, limit: int | None = None, nulls: bool = False) -> DataFrame | None:
    """Keys of ``df[key]`` held by more than ``limit`` rows, with their row
    count as ``_rl_rows``; None when there are none.  With ``nulls``, null is a
    key like any other."""
    limit = HOT_KEY_ROWS if limit is None else limit
    if fits(df, limit):
        return None
    hot = (
        (df if nulls else df.filter(F.col(key).isNotNull()))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rl_rows"))
        .filter(F.col("_rl_rows") > limit)
    )
    if hot.limit(1).count() == 0:
        return None
    return checked_broadcast(hot)


def left_join_spread(left: DataFrame, left_key: Column, right: DataFrame, right_key: str, limit: int | None = None) -> DataFrame:
    """Left outer join of ``left`` to ``right`` on ``left_key == right[right_key]``
    that spreads hot right-side keys over many tasks.

    Adaptive execution can split a skewed *left* partition of a left outer
    join but not a skewed right one.  Right rows of a hot key are therefore
    salted into ``ceil(rows / limit)`` buckets and the left rows of that key
    are copied once per bucket; every hot key has matches, so those rows join
    as an inner join and no unmatched copy is produced.  Identical right rows
    are counted first and dealt to the buckets in portions of at most ``limit``,
    then repeated after the join.  All other keys join normally.  The result has the columns of ``left`` and ``right`` except
    the key helper columns.
    """
    limit = HOT_KEY_ROWS if limit is None else limit
    lk = "_rl_lkey"
    keyed = left.withColumn(lk, left_key)
    hot = hot_keys(right, right_key, limit)
    if hot is None:
        return keyed.join(right, keyed[lk] == right[right_key], "left").drop(lk)

    hot = hot.select(F.col(right_key).alias("_rl_hot"), F.ceil(F.col("_rl_rows") / limit).cast("int").alias("_rl_buckets"))
    cold_left = keyed.join(hot, keyed[lk] == hot["_rl_hot"], "left_anti")
    cold_right = right.join(hot, right[right_key] == hot["_rl_hot"], "left_anti")
    cold = cold_left.join(cold_right, cold_left[lk] == cold_right[right_key], "left")

    portion = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_rl_copies - 1) div {limit}")))
    hot_right = (
        right.join(hot, right[right_key] == hot["_rl_hot"])
        .groupBy(*right.columns, "_rl_buckets")
        .agg(F.count(F.lit(1)).alias("_rl_copies"))
        .withColumn("_rl_portion", portion)
        .withColumn("_rl_salt", F.pmod(F.xxhash64(*right.columns) + F.col("_rl_portion"), F.col("_rl_buckets")))
        .withColumn("_rl_copies", F.least(F.lit(limit), F.col("_rl_copies") - F.col("_rl_portion") * limit))
        .drop("_rl_buckets", "_rl_portion")
    )
    hot_left = keyed.join(hot, keyed[lk] == hot["_rl_hot"]).withColumn(
        "_rl_salt", F.explode(F.sequence(F.lit(0), F.col("_rl_buckets") - 1))
    ).drop("_rl_hot", "_rl_buckets")
    spread = hot_left.join(
        hot_right, (hot_left[lk] == hot_right[right_key]) & (hot_left["_rl_salt"] == hot_right["_rl_salt"])
    ).drop(hot_left["_rl_salt"]).drop(hot_right["_rl_salt"])
    repeated = spread.withColumn("_rl_copy", F.explode(F.sequence(F.lit(1), F.col("_rl_copies").cast("int"))))
    return cold.unionByName(repeated.drop("_rl_copy", "_rl_copies")).drop(lk)


def left_lookup(
    left: DataFrame,
    left_key: Column,
    right: DataFrame,
    right_key: str,
    max_broadcast_rows: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Left outer join to a lookup table.

    A table proven small by a bounded count is broadcast.  Otherwise the
    join shuffles, spreading hot right-side keys when there are any (hot
    left-side keys are split by adaptive execution)."""
    max_rows = joins.BROADCAST_MAX_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if fits(right, max_rows):
        return left.join(F.broadcast(right), left_key == right[right_key], "left")
    return left_join_spread(left, left_key, right, right_key, limit)
