"""Competition ranks ("ties share the lowest rank") computed in parallel.

The rank of a value is one plus the number of rows strictly before it in the
order.  Values are counted first (partial aggregation, so a hot value costs
one row per task), the distinct values are range-partitioned and their counts
summed cumulatively per partition, and a small per-partition table turns the
local sums into global ones - no window over the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.numbering import partition_offsets
from ridgeline.runtime import checkpoint_dir


def value_ranks(df: DataFrame, column: str, order: Column, name: str) -> DataFrame:
    """Distinct values of ``column`` with their competition rank ``name``
    under ``order`` (an ordering of ``column``)."""
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rl_n"))
    ranged = (
        counts.repartitionByRange(order)
        .sortWithinPartitions(order)
        .withColumn("_rl_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_part = F.coalesce(
        F.sum("_rl_n").over(
            Window.partitionBy("_rl_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0).cast("bigint"),
    )
    offsets, _ = partition_offsets(ranged, "_rl_part", F.col("_rl_n"))
    return (
        ranged.withColumn("_rl_before", before_in_part)
        .join(F.broadcast(offsets), "_rl_part")
        .select(column, (F.col("_rl_offset") + F.col("_rl_before") + 1).alias(name))
    )


def with_rank(df: DataFrame, column: str, order: Column, name: str) -> DataFrame:
    """``df`` with the competition rank of its ``column`` value added."""
    ranks = value_ranks(df, column, order, name)
    return df.join(ranks, df[column].eqNullSafe(ranks[column])).drop(ranks[column])


def competition_ranks(df: DataFrame, specs: dict[str, tuple[str, bool]]) -> tuple[DataFrame, int]:
    """Competition ranks of several integer columns in one distributed pass.

    ``specs`` maps an output rank column to ``(column, ascending)``.  The
    values of all columns are counted, put in one range-partitioned order
    (by rank column, then the value in its direction), and ranked with one
    checkpoint and one per-partition count table.  Returns ``df`` with the
    rank columns added, and the row count of ``df``.
    """
    checkpoint_dir(df.sparkSession)
    parts = []
    for rank_name, (column, ascending) in specs.items():
        value = F.col(column).cast("bigint")
        parts.append(
            df.groupBy(column)
            .agg(F.count(F.lit(1)).alias("_rl_n"))
            .select(
                F.lit(rank_name).alias("_rl_metric"),
                F.col(column).cast("bigint").alias("_rl_value"),
                (value if ascending else -value).alias("_rl_sort"),
                "_rl_n",
            )
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    order = [F.col("_rl_metric").asc(), F.col("_rl_sort").asc_nulls_last()]
    ranged = (
        counts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rl_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_rl_part", "_rl_metric").agg(F.sum("_rl_n")).collect()
    offsets, running, total = [], {}, 0
    for part, metric, n in sorted((r[0], r[1], r[2] or 0) for r in stats):
        offsets.append((part, metric, running.get(metric, 0)))
        running[metric] = running.get(metric, 0) + int(n)
    if running:
        total = next(iter(running.values()))
    offset_df = df.sparkSession.createDataFrame(offsets, "_rl_part int, _rl_metric string, _rl_offset bigint")
    before = F.coalesce(
        F.sum("_rl_n").over(
            Window.partitionBy("_rl_part", "_rl_metric").orderBy("_rl_sort").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0).cast("bigint"),
    )
    ranks = (
        ranged.withColumn("_rl_before", before)
        .join(F.broadcast(offset_df), ["_rl_part", "_rl_metric"])
        .select("_rl_metric", "_rl_value", (F.col("_rl_offset") + F.col("_rl_before") + 1).alias("_rl_rank"))
    )
    out = df
    for rank_name, (column, _) in specs.items():
        r = ranks.filter(F.col("_rl_metric") == rank_name).select(
            F.col("_rl_value").alias(f"_rl_v_{rank_name}"), F.col("_rl_rank").alias(rank_name)
        )
        out = out.join(r, out[column].cast("bigint").eqNullSafe(r[f"_rl_v_{rank_name}"])).drop(f"_rl_v_{rank_name}")
    return out, total
