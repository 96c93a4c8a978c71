"""Consecutive numbering 1..N in a total order, computed in parallel.

A plain ``row_number()`` over an un-partitioned window moves every row into a
single task.  Here the rows are range-partitioned on the full sort order, each
partition numbers its own rows, and a small table of per-partition row counts
turns local numbers into global ones.

* Exact copies are first collapsed into one row with a copy count, so even a
  group of identical rows holding a large share of the table cannot unbalance
  the range partitions; copies get consecutive numbers when expanded again,
  and very large copy groups are expanded in chunks spread over many tasks.
* The range-partitioned rows are checkpointed to the shared checkpoint folder
  before numbering, so a recomputation after a lost executor cannot move a
  row to a different partition and break the numbering.
* The numbered rows are kept there too, for later joins and checks, so a long
  session holds no rows of finished jobs in its executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.runtime import checkpoint_dir, stored

#: Copies of one row expanded by a single task at most.
CHUNK_ROWS = 1_000_000


def partition_offsets(ranged: DataFrame, part: str, weight: Column) -> tuple[DataFrame, int]:
    """``part, _rl_offset`` (total ``weight`` of all earlier partitions) and
    the largest single ``weight``.

    Only two numbers per partition reach the driver (the table is bounded
    by the partition count), and the prefix sums come back as a small table
    to broadcast.
    """
    stats = ranged.groupBy(part).agg(F.sum(weight), F.max(weight)).collect()
    rows, running, largest = [], 0, 0
    for p, n, m in sorted((r[0], r[1] or 0, r[2] or 0) for r in stats):
        rows.append((p, running))
        running += int(n)
        largest = max(largest, int(m))
    return ranged.sparkSession.createDataFrame(rows, f"{part} int, _rl_offset bigint"), largest


def consecutive_numbers(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add column ``name`` numbering all rows 1..N.

    Rows are ordered by ``order`` and then by every column of ``df`` ascending
    with nulls first, so the numbering is a deterministic function of the data.
    The result has ``name`` first, then the columns of ``df``.
    """
    checkpoint_dir(df.sparkSession)
    cols = df.columns
    copies, part, upto, offset = "_rl_copies", "_rl_part", "_rl_upto", "_rl_offset"
    first, last, chunk = "_rl_first", "_rl_last", "_rl_chunk"
    total_order = list(order) + [F.col(c).asc_nulls_first() for c in cols]

    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))
    ranged = (
        distinct.repartitionByRange(*total_order)
        .sortWithinPartitions(*total_order)
        .withColumn(part, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    within = ranged.withColumn(
        upto,
        F.sum(copies).over(
            Window.partitionBy(part)
            .orderBy(*total_order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    offsets, largest = partition_offsets(ranged, part, F.col(copies))
    placed = (
        within.join(F.broadcast(offsets), part)
        .withColumn(last, F.col(offset) + F.col(upto))
        .withColumn(first, F.col(last) - F.col(copies) + 1)
    )

    small = placed.filter(F.col(copies) <= chunk_rows).select(
        F.explode(F.sequence(F.col(first), F.col(last))).alias(name), *cols
    )
    if largest <= chunk_rows:
        return stored(small)
    big = (
        placed.filter(F.col(copies) > chunk_rows)
        .withColumn(
            chunk,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"({copies} - 1) div {chunk_rows}"))),
        )
        .repartition(part, chunk)
        .select(
            F.explode(
                F.sequence(
                    F.col(first) + F.col(chunk) * chunk_rows,
                    F.least(F.col(last), F.col(first) + (F.col(chunk) + 1) * chunk_rows - 1),
                )
            ).alias(name),
            *cols,
        )
    )
    return stored(small.unionByName(big))
