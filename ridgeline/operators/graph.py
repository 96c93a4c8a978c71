"""Connected components of a graph held as DataFrames.

Minimum-label propagation with pointer jumping: every node starts with its
own id as label; each round a node takes the smallest label among itself and
its neighbours, then jumps to the label of its label.  Labels only decrease
and always name a node of the same component, so at the fixpoint every node
carries the smallest id of its component.  Pointer jumping shortens long
chains to a logarithmic number of rounds.

Each round is a join and a partial aggregation (a hub node costs one row per
task in the shuffle, and adaptive execution splits its skewed join
partition).  A jump looks up each distinct label once and carries back only
those that change, so the members of a large component do not meet in one task.
The labels are checkpointed to the shared checkpoint folder after every round,
so the lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.skew import left_lookup
from ridgeline.runtime import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction; both ends must be nodes).  Returns ``id, component``.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint(eager=True)
    while True:
        offered = links.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label")
        own = labels.withColumn("_rl_old", F.col("label"))
        best = own.unionByName(offered, allowMissingColumns=True).groupBy("id").agg(F.min("label").alias("label"), F.min("_rl_old").alias("_rl_old"))
        best = best.select("id", "label", (F.col("label") != F.col("_rl_old")).alias("_rl_changed")).checkpoint(eager=True)
        used = best.select(F.col("label").alias("_rl_at")).distinct()
        hops = used.join(best.select("id", F.col("label").alias("_rl_next")), F.col("_rl_at") == F.col("id")).filter("_rl_next < _rl_at")
        jumped = left_lookup(best, F.col("label"), hops.select("_rl_at", "_rl_next").checkpoint(eager=True), "_rl_at")
        changed = F.col("_rl_changed") | F.col("_rl_next").isNotNull()  # a jump only goes to a smaller label
        jumped = jumped.select("id", F.coalesce("_rl_next", "label").alias("label"), changed.alias("_rl_changed")).checkpoint(eager=True)
        labels = jumped.select("id", "label")
        if jumped.filter("_rl_changed").limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
