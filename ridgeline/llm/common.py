"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.joins import checked_broadcast
from ridgeline.runtime import checkpoint_dir, scratch_path

#: Name of the row numbers that ``numbered`` adds.
ROW = "_number_of_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row (``ROW``), whatever the ids.

    The rows are written once with their numbers.  Were they numbered anew on
    every read, a different split of the input could give a row another number.
    """
    spark, rows = docs.sparkSession, docs.withColumn(ROW, F.monotonically_increasing_id())
    path = scratch_path(spark, "numbered")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``ids``.

    A short list of ids is broadcast after its size is checked, so the texts
    are not shuffled; a longer one joins by shuffle.
    """
    checkpoint_dir(docs.sparkSession)
    return docs.join(checked_broadcast(ids.select(id_col).checkpoint()), id_col, "left_anti")


def sampled_ids(rows: DataFrame, group_col: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """About ``most`` ids of each group (all of a smaller one), the same ones on every run.

    A row is taken when a hash of its id falls below the share wanted of its
    group.  No group is gathered or sorted, however large it is.
    """
    known = rows.select(id_col, group_col).dropna()
    sizes = known.groupBy(group_col).count()
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    return known.join(checked_broadcast(sizes), group_col).filter(draw * F.col("count") < most).select(id_col, group_col)


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text, label`` of about ``most`` labelled documents of each class.

    The ids chosen are so few that they are broadcast, and the texts stay where
    they are.
    """
    classes = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    chosen = sampled_ids(classes, "label", most, id_col)
    texts = docs.select(id_col, F.col(text_col).alias("text"))  # other columns may share a name with the label
    return texts.join(F.broadcast(chosen), id_col).select("text", "label")
