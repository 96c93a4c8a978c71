"""Exact duplicates of documents, whatever their white space.

Two texts are equal when they are the same after every blank (space, tab, line
feed, vertical tab, form feed, carriage return) is taken out.  Groups form on a
128-bit hash of what is left and on the bytes themselves, so two texts that
only share a hash stay apart.  Each map task sends one row per distinct text,
so a text that a third of all documents repeat costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of the characters that do not count.
BLANKS = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id; ``keep_id`` names it.  A null text counts as empty, and
    empty texts are equal.  Rows that repeat an id share one verdict, unless
    ``row_col`` names a column of unique numbers: then exactly one row of each
    group is kept, one with an id if there is any, and the result has that
    column too.  Other columns are ignored; an empty table gives an empty result.
    """
    row = F.col(row_col) if row_col else F.lit(0)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), row.alias("_no"), F.length(text).alias("_chars"), F.regexp_replace(text, BLANKS, "").alias("_bare"))
    hashed = rows.withColumn("_hash", F.unhex(F.md5("_bare")))

    groups = (
        hashed.groupBy("_hash", "_bare")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("_chars", (-F.col("_id")).alias("_minus"), (-F.col("_no")).alias("_minus_no"))).alias("_best"))
        .select(
            F.col("_hash").alias("_group"),
            F.sha2("_bare", 256).alias("text_sha256"),
            (-F.col("_best._minus")).alias("keep_id"),
            (-F.col("_best._minus_no")).alias("_keep_no"),
            "group_size",
        )
    )
    members = hashed.select("_id", "_no", "_hash", F.sha2("_bare", 256).alias("_sha"))
    same = (F.col("_hash") == F.col("_group")) & (F.col("_sha") == F.col("text_sha256"))
    kept = F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_no") == F.col("_keep_no") if row_col else F.lit(True))
    own = [F.col("_no").alias(row_col)] if row_col else []
    return members.join(groups, same).select(F.col("_id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256", *own)
