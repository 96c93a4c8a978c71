"""Join helpers: size-checked broadcast, joins to large key sets, orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.runtime import stored

#: Largest row count a side may have to be broadcast by ``checked_broadcast``.
BROADCAST_MAX_ROWS = 100_000

#: Bits of a key filter per key, and in all (32 MB).
FILTER_BITS_PER_KEY = 16
FILTER_MAX_BITS = 1 << 28


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.  Each task sends one
    number; no rows move."""
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows;
    a larger side is returned unchanged and joins by shuffle."""
    return F.broadcast(df) if fits(df, max_rows) else df


def split_by_filter(rows: DataFrame, key: Column, keys: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among the ``count`` values of the only column
    of ``keys``, and those whose key surely is not.

    A bit for each hashed key is broadcast, 4096 bits in a row, so the large
    table need not be shuffled to leave out most rows without a match.  ``key``
    must have the type of the keys.
    """
    bits = min(FILTER_MAX_BITS, 1 << max(12, (FILTER_BITS_PER_KEY * count - 1).bit_length()))
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    words = (
        keys.select(place(F.col(keys.columns[0])).alias("_rl_place"))
        .groupBy(F.expr("_rl_place div 64").alias("_rl_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_rl_place % 64 as int)))").alias("_rl_bits"))
    )
    blocks = (
        words.groupBy(F.expr("_rl_word div 64").alias("_rl_block"))
        .agg(F.map_from_entries(F.collect_list(F.struct(F.expr("cast(_rl_word % 64 as int)"), "_rl_bits"))).alias("_rl_bits"))
        .select("_rl_block", F.expr("transform(sequence(0, 63), w -> coalesce(try_element_at(_rl_bits, w), 0L))").alias("_rl_bits"))
    )
    placed = rows.withColumn("_rl_key_of_row", key).withColumn("_rl_place", place(F.col("_rl_key_of_row")))
    tested = placed.join(F.broadcast(blocks), F.expr("_rl_place div 4096") == F.col("_rl_block"), "left")
    bit = F.expr("getbit(_rl_bits[cast(_rl_place div 64 % 64 as int)], cast(_rl_place % 64 as int)) = 1")
    maybe = F.coalesce(F.col("_rl_key_of_row").isNotNull() & bit, F.lit(False))
    return tested.filter(maybe).select(rows.columns), tested.filter(~maybe).select(rows.columns)


def possible_matches(rows: DataFrame, key: Column, keys: DataFrame, count: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows to join to the ``count`` values of the only column of ``keys``, and the
    others, which surely have no match.  All are to be joined (and the others None) where the keys can
    be broadcast, or are too many for a filter."""
    same_type = rows.select(key).schema[0].dataType == keys.schema[0].dataType
    if BROADCAST_MAX_ROWS < count <= FILTER_MAX_BITS and same_type:
        return split_by_filter(rows, key, keys, count)
    return rows, None


def rows_with_keys(rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is in the only column of ``keys`` (``left_anti``: is not)."""
    keys = keys.toDF("_rl_key")
    count = keys.count()
    near, far = possible_matches(rows, key, keys, count)
    found = near.join(F.broadcast(keys) if count <= BROADCAST_MAX_ROWS else keys, key == F.col("_rl_key"), how)
    return found if far is None or how == "left_semi" else found.unionByName(far)


def orphan_rows(fact: DataFrame, lookups: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Fact rows missing from any lookup table.

    Each lookup is ``(fact_key, table, table_key, found_name)``: the fact row
    looks up the table row whose ``table_key`` equals its ``fact_key``; the key
    found is returned as ``found_name`` (null when none).  A row is an orphan
    when at least one lookup finds nothing.  Table keys must be unique.

    Only the distinct keys of the fact meet the tables; its rows meet the keys
    that were not found, which are few in a sound warehouse.
    """
    out = fact
    missing = None
    for fact_key, table, table_key, found in lookups:
        used = fact.select(F.col(fact_key).alias("_rl_used")).dropna().distinct()
        lost = stored(used.join(table.select(F.col(table_key).alias("_rl_known")), F.col("_rl_used") == F.col("_rl_known"), "left_anti"))
        out = out.join(checked_broadcast(lost), F.col(fact_key) == F.col("_rl_used"), "left")
        out = out.withColumn(found, F.when(F.col("_rl_used").isNull(), F.col(fact_key))).drop("_rl_used")
        cond = F.col(found).isNull()
        missing = cond if missing is None else (missing | cond)
    return out.filter(missing)
