"""Drawing the documents that look most like a target collection.

Word sequences are hashed to buckets.  A bucket gains by how much more frequent
it is in the target than in the documents, and a document weighs the sum of its
gains.  To each weight a random number from a Gumbel distribution is added;
taking the highest sums draws documents without replacement with odds that grow
with their weights (importance resampling).

The last document drawn is found by quickselect: rows are counted before, at and
after random pivots until the k-th is one of them.  Only the documents drawn are
sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import LOWER, Units, slices, split_units, word_rule, windows_of
from ridgeline.operators.numbering import consecutive_numbers
from ridgeline.runtime import scratch_path

BUCKETS = 10_000
#: Weights are in thousandths of a natural log unit.
SCALE = 1000
#: Rows that each step of the search compares all others with.
PIVOTS = 24
#: Words are runs of ASCII letters and digits and of all other characters.
RULE = word_rule(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def bucket_runs(units: Units, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest`` the text and the bucket of every run of words."""
    text = np.repeat(np.arange(len(units.doc_starts) - 1), np.diff(units.doc_starts))
    words, runs, keys = units.distinct.to_pylist(), units.index, units.distinct.to_pylist()
    for n in range(1, longest + 1):
        if n > 1:  # a run goes on from the run that is one word shorter
            runs, codes = pd.factorize(runs[:-1].astype(np.int64) * len(words) + units.index[n - 1 :])
            keys = [keys[c // len(words)] + b" " + words[c % len(words)] for c in codes.tolist()]
        buckets = np.fromiter((zlib.crc32(k) % BUCKETS for k in keys), np.int64, len(keys))
        inside = windows_of(units.doc_starts, n, len(runs))
        yield text[: len(runs)][inside], buckets[runs][inside]


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for _, bucket in bucket_runs(split_units(batch.column(0), RULE, LOWER), longest):
                counts += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed frequencies of each bucket, in whole steps."""
    n, m = float(own.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1) * n / ((s + 1) * m))) for s, t in zip(own.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col, n_words, n_features, weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            units = split_units(batch.column(1), RULE, LOWER)
            features, weight = np.zeros((2, batch.num_rows), np.int64)
            for text, bucket in bucket_runs(units, longest):
                features += np.bincount(text, minlength=batch.num_rows)
                # whole numbers this small are exact as doubles
                weight += np.bincount(text, shared.value[bucket], batch.num_rows).astype(np.int64)
            yield pa.record_batch([batch.column(0), *map(pa.array, (np.diff(units.doc_starts), features, weight))], [id_col, "n_words", "n_features", "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_words bigint, n_features bigint, weight bigint")


def gumbel_steps(id_col: str, seed: int) -> Column:
    """A Gumbel number from the id and the seed, in whole steps."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / float(1 << 32)))).cast("bigint")


def kth_key(rows: DataFrame, key: str, k: int) -> Column:
    """The ``k``-th smallest of the distinct struct values in column ``key``."""
    kind = rows.schema[key].dataType
    constant = lambda row: F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields])
    step = 0
    while True:
        step += 1
        drawn = rows.orderBy(F.xxhash64(F.col(key), F.lit(step)), key).limit(PIVOTS).select(key).orderBy(key).collect()
        pivots = [constant(r[key]) for r in drawn]
        # twice the pivots before a row, and one more if it is a pivot itself
        place = F.aggregate(F.array(*pivots), F.lit(0), lambda n, p: n + (F.col(key) > p).cast("int") + (F.col(key) >= p).cast("int"))
        counts = dict(rows.groupBy(place.alias("place")).count().collect())
        for at in range(2 * len(pivots) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        if at % 2:
            return pivots[at // 2]
        if at > 0:
            rows = rows.filter(F.col(key) > pivots[at // 2 - 1])
        if at < 2 * len(pivots):
            rows = rows.filter(F.col(key) < pivots[at // 2])


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, longest: int = 1, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    Returns every document's ``id_col, n_features, weight, score, rank``; rank 1
    is the highest score, and documents not drawn have none.  Of equal scores
    the smaller id comes first, a missing id last.  A null text has no words and
    weight 0.  Rows that repeat an id are drawn each by itself.  ``longest`` is
    the length of the longest run of words that counts as a feature.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "weighted")
    gains = bucket_gains(bucket_counts(docs.select(text_col), longest), bucket_counts(target.select(target_col), longest))
    order = F.struct((-F.col("score")).alias("score"), F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("row"))
    scores = weighted(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + gumbel_steps(id_col, seed))
    # written once with its row numbers, which tell repeated ids apart
    scores = scores.withColumn("row", F.monotonically_increasing_id())
    scores.write.parquet(path)
    scores = spark.read.schema(scores.schema).parquet(path)

    pool = scores.filter(F.col("n_words") >= least_words).select(order.alias("key"))
    k = percent * pool.count() // 100
    if k == 0:
        return scores.select(id_col, "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank"))
    drawn = pool.filter(F.col("key") <= kth_key(pool, "key", k))
    ranks = consecutive_numbers(drawn, [F.col("key")], "rank").select("rank", "key.row")
    return scores.join(ranks, "row", "left").select(id_col, "n_features", "weight", "score", "rank")
