"""Quality scores by a support-vector machine on naive-Bayes features.

Features are the words and pairs of words that a text contains, in small
letters, and the sequences of one to three word forms.  In a form, runs of
capitals, small letters and digits become one sign each, punctuation stays, and
a word equal to the one before it is marked as a repeat; forms tell junk whose
words no label has shown.  Each feature is scaled by the log ratio of its frequency in good and bad texts, and a linear
classifier with hinge loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.common import labelled_sample
from ridgeline.llm.words import BLANKS, LOWER, rolled, slices, split_units, windows_of, word_rule
from ridgeline.runtime import checkpoint_dir

#: Labelled documents of each class that the model is fitted on.
SAMPLE = 10_000
#: Feature numbers of forms and of words, and the longest sequence of each.
FORM_FEATURES, WORD_FEATURES = 1 << 18, 1 << 20
FEATURES = FORM_FEATURES + WORD_FEATURES
LONGEST_FORMS, LONGEST_WORDS = 3, 2
#: Sampled texts that must have a feature for it to count.
LEAST_TEXTS = 3
#: Bits of one of Spark's bitmaps.
BITMAP = 1 << 15
RULE = word_rule(BLANKS)
REPEAT = np.uint64(xxhash.xxh3_64_intdigest(b"repeat"))


def form_signs() -> np.ndarray:
    """Each byte's sign: A, a or 0 for capitals, other letters and digits; else itself."""
    signs = np.arange(256, dtype=np.uint8)
    signs[0x41:0x5B], signs[0x61:0x7B], signs[0x30:0x3A], signs[0x80:] = ord("A"), ord("a"), ord("0"), ord("a")
    return signs


SIGNS = form_signs()


class Scorer(NamedTuple):
    """``scale`` holds the values of the features, ``weights`` what each adds."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which features each text has, once each: text and feature number."""
    forms, words = split_units(texts, RULE, SIGNS), split_units(texts, RULE)
    short = [re.sub(rb"(.)\1+", rb"\1", f, flags=re.DOTALL) for f in forms.distinct.to_pylist()]
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, short), np.uint64, len(short))[forms.index]
    same = np.zeros(len(each), bool)
    same[1:] = words.index[1:] == words.index[:-1]
    starts = words.doc_starts
    same[starts[:-1][starts[:-1] < starts[1:]]] = False
    each[same] = REPEAT
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    lowered = split_units(texts, RULE, LOWER)
    plain = np.fromiter(map(xxhash.xxh3_64_intdigest, lowered.distinct.to_pylist()), np.uint64, len(lowered.distinct))[lowered.index]
    found = [np.empty(0, np.int64)]
    for units, longest, first, size in ((each, LONGEST_FORMS, 0, FORM_FEATURES), (plain, LONGEST_WORDS, FORM_FEATURES, WORD_FEATURES)):
        for n in range(1, longest + 1):
            hashes = rolled(units, n)
            inside = windows_of(starts, n, len(hashes))
            number = (hashes[inside] % np.uint64(size)).astype(np.int64) + first
            found.append(pd.unique(text[: len(hashes)][inside] * FEATURES + number))
    pairs = np.unique(np.concatenate(found))
    return pairs // FEATURES, pairs % FEATURES


def hinge_weights(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; rows list the features of a
    document, whose values are ``scale``.  Each row is scaled to length 1."""
    weights, bias = np.zeros(len(scale)), 0.0
    lengths = np.array([max(np.sqrt(np.sum(scale[r] ** 2)), 1e-9) for r in rows])
    norms = np.array([np.sum(scale[r] ** 2) / n**2 + 1 for r, n in zip(rows, lengths)])
    dual, side = np.zeros(len(rows)), np.where(good, 1.0, -1.0)
    shuffled = np.random.default_rng(0)
    for _ in range(rounds):
        for k in shuffled.permutation(len(rows)).tolist():
            r = rows[k]
            v = scale[r] / lengths[k]
            slope = side[k] * (weights[r] @ v + bias) - 1
            new = min(max(dual[k] - slope / norms[k], 0.0), cost)
            if new != dual[k]:
                step = (new - dual[k]) * side[k]
                weights[r] += step * v
                bias += step
                dual[k] = new
    return weights, bias


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """Fit on about ``sample`` labelled documents of each class; the driver gets
    their feature numbers, not their texts, and only of features that
    ``LEAST_TEXTS`` of them have.  Without both classes every text
    scores on the side of the one there is, or 0.5 without any."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, number = features(batch.column(0))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            own = [number[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.record_batch([batch.column(1), pa.array(own, pa.binary())], ["label", "features"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for own in batch.column(0):
                texts[np.frombuffer(own.as_buffer(), "<u4")] += 1
        number = np.flatnonzero(texts)
        yield pa.record_batch([pa.array(number), pa.array(texts[number])], ["feature", "texts"])

    checkpoint_dir(docs.sparkSession)
    found = labelled_sample(docs, labels, label_col, sample, id_col, text_col).mapInArrow(listed, "label int, features binary").checkpoint()
    totals = found.select("features").mapInArrow(counted, "feature bigint, texts bigint").groupBy("feature").agg(F.sum("texts").alias("texts"))
    # the driver gets one bit a feature
    bits = totals.filter(F.col("texts") >= LEAST_TEXTS).groupBy(F.floor(F.col("feature") / BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.col("feature") % BITMAP).alias("bits"))
    common = np.zeros(FEATURES + BITMAP, bool)
    for part, packed in bits.collect():
        common[part * BITMAP : (part + 1) * BITMAP] = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
    common = common[:FEATURES]

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(own.as_buffer(), "<u4") for own in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([r[common[r]].tobytes() for r in rows], pa.binary())], ["label", "features"])

    got = found.mapInArrow(shortened, "label int, features binary").collect()
    rows = [np.frombuffer(r["features"], "<u4") for r in got]
    good = np.array([r["label"] == 1 for r in got], bool)
    if good.all() or not good.any():
        return Scorer(np.zeros(FEATURES), np.zeros(FEATURES), 0.0 if not len(good) else 1.0 if good[0] else -1.0)
    counts = np.ones((2, FEATURES))
    for r, g in zip(rows, good.tolist()):
        counts[0 if g else 1, r] += 1
    shares = [c / max(c[common].sum(), 1) for c in counts]
    ratio = np.where(common, np.log(shares[0] / shares[1]), 0)
    weights, bias = hinge_weights(rows, good, ratio)
    return Scorer(ratio, weights * ratio, bias)


def quality_scores(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted`` of every document; a null text counts as
    empty, and an empty text scores what the bias gives."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, weights, bias = shared.value
        for batch in slices(batches):
            text, number = features(batch.column(1))
            length = np.sqrt(np.bincount(text, scale[number] ** 2, batch.num_rows))
            margin = np.bincount(text, weights[number], batch.num_rows) / np.maximum(length, 1e-9) + bias
            score = 1 / (1 + np.exp(-np.clip(2 * margin, -500, 500)))
            yield pa.record_batch([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double, predicted int")
