"""Toxicity scores by weak supervision.

Voters are whole words (a lexicon) and word beginnings (patterns).  Those that
labelled documents tie to toxicity are kept, and each votes on every document
in which it occurs.  A generative label model then estimates how often each
voter is right and which voters repeat one another, so that ten forms of one
insult do not count ten times, and gives every sampled document a posterior.  A linear
classifier is trained on those posteriors and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.benchmark_overlap import WORDS
from ridgeline.llm.common import labelled_sample
from ridgeline.llm.words import slices, split_units

#: Labelled documents of each class that the model is fitted on.
SAMPLE = 10_000
#: Voters kept, and the least z-score of a voter's link to the label.
VOTERS = 400
LEAST_Z = 3.0
#: Least share of the toxic documents in which a voter occurs.
LEAST_COVER = 0.01
#: How often a given label is taken to be right.
LABEL_TRUST = 0.95
#: Letters of the word beginnings that vote.
BEGINNINGS = (4, 5, 6, 7)


class Scorer(NamedTuple):
    voters: list[str]
    weights: np.ndarray
    bias: float


def voters_in(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each word of the texts its text and, in columns, the voters it calls:
    the word itself (marked by a full stop) and its beginnings."""
    units = split_units(texts, WORDS)
    words = pc.utf8_lower(units.distinct.cast(pa.large_string()))
    dot = pa.scalar(".", pa.large_string())
    kinds = [pc.binary_join_element_wise(words, dot, pa.scalar("", pa.large_string()))]
    for n in BEGINNINGS:
        kinds.append(pc.if_else(pc.greater_equal(pc.utf8_length(words), n), pc.utf8_slice_codeunits(words, 0, n), pa.scalar(None, pa.large_string())))
    return units, kinds


def votes(texts: pa.Array, voters: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Which voter occurs in which text, once each: text, voter, and the voters."""
    units, kinds = voters_in(texts)
    if voters is None:
        voters = pc.drop_null(pc.unique(pa.chunked_array(kinds)))
    word_text = np.repeat(np.arange(len(texts)), np.diff(units.doc_starts))
    found = [np.empty(0, np.int64)]
    for kind in kinds:
        which = pc.fill_null(pc.index_in(kind, voters), -1).to_numpy()[units.index]
        hit = which >= 0
        found.append(np.unique(word_text[hit] * len(voters) + which[hit]))
    pairs = np.unique(np.concatenate(found))
    return pairs // max(len(voters), 1), pairs % max(len(voters), 1), voters


def candidate_voters(sample: DataFrame) -> list[str]:
    """The voters most tied to label 1, of those that are right more often than wrong."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, voter, voters = votes(batch.column(0))
            label = batch.column(1).to_numpy()[text]
            every, toxic = np.bincount(voter, minlength=len(voters)), np.bincount(voter, label, len(voters)).astype(np.int64)
            yield pa.record_batch([voters.cast(pa.string()), pa.array(toxic), pa.array(every - toxic)], ["voter", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return []
    counted = sample.mapInArrow(run, "voter string, toxic bigint, clean bigint").groupBy("voter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean") + 1) / (n1 + n0 + 2)
    z = (F.col("toxic") / n1 - F.col("clean") / n0) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    best = counted.withColumn("z", z).filter((F.col("z") >= LEAST_Z) & (F.col("toxic") > F.col("clean")) & (F.col("toxic") >= LEAST_COVER * n1)).orderBy(F.desc("z"), "voter").limit(VOTERS)
    return [r["voter"] for r in best.collect()]


def label_posteriors(cast: np.ndarray, given: np.ndarray, rounds: int = 12) -> np.ndarray:
    """The chance that each document is toxic, from a 0/1 matrix of votes and
    the labels given, which vote too but may be wrong.

    Expectation maximisation over the unseen true labels.  Each voter has a
    rate of voting on toxic and on clean documents.  Voters that agree more
    than their accuracies explain share their weight.
    """
    posterior = np.where(given == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    label_vote = np.log(posterior / (1 - posterior))
    for _ in range(rounds):
        hit = (posterior @ cast + 0.1) / (posterior.sum() + 1)
        false = ((1 - posterior) @ cast + 0.1) / ((1 - posterior).sum() + 1)
        rest = cast - np.outer(posterior, hit) - np.outer(1 - posterior, false)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        alike = np.clip(rest.T @ rest / len(cast) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(np.where(alike > 0.1, alike, 0).sum(axis=1), 1)
        evidence = cast @ (weight * np.log(hit / false)) + (1 - cast) @ (weight * np.log((1 - hit) / (1 - false)))
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        posterior = 1 / (1 + np.exp(-np.clip(evidence + label_vote + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def linear_weights(cast: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([cast, np.ones(len(cast))])
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + keep * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
        w = w - np.linalg.solve(curve, slope)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """Fit on about ``sample`` labelled documents of each class; the driver gets
    their votes, not their texts.  Without both classes, or without a voter,
    every text scores the share of toxic labels."""
    rows = labelled_sample(docs, labels, label_col, sample, id_col, text_col).checkpoint()
    voters = candidate_voters(rows)
    known = pa.array(voters, pa.large_string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, voter, _ = votes(batch.column(0), known)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column(1), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(voter, pa.int32()))], ["label", "votes"])

    cast_votes = rows.mapInArrow(run, "label int, votes array<int>").collect()
    given = np.array([r["label"] for r in cast_votes])
    prior = np.clip(given.mean() if len(given) else 0.0, 1e-3, 1 - 1e-3)
    if not voters:
        return Scorer([], np.zeros(0), float(np.log(prior / (1 - prior))))
    cast = np.zeros((len(cast_votes), len(voters)))
    for k, r in enumerate(cast_votes):
        cast[k, r["votes"]] = 1
    weights, bias = linear_weights(cast, label_posteriors(cast, given))
    return Scorer(voters, weights, bias)


def scores(texts: pa.Array, scorer: Scorer) -> np.ndarray:
    text, voter, _ = votes(texts, pa.array(scorer.voters, pa.large_string()))
    total = np.bincount(text, scorer.weights[voter], len(texts)) + scorer.bias
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def toxicity_scores(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted`` of every document; a null text counts as
    empty, and an empty text scores what the bias gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = scores(batch.column(1), scorer)
            yield pa.record_batch([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double, predicted int")


def without_toxic(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below 0.5."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(scores(batch.column(at), scorer) < 0.5))

    return docs.mapInArrow(run, docs.schema)
