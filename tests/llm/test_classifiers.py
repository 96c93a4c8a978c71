"""Learned scores on labels that the fit has not seen, and on odd input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.common import fold_of
from ridgeline.llm import language
from ridgeline.llm.language import language_prototypes, letter_vector, predicted_languages, profiles
from ridgeline.llm.quality import fit_quality, quality_scores
from ridgeline.llm.toxicity import fit_toxicity, label_posteriors, toxicity_scores


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/labels.parquet")


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, toxicity_scores, "toxic"), (fit_quality, quality_scores, "quality")])
def test_held_out_labels(stored, labels, docs, no_docs, fit, score, label):
    held = fold_of("doc_id", 5) == 0
    scorer = fit(stored, labels.filter(~held))
    seen = score(stored, scorer).join(labels.filter(held), "doc_id").select("predicted", label).toPandas()
    wrong = np.mean(seen["predicted"] != seen[label])
    assert wrong < 0.05 and wrong < 0.5 * min(seen[label].mean(), 1 - seen[label].mean())
    odd = score(docs, scorer)
    assert odd.count() == docs.count()
    assert odd.filter("not (score between 0 and 1) or predicted != int(score >= 0.5)").count() == 0
    assert score(no_docs, scorer).count() == 0


@pytest.mark.parametrize("fit, score", [(fit_toxicity, toxicity_scores), (fit_quality, quality_scores)])
def test_no_labels(small_docs, labels, fit, score):
    empty = labels.limit(0)
    assert score(small_docs, fit(small_docs, empty)).filter("score between 0 and 1").count() == small_docs.count()


def test_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    right = lambda rate, false: np.where(truth, rng.random(4000) < rate, rng.random(4000) < false)
    noisy = right(0.4, 0.25)
    cast = np.column_stack([right(0.8, 0.02), right(0.7, 0.03), right(0.75, 0.02), *[noisy] * 8]).astype(float)
    given = np.where(rng.random(4000) < 0.1, ~truth, truth)  # a tenth of the labels is wrong
    assert np.mean((label_posteriors(cast, given) > 0.5) == truth) > 0.95


def test_languages(stored, docs, no_docs):
    held = fold_of("doc_id", 5) == 0
    names, prototypes = language_prototypes(stored.filter(~held))
    guessed = predicted_languages(stored, names, prototypes).join(stored.filter(held).select("doc_id", "lang"), "doc_id").filter("lang is not null")
    share = guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert share > 0.95
    odd = predicted_languages(docs, names, prototypes).join(docs.select("doc_id", "text"), "doc_id").toPandas()
    letterless = odd["text"].map(lambda t: not any(c.isalpha() for c in t or ""))
    assert ((odd["lang_pred"] == "und") == letterless).all() and odd["score"].between(0, 1).all()
    assert predicted_languages(no_docs, names, prototypes).count() == 0
    assert {r.lang_pred for r in predicted_languages(docs, *language_prototypes(no_docs)).collect()} == {"und"}


def test_quality_tells_texts_that_differ_only_in_their_words(spark):
    rng = np.random.default_rng(2)
    # made up for the test: two sets of words in sentences of one form
    words = [["river", "stone", "garden", "letter", "winter", "bridge"], ["qzxv", "wkjt", "pfgh", "zzrk", "xcvb", "mnbq"]]
    rows = [(k, " ".join(rng.permutation(words[k % 2])[:4]) + ".", 1 - k % 2) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scorer = fit_quality(docs.drop("quality"), docs.filter("doc_id < 100").select("doc_id", "quality"))
    held = quality_scores(docs, scorer).join(docs.select("doc_id", "quality"), "doc_id").filter("doc_id >= 100")
    assert held.filter("predicted = quality").count() == 100


def test_profiles_add_up_every_sequence(monkeypatch):
    monkeypatch.setattr(language, "SEQUENCES_HELD", 7)  # many small steps
    # made up for the test: several scripts, signs, no text, one letter
    texts = ["The cat, the CAT -- and 2 cats", None, "", "x", "один два один", "漢字かな交じり文", "12 34"]
    found, has_letter = profiles(pa.array(texts))
    for text, profile, known in zip(texts, found, has_letter):
        signs = [ord(c) if c.isalpha() else 0 for c in f" {(text or '').lower()} "]
        signs = [c for k, c in enumerate(signs) if k == 0 or c or signs[k - 1]]
        total = np.zeros(language.WIDTH)
        for a, b, c in zip(signs, signs[1:], signs[2:]):
            total += np.roll(letter_vector(a), 2) * np.roll(letter_vector(b), 1) * letter_vector(c)
        assert known == any(signs)
        np.testing.assert_allclose(profile, total / max(np.linalg.norm(total), 1e-9), atol=1e-5)


def test_quality_counts_only_features_of_several_texts(spark):
    # made up for the test; "label" is a column of the documents too
    rows = [(k, f"{'fine' if k % 2 else 'poor'} text once{k}", 7) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    scorer = fit_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    held = spark.createDataFrame([(1, "fine text"), (2, "fine text once2"), (3, "poor text"), (4, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in quality_scores(held, scorer).collect()}
    assert [got[k].predicted for k in (1, 2, 3)] == [1, 1, 0] and 0 <= got[4].score <= 1
    assert np.count_nonzero(scorer.weights) < 20
