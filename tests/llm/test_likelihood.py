"""Text likelihoods against a plain recursion over all ways to build a text."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ridgeline.llm.lattice import expected_pieces, fit_weights, read_vocabulary, word_log_probabilities
from ridgeline.llm.text_likelihood import PHRASES, text_scores


@pytest.fixture(scope="module")
def model(vocabularies):
    return f"{vocabularies}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def vocabulary(model):
    return read_vocabulary(model)


def plain_pieces(model: str) -> dict[bytes, int]:
    """Pieces in the order of their scores, which is that of the weights."""
    from sentencepiece import SentencePieceProcessor

    lib = SentencePieceProcessor(model_file=model)
    used = [i for i in range(lib.vocab_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
    return {lib.id_to_piece(i).replace("▁", " ").encode(): k for k, i in enumerate(sorted(used, key=lambda i: (-lib.get_score(i), i)))}


def plain_spelling(word: bytes, pieces: dict[bytes, int], weights: np.ndarray) -> float:
    """Log of the sum over every way to cut the word."""
    marked = b" " + word

    @cache
    def rest(at: int) -> float:
        if at == len(marked):
            return 1.0
        ways = math.exp(weights[len(pieces) + marked[at]]) * rest(at + 1)
        return ways + sum(math.exp(weights[pieces[p]]) * rest(at + len(p)) for n in range(1, 20) if at + n <= len(marked) and (p := marked[at : at + n]) in pieces)

    return math.log(rest(0)) + weights[-1]


WORDS = [b"the", b"a", "über".encode(), "日本".encode(), b"international", b"\x00x", b"zzz"]


def test_words_sum_over_all_cuts(model, vocabulary):
    weights = np.log(np.append(vocabulary.prior * 0.6, 0.4))
    pieces = plain_pieces(model)
    got = word_log_probabilities(pa.array(WORDS, pa.binary()), vocabulary, weights)
    assert np.allclose(got, [plain_spelling(w, pieces, weights) for w in WORDS])
    long = word_log_probabilities(pa.array([b"ab" * 20_000], pa.binary()), vocabulary, weights)
    assert np.isfinite(long).all() and long[0] < -10_000


def test_expected_pieces_cover_every_byte(vocabulary):
    weights = np.log(np.append(vocabulary.prior * 0.6, 0.4))
    counts = expected_pieces(pa.array(WORDS, pa.binary()), vocabulary, weights)
    sizes = np.ones(len(counts))
    # the length of a piece is the depth of the node that it ends in
    level, nodes = 0, np.array([0])
    while len(nodes):
        own = vocabulary.piece[nodes]
        sizes[own[own >= 0]] = level
        inner = nodes[nodes < len(vocabulary.step)]
        nodes, level = vocabulary.step[inner][vocabulary.step[inner] > 0], level + 1
    assert counts @ sizes == pytest.approx(sum(len(w) + 1 for w in WORDS))


def tokens(text: str | None) -> list[bytes]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", lowered)] + [b""]


def phrases(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    out, own = [], []
    for w in words:
        own.append(w)
        if not w or xxhash.xxh3_64_intdigest(w) % size == 0:
            out.append(tuple(own))
            own = []
    return out


def test_scores_match_a_plain_recursion(spark, docs, vocabulary, model):
    repeated = spark.createDataFrame([(3_000_000 + k, "Made up for the test: a passage that several texts share, word for word. " * 3 + str(k)) for k in range(12)], "doc_id bigint, text string")
    every = docs.filter("doc_id % 4 = 0 or doc_id > 900000").select("doc_id", "text").unionByName(repeated)
    rows = [(r.doc_id, tokens(r.text), r.doc_id % 3 != 0) for r in every.collect()]
    learned = [w for _, w, own in rows if own]
    levels = [Counter(w for words in learned for w in words)] + [Counter(p for words in learned for p in phrases(words, size)) for size in PHRASES]
    n_all, n_distinct = sum(levels[0].values()), len(levels[0])
    weights = fit_weights(spark.createDataFrame([(bytearray(w),) for w in levels[0] if w], "key binary"), vocabulary)
    pieces = plain_pieces(model)

    totals = []
    for counts in levels:
        one, two = (sum(v == n for v in counts.values()) for n in (1, 2))
        totals.append(((one + 0.5) / (one + 2 * two + 1), sum(counts.values())))

    def mixed(level: int, unit, own: Counter, built: float) -> float:
        counts, (discount, total) = levels[level], totals[level]
        return np.logaddexp(math.log(seen) if (seen := max(counts[unit] - own[unit] - discount, 0) / total) else -np.inf, built + math.log(discount * len(counts) / total))

    spelled = cache(lambda w: plain_spelling(w, pieces, weights))
    got = {r.doc_id: r for r in text_scores(every, model, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(rows)
    for doc_id, words, own in rows:
        r = got[doc_id]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (own, len(words), sum(w in levels[0] for w in words), n_all)
        assert r.base_score == pytest.approx(sum(math.log10((levels[0][w] + 1) / (n_all + n_distinct + 1)) for w in words))
        if max(map(len, words)) > 300:  # the plain recursion is too deep for these
            continue
        counts = [Counter(words if own else [])] + [Counter(phrases(words, size) if own else []) for size in PHRASES]
        total = 0.0
        for long in phrases(words, PHRASES[1]):
            parts = [mixed(1, short, counts[1], sum(mixed(0, w, counts[0], spelled(w)) for w in short)) for short in phrases(list(long), PHRASES[0])]
            total += mixed(2, long, counts[2], sum(parts))
        assert r.score == pytest.approx(total / math.log(10)), doc_id


def test_likelihood_of_odd_tables(spark, no_docs, small_docs, model):
    assert text_scores(no_docs, model, F.lit(True)).count() == 0
    # nothing to learn from, and an id column that is null throughout
    unnamed = small_docs.withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("learned", F.lit("x"))
    rows = text_scores(unnamed, model, F.lit(None).cast("boolean")).collect()
    assert len(rows) == small_docs.count() and all(r.train_tokens == r.n_known == 0 and -1e6 < r.score < 0 for r in rows)


def test_known_passages_are_likelier_than_shuffled_ones(spark, data_dir, model):
    docs = spark.read.parquet(f"{data_dir}/../sf0.01/documents.parquet").select("doc_id", "text")
    held = docs.filter("doc_id % 5 = 0")
    mixed = held.select((-F.col("doc_id") - 1).alias("doc_id"), F.array_join(F.array_sort(F.split("text", r"\s+")), " ").alias("text"))
    got = text_scores(docs.unionByName(mixed), model, F.col("doc_id") % 5 > 0)
    whole = got.filter("not learned").groupBy((F.col("doc_id") < 0).alias("sorted")).agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).orderBy("sorted").collect()
    assert whole[0].score > whole[1].score and whole[0].base == pytest.approx(whole[1].base)
