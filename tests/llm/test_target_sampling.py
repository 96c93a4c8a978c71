"""Documents drawn like a target collection against a plain ranking."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridgeline.llm.target_sampling import BUCKETS, draw_like_target, kth_key


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % BUCKETS for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_match_a_plain_ranking(spark, docs, odd_dir, longest):
    target = spark.read.parquet(f"{odd_dir}/benchmark.parquet")
    rows = [(r.doc_id, *features(r.text, longest)) for r in docs.collect()]
    own = Counter(b for _, _, found in rows for b in found)
    wanted = Counter(b for r in target.collect() for b in features(r.text, longest)[1])
    n, m = sum(own.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((own[b] + 1) * m))) for b in range(BUCKETS)]
    expected, pool = {}, []
    for doc_id, n_words, found in rows:
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            pool.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(pool)[: 15 * len(pool) // 100], 1):
        expected[doc_id][3] = rank
    got = draw_like_target(docs, target, 15, 20, 7, longest)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got.collect()} == expected


def test_search_finds_every_place(spark):
    rows = spark.range(500).select(F.struct((F.col("id") % 7).alias("a"), F.col("id").alias("b")).alias("key"))
    order = sorted((k % 7, k) for k in range(500))
    for k in (1, 2, 250, 499, 500):
        found = rows.filter(F.col("key") == kth_key(rows, "key", k)).collect()
        assert [tuple(r.key) for r in found] == [order[k - 1]]


def test_equal_rows_missing_ids_and_empty_tables(spark, no_docs):
    # made up for the test: one text many times under one id, and without an id
    text = "twenty words " * 10
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 10 + [(2, None)], "doc_id bigint, text string").withColumn("row", F.lit("x"))
    target = spark.createDataFrame([("other words",), (None,)], "text string")
    got = draw_like_target(docs, target, 50, 20, 7).collect()
    assert len(got) == 41 and sorted(r.rank for r in got if r.rank) == list(range(1, 21))
    assert [(r.n_features, r.weight, r.rank) for r in got if r.doc_id == 2] == [(0, 0, None)]
    assert draw_like_target(no_docs, target, 50, 20, 7).count() == 0
    assert draw_like_target(docs, target.limit(0), 1, 20, 7).filter("rank is not null").count() == 0
