"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ridgeline.llm.benchmark_overlap import benchmark_overlap, without_overlap


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def items(spark, odd_dir, docs):
    stored = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    # made up for the test: short items, repeats, no words, a null
    own = [(9001, "one TWO three"), (9002, "quick brown fox the quick brown fox the quick brown fox the"), (9003, "one two three"), (9004, "!!!"), (9005, None), (9006, "x")]
    return spark.createDataFrame(stored + own, "item_id bigint, text string")


@pytest.mark.parametrize("block_chars", [16_000_000, 3_000])
def test_overlap_matches_every_window(docs, items, block_chars):
    windows = {}
    for r in items.collect():
        w = words(r.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(r.item_id)
    sizes = {len(w) for w in windows}
    expected = {}
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        expected[r.doc_id] = (len(w), hit, found)
    assert sum(bool(found) for _, _, found in expected.values()) > 5
    got = {r.doc_id: (r.n_words, {k for s in r.spans for k in range(s.first, s.end)}, set(r["items"])) for r in benchmark_overlap(docs, items, 10, block_chars=block_chars).collect()}
    assert got == expected


def test_empty_benchmark_and_documents(docs, no_docs, items):
    none = benchmark_overlap(docs, items.limit(0), 10)
    assert none.count() == docs.count() and none.filter("size(items) > 0 or size(spans) > 0").count() == 0
    assert benchmark_overlap(no_docs, items, 10).count() == 0


def test_rows_do_not_depend_on_the_number_of_blocks(spark, items):
    # made up for the test: repeated and missing ids with different texts
    rows = [(1, "one two three"), (1, "x and one two three"), (1, "one two three"), (None, "nothing here"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    one, many = (benchmark_overlap(docs, items, 10, block_chars=n).withColumn("items", F.array_sort("items")).collect() for n in (16_000_000, 5))
    assert len(many) == len(rows) and sorted(map(str, one)) == sorted(map(str, many))


def test_items_without_an_id_are_searched(spark):
    # made up for the test
    items = spark.createDataFrame([(None, "one two three"), (5, "four five"), (6, None)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "and one two three"), (2, "one two three four five"), (3, "six")], "doc_id bigint, text string")
    got = {r.doc_id: (sum(s.end - s.first for s in r.spans), r["items"]) for r in benchmark_overlap(docs, items, 10).collect()}
    assert got == {1: (3, []), 2: (5, [5]), 3: (0, [])}
    assert [r.doc_id for r in without_overlap(docs, items, 10).collect()] == [3]


def test_an_id_of_several_items_counts_once(spark):
    # made up for the test
    items = spark.createDataFrame([(5, "one two three"), (5, "two three four"), (7, "four five")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "one two three four five")], "doc_id bigint, text string")
    for chars in (16_000_000, 5):
        assert [sorted(r["items"]) for r in benchmark_overlap(docs, items, 10, block_chars=chars).collect()] == [[5, 7]]
