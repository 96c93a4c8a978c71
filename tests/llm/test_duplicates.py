"""Exact and near duplicates against plain statements of the same rules."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from ridgeline.llm.common import without_ids
from ridgeline.llm.exact_duplicates import exact_duplicates
from ridgeline.llm.simhash import linked_rows, near_duplicates


def test_exact_duplicates_match_a_plain_grouping(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    expected = set()
    for bare, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected |= {(doc_id, keep, len(members), doc_id == keep, digest) for _, doc_id in members}
    got = exact_duplicates(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == expected


def plain_fingerprint(text: str | None, width: int) -> int:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], most_bits: int) -> dict[int, int]:
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    label = np.arange(len(ids))
    while True:
        new = np.array([label[np.bitwise_count(values ^ v) <= most_bits].min() for v in values])
        if np.array_equal(new, label):
            return {i: ids[k] for i, k in zip(ids, label.tolist())}
        label = new


def test_near_duplicates_match_all_comparisons(spark, docs):
    base = "a hundred words that many pages repeat with one of them changed " * 6
    # made up for the test: near copies that differ in one or two words
    near = spark.createDataFrame([(2_000_000 + k, base + f"{k} {k % 7}") for k in range(60)], "doc_id bigint, text string")
    every = docs.select("doc_id", "text").unionByName(near)
    prints = {r.doc_id: plain_fingerprint(r.text, 4) for r in every.collect()}
    component = plain_components(prints, 4)
    got = near_duplicates(every, 4, 4).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", component[i]) for i, p in prints.items()}
    # the same groups when every bucket is dealt out in small blocks
    split = near_duplicates(every, 4, 4, block=8).collect()
    assert {(r.doc_id, r.component_id) for r in split} == set(component.items())


def test_index_links_all_close_fingerprints_of_a_dense_bucket():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 4, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 1200), np.uint64))
    prints = np.unique(centre[rng.integers(0, 4, 1200)] ^ flips)
    got = linked_rows(np.array([0]), prints, 4)
    expected = plain_components({k: int(p) for k, p in enumerate(prints)}, 4)
    assert dict(enumerate(got.tolist())) == expected


def test_empty_tables_and_removal(no_docs, docs):
    assert exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs, 4, 4).count() == 0
    gone = docs.filter("doc_id % 3 = 0")
    assert without_ids(docs, gone).count() == docs.filter("doc_id % 3 != 0").count()
