"""The whole corpus pipeline: what each stage removes stays removed."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_apply_their_decisions(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    kept = [docs.count()]
    now = docs
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, tiny_dir).cache()
        kept.append(now.count())
        if name != "encoding":
            assert now.columns == docs.columns
            assert now.exceptAll(docs).count() == 0
    assert kept == sorted(kept, reverse=True) and kept[-1] == kept[-2] > kept[0] / 3 and kept[1] < kept[0]
    result = corpus_pipeline.run(spark, tiny_dir)
    assert {r.doc_id for r in result.collect()} == {r.doc_id for r in now.collect()}


def test_empty_documents(spark, no_docs, tiny_dir):
    now = no_docs
    for _, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, tiny_dir)
    assert now.count() == 0


def test_copies_are_decided_per_row(spark, tiny_dir):
    first, second, third = ("".join(f"{word}{k} " for k in range(40)) for word in ("river", "engine", "orchard"))
    # made up for the test: one id with two texts, rows delivered twice, copies without an id
    rows = [(3, first), (7, first), (7, second), (7, second), (None, third), (None, third), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = [tuple(r) for r in stage(spark, docs, tiny_dir).collect()]
        assert sorted(left, key=lambda r: r[1]) == sorted([(3, first), (7, second), (None, third)], key=lambda r: r[1])
