"""Documents made up for the tests: odd texts beside those of the data folder."""

from __future__ import annotations

import os

import pytest

ROW = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Made up for the tests: empty, blank and very long texts, control characters,
#: letters of many scripts, special strings, repeats.
TEXTS = [
    None,
    "",
    "   \t\n",
    "One two three",
    "one  two\nthree",
    "a" * 5000,
    "ab" * 3000,
    "the quick brown fox " * 3000,
    "Don't, I'LL go: 'tis well... (2024) a1b2!!",
    "<|startoftext|>word<|endoftext|> <|ENDOFTEXT|> <s> </s> <0x0A>",
    "日本語テキスト ΑΣΣ İstanbul é é",
    "\x00\x1c a\x85b\xa0c　d",
    "\U0001f642\U0001f642 ▁x▁",
    "x",
    "12 34",
]


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def small_docs(spark):
    """The texts above, some of them twice, with a column of a clashing name."""
    rows = [(k, t, "en", "made-up", len(t or "")) for k, t in enumerate(TEXTS + TEXTS[3:7])]
    return spark.createDataFrame(rows, ROW)


@pytest.fixture(scope="session")
def docs(spark, odd_dir, small_docs):
    """Small documents and those of the folder of odd rows."""
    stored = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    return small_docs.withColumn("doc_id", small_docs.doc_id + 1_000_000).unionByName(stored).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ROW)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"] + "/sf0.1"
