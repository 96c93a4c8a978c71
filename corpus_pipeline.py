"""Clean a table of documents and encode it for language-model training.

Five stages follow one another; each reads what the one before it has written.
Toxic documents go, then exact copies, then near copies, then documents that
hold passages of a benchmark; what is left is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import jobs
from ridgeline.llm.benchmark_overlap import without_overlap
from ridgeline.llm.common import ROW, numbered, without_ids
from ridgeline.llm.exact_duplicates import exact_duplicates
from ridgeline.llm.simhash import near_duplicates
from ridgeline.llm.toxicity import fit_toxicity, without_toxic
from ridgeline.llm.word_bpe import encoded
from ridgeline.runtime import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labels of the folder accepts."""
    return without_toxic(docs, fit_toxicity(docs, jobs.table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, whatever the ids."""
    rows = numbered(docs)
    return without_ids(rows, exact_duplicates(rows, row_col=ROW).filter("not kept"), ROW).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that of the smallest id, of each group of near duplicates; a row
    without an id stays only where no other does."""
    rows = numbered(docs)
    groups = near_duplicates(rows, jobs.SHINGLE_WORDS, jobs.MOST_BITS, id_col=ROW).join(rows.select(ROW, "doc_id"), ROW).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = groups.groupBy("component_id").agg(F.min(place).alias("first")).select(f"first.{ROW}")
    return without_ids(rows, groups.join(first, ROW, "left_anti"), ROW).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_overlap(docs, jobs.table(spark, sf_dir, "benchmark"), jobs.OVERLAP_WORDS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document: ``doc_id, ids``."""
    return encoded(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written to the
    shared scratch folder and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
