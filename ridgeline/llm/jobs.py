"""Corpus jobs over the tables of a folder: each takes a session and the folder
and returns one row per document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import benchmark_overlap as overlap
from ridgeline.llm import exact_duplicates as exact
from ridgeline.llm import language, line_duplicates, quality, simhash, token_files, toxicity, word_bpe
from ridgeline.llm.common import fold_of
from ridgeline.llm.piece_counts import token_counts
from ridgeline.llm.target_sampling import draw_like_target
from ridgeline.llm.text_likelihood import text_scores
from ridgeline.llm.whitening import whitened_embeddings
from ridgeline.runtime import scratch_path

#: Words of a shingle, and bits in which near duplicates may differ.
SHINGLE_WORDS, MOST_BITS = 4, 4
#: Words in a row that count as a passage taken from a benchmark.
OVERLAP_WORDS = 10
#: Tokens above which a document does not fit a training context.
CONTEXT_TOKENS = 4096
#: Id written after each document in token files.
END_ID = 1
#: Components that embeddings are whitened along.
COMPONENTS = 4
#: Share of the documents drawn, words that a document needs for it, and the seed.
DRAWN_PERCENT, LEAST_WORDS, DRAW_SEED = 10, 20, 2024


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document without the lines that repeat earlier ones."""
    return line_duplicates.without_repeated_lines(table(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.exact_duplicates(table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"), SHINGLE_WORDS, MOST_BITS)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    return token_counts(table(spark, source_dir, "documents"), vocabulary("piece_bpe_32k.model"), CONTEXT_TOKENS)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs, labels, fold = table(spark, source_dir, "documents"), table(spark, source_dir, "labels"), fold_of("doc_id", 5)
    scorer = toxicity.fit_toxicity(docs, labels.filter(fold != 0))
    return toxicity.toxicity_scores(docs, scorer).select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item, and those items."""
    found = overlap.benchmark_overlap(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), OVERLAP_WORDS)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated")
    )


def token_file_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token files, reads them back and returns where each
    document starts, its ids and their checksum."""
    path = token_files.write_token_files(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"), scratch_path(spark, "token-files"), END_ID)
    return token_files.token_positions(token_files.read_token_files(spark, path))


def encoding_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the ids of each document and of the text decoded from them."""
    return word_bpe.round_trip_digests(table(spark, source_dir, "documents"), vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document; a third of the labels is held out."""
    docs, labels, fold = table(spark, source_dir, "documents"), table(spark, source_dir, "labels"), fold_of("doc_id", 3)
    scorer = quality.fit_quality(docs, labels.filter(fold != 1))
    return quality.quality_scores(docs, scorer).select("doc_id", (fold == 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document; a fifth of the known languages is held out."""
    docs, fold = table(spark, source_dir, "documents"), fold_of("doc_id", 5)
    names, prototypes = language.language_prototypes(docs.filter(fold != 0))
    return language.predicted_languages(docs, names, prototypes).select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log likelihood of each document; a seventh of them is held out."""
    held_out = F.coalesce(fold_of("doc_id", 7) == 2, F.lit(True))
    scores = text_scores(table(spark, source_dir, "documents"), vocabulary("piece_bpe_32k.model"), ~held_out)
    return scores.withColumn("held_out", ~F.col("learned")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding along the four main components of all embeddings."""
    return whitened_embeddings(table(spark, source_dir, "embeddings"), COMPONENTS)


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    return draw_like_target(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), DRAWN_PERCENT, LEAST_WORDS, DRAW_SEED)
