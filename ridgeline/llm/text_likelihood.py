"""Likelihood of texts under a lattice of pieces, words and phrases.

Every way to build a text from known units counts towards its probability:

* a **word** comes from the words seen in the corpus, or is spelled with the
  pieces of an existing vocabulary (see ``lattice``);
* a **phrase** comes from the phrases seen, or is put together from words;
* long phrases are built from short ones in the same way.

Words whose hash is divisible by a phrase size end a phrase, so equal passages
are cut alike wherever they stand, and long phrases end where short ones do.
The forward recursion therefore sums each phrase by itself.  A seen unit has
its count less a discount (from the units seen once and twice); what the
discounts free goes to the units built from smaller ones.

A text that the model has learned from is scored without its own counts, so
its score compares with that of a new text.

Texts are cut once, in chunks.  Each chunk deals its distinct units to buckets
by their hash, a bucket counts its units over all chunks, and only counts that a
chunk cannot know by itself go back to it.  No list of units passes through the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.lattice import Vocabulary, fit_weights, read_vocabulary, word_log_probabilities
from ridgeline.llm.words import BLANKS, LOWER, slices, split_units, word_rule
from ridgeline.runtime import scratch_path

#: A word ends a phrase of each kind once in so many words; each divides the next.
PHRASES = (8, 64)
RULE = word_rule(BLANKS)
#: Units that a bucket counts, on average; each stands once for every chunk that has it.
BUCKET_UNITS = 1_000_000
#: Words spelled at a time.
TOGETHER = 20_000
#: Stands for the end of a text among the words; no word is empty.
END = b""


COUNT_COLUMNS = "chunk bigint, level int, units bigint, count bigint, value binary"


class Level(NamedTuple):
    """Units of one kind in the texts learned from: all, distinct ones, and the discount of a count."""

    total: int
    distinct: int
    discount: float

    def log_share(self, counts: np.ndarray, built: np.ndarray) -> np.ndarray:
        """Log probability of units seen ``counts`` times that have log
        probability ``built`` when built from smaller ones."""
        if not self.total:
            return built
        with np.errstate(divide="ignore"):
            known = np.log(np.maximum(counts - self.discount, 0) / self.total)
        return np.logaddexp(known, built + np.log(self.discount * self.distinct / self.total))


def packed(arrays: dict[str, pa.Array]) -> bytes:
    """Arrays of any length as one compressed value."""
    row = pa.record_batch([pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), a) for a in arrays.values()], list(arrays))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(value).read_next_batch()
    return {name: row.column(name).flatten() for name in row.schema.names}


def squeezed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers as one short value, for parts too small for a schema each."""
    raw = b"".join(len(a.tobytes()).to_bytes(8, "little") + a.tobytes() for a in arrays)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def released(value: bytes, *types: type) -> list[np.ndarray]:
    raw, at, found = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True), 0, []
    for kind in types:
        size = int.from_bytes(raw[at : at + 8], "little")
        found.append(np.frombuffer(raw[at + 8 : at + 8 + size], kind))
        at += 8 + size
    return found


def phrase_hashes(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash for the words from each of ``begins`` to the next, in their order."""
    place = np.arange(len(words)) - np.repeat(begins, np.diff(np.append(begins, len(words))))
    mixed = words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.add.reduceat(mixed, begins)


def begins_of(closed: np.ndarray) -> np.ndarray:
    """Where groups begin that end at the true values; the last value is true."""
    return np.append(0, np.flatnonzero(closed)[:-1] + 1)


class Units(NamedTuple):
    """``places`` are the units of a chunk in their order, as places in the
    distinct ``keys``; ``begins`` tells at which word each begins."""

    places: np.ndarray
    keys: pa.Array
    hashes: np.ndarray
    begins: np.ndarray


def units_of(texts: dict[str, pa.Array]) -> list[Units]:
    """The words of a chunk, then its phrases of each kind."""
    words, keys = texts["words"].to_numpy(), texts["keys"]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys.to_pylist()), np.uint64, len(keys))
    closes = np.sum([hashes % np.uint64(size) == 0 for size in PHRASES], axis=0)
    closes[-1] = len(PHRASES)  # the end of a text
    found = [Units(words, keys, hashes, np.arange(len(words)))]
    for level in range(1, len(PHRASES) + 1):
        begins = begins_of(closes[words] >= level)
        places, distinct = pd.factorize(phrase_hashes(hashes[words], begins))
        found.append(Units(places, pa.array([h.tobytes() for h in distinct], pa.binary()), distinct, begins))
    return found


def learned_words(texts: dict[str, pa.Array]) -> np.ndarray:
    """Whether the text of each word is one to learn from."""
    return np.repeat(texts["learn"].to_numpy(zero_copy_only=False), np.diff(texts["starts"].to_numpy()))


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts (id, text, whether to learn from it) as places in their distinct words."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        chunk += 1
        found = split_units(batch.column(1), RULE, LOWER)
        keys = [*found.distinct.to_pylist(), END]
        words = np.insert(found.index, found.doc_starts[1:], len(keys) - 1).astype(np.int32)
        starts = found.doc_starts + np.arange(batch.num_rows + 1)
        own = {"ids": batch.column(0), "learn": batch.column(2), "starts": pa.array(starts), "words": pa.array(words), "keys": pa.array(keys, pa.binary())}
        yield pa.record_batch([pa.array([chunk]), pa.array([len(keys) + len(words) // PHRASES[0]]), pa.array([packed(own)], pa.binary())], ["chunk", "units", "texts"])


def dealt_units(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct units of each chunk, dealt to ``buckets`` by their hash."""
    for batch in batches:
        for chunk, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts = unpacked(value.as_py())
            learn = learned_words(texts)
            for level, units in enumerate(units_of(texts)):
                counts = np.bincount(units.places, learn[units.begins], len(units.keys)).astype(np.int64)
                # the low bits of a hash tell where phrases end, so the high ones deal
                bucket = ((units.hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
                full = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                sizes = pc.binary_length(units.keys).to_numpy()
                # places rise, so their steps are short numbers
                parts = [squeezed(np.diff(own, prepend=0).astype(np.int32), counts[own], sizes[own], np.frombuffer(b"".join(units.keys.take(pa.array(own)).to_pylist()), np.uint8)) for _, own in full]
                n = len(full)
                yield pa.record_batch([pa.array([k for k, _ in full], pa.int32()), pa.array(np.full(n, chunk)), pa.array(np.full(n, level, np.int32)), pa.array(parts, pa.binary())], ["bucket", "chunk", "level", "units"])


def counted_units(bucket: pa.Table) -> pa.Table:
    """Counts of the units of one bucket, in rows of three kinds.

    With a ``chunk``: ``value`` holds places of units of one ``level`` there and
    their counts in all chunks; units of one chunk only are left out.  With a
    ``value`` alone: a distinct word learned from.  With neither: ``units``
    units have ``count``.
    """
    rows = []
    for level in range(len(PHRASES) + 1):
        own = bucket.filter(pc.equal(bucket.column("level"), level))
        parts = [released(v.as_py(), np.int32, np.int64, np.int32, np.uint8) for v in own.column("units")]
        if not parts:
            continue
        steps, learned, sizes, data = map(np.concatenate, zip(*parts))
        offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
        keys = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        unit = keys.indices.to_numpy()
        total = np.zeros(len(keys.dictionary), np.int64)
        np.add.at(total, unit, learned)
        shared, at = np.bincount(unit)[unit] > 1, 0
        for chunk, (steps, *_) in zip(own.column("chunk").to_pylist(), parts):
            here = slice(at, at + len(steps))
            at += len(steps)
            if shared[here].any():
                value = squeezed(np.cumsum(steps, dtype=np.int32)[shared[here]], total[unit[here]][shared[here]])
                rows.append(pa.table([[chunk], pa.array([level], pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([value], pa.binary())], schema=COUNTS))
        counts, n = np.unique(total[total > 0], return_counts=True)
        rows.append(pa.table([pa.nulls(len(n), pa.int64()), pa.array(np.full(len(n), level, np.int32)), pa.array(n), pa.array(counts), pa.nulls(len(n), pa.binary())], schema=COUNTS))
        if level == 0:
            words = keys.dictionary.filter(pa.array(total > 0)).cast(pa.binary())
            rows.append(pa.table([*(pa.nulls(len(words), f.type) for f in list(COUNTS)[:4]), words], schema=COUNTS))
    return pa.concat_tables(rows)


COUNTS = pa.schema([("chunk", pa.int64()), ("level", pa.int32()), ("units", pa.int64()), ("count", pa.int64()), ("value", pa.binary())])


def scored_chunk(texts: dict[str, pa.Array], known: pa.Table, levels: list[Level], vocabulary: Vocabulary, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the texts of one chunk, from its own counts and those ``known``
    of units that other chunks have too."""
    starts, learn = texts["starts"].to_numpy(), texts["learn"].to_numpy(zero_copy_only=False)
    learned, text = learned_words(texts), np.repeat(np.arange(len(learn)), np.diff(starts))
    keys, sums = texts["keys"], {}
    spelled = [word_log_probabilities(keys.slice(k, TOGETHER), vocabulary, weights) for k in range(0, len(keys), TOGETHER)]
    built = np.concatenate(spelled)[texts["words"].to_numpy()]
    before = np.arange(len(built))
    for k, (own, units) in enumerate(zip(levels, units_of(texts))):
        counts = np.bincount(units.places, learned[units.begins], len(units.keys))
        for value in known.filter(pc.equal(known.column("level"), k)).column("value"):
            place, count = released(value.as_py(), np.int32, np.int64)
            counts[place] = count
        counts, of = counts[units.places], text[units.begins]
        if k == 0:
            base = np.log10((counts + 1) / (own.total + own.distinct + 1))
            sums = {"n_tokens": np.diff(starts), "n_known": np.bincount(of, counts > 0, len(learn)).astype(np.int64), "base_score": np.bincount(of, base, len(learn))}
        built = np.add.reduceat(built, np.searchsorted(before, units.begins))
        pair, _ = pd.factorize(of * len(units.keys) + units.places)
        built, before = own.log_share(counts - np.bincount(pair)[pair] * learn[of], built), units.begins
    return sums | {"score": np.bincount(text[before], built, len(learn)) / np.log(10)}


def text_scores(docs: DataFrame, vocabulary_path: str, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` is true.

    Returns ``id_col, learned, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are words in small letters and one end a text; a null or
    empty text has only the end.  ``n_known`` tokens stand in the texts learned
    from, which have ``train_tokens``.  ``base_score`` is the log10 likelihood
    under single words with add-one smoothing, ``score`` that under the lattice.
    Rows are scored each by itself, whatever their ids; a row for which
    ``learn`` is null is not learned from.  Without any text to learn from, all
    words are spelled with pieces.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "text-units")
    rows = docs.select(id_col, text_col, F.coalesce(learn, F.lit(False)).alias("learn"))
    rows.mapInArrow(cut_texts, "chunk bigint, units bigint, texts binary").write.parquet(f"{path}/texts")
    chunks, texts = (spark.read.schema("chunk bigint, units bigint, texts binary").parquet(f"{path}/texts") for _ in range(2))

    buckets = (chunks.agg(F.sum("units")).first()[0] or 0) // BUCKET_UNITS + 1
    dealt = chunks.select("chunk", "texts").mapInArrow(lambda b: dealt_units(b, buckets), "bucket int, chunk bigint, level int, units binary")
    dealt.groupBy("bucket").applyInArrow(counted_units, COUNT_COLUMNS).write.parquet(f"{path}/counts")
    counts = spark.read.schema(COUNT_COLUMNS).parquet(f"{path}/counts")

    n = lambda count: F.coalesce(F.sum(F.when(F.col("count") == count, F.col("units"))), F.lit(0))
    totals = counts.filter("chunk is null and value is null").groupBy("level").agg(F.sum(F.col("units") * F.col("count")).alias("total"), F.sum("units").alias("distinct"), n(1).alias("one"), n(2).alias("two"))
    found = {r["level"]: r for r in totals.collect()}
    levels = [
        Level(r["total"], r["distinct"], (r["one"] + 0.5) / (r["one"] + 2 * r["two"] + 1)) if (r := found.get(k)) else Level(0, 0, 0.0)
        for k in range(len(PHRASES) + 1)
    ]
    vocabulary = read_vocabulary(vocabulary_path)
    shared = spark.sparkContext.broadcast((levels, vocabulary, fit_weights(counts.filter("chunk is null and length(value) > 0").select("value"), vocabulary)))
    names = [id_col, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        own = unpacked(chunk.column("texts")[0].as_py())
        sums = scored_chunk(own, known, *shared.value)
        sums["train_tokens"] = np.full(len(own["ids"]), shared.value[0][0].total)
        return pa.table([own["ids"], own["learn"], *(pa.array(sums[k]) for k in names[2:])], names)

    known = counts.filter("chunk is not null").select("chunk", "level", "value")
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        score,
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
