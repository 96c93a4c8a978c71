"""Token files: the ids of a corpus, entropy-coded in document order.

Texts are encoded once with a tokenizer library.  A first pass counts every id
over the whole corpus; from the counts comes one canonical Huffman code whose
words have a bounded length.  Each document is then written as its own bit
stream with a checkpoint (a bit offset) every ``BLOCK`` ids, so blocks decode
independently, by table, many at a time.

Files are Parquet and hold, in ascending order of document id: the id, the
range partition (``part``), the number of ids, the checkpoints and the bits.
The code book lies beside them.  Spark writes both, so any shared store will
do and a lost task is simply written again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.word_bpe import WORD_END, word_units
from ridgeline.llm.words import expand, gather_ragged, slices
from ridgeline.operators.joins import checked_broadcast
from ridgeline.runtime import scratch_path

#: Ids between two checkpoints.
BLOCK = 1024
#: Longest code word; the decoding table has 2 ** MOST_BITS entries.
MOST_BITS = 18
#: Words that the library encodes in one call.
TOGETHER = 512
#: Bytes of text encoded together; the more, the fewer words are encoded twice.
SLICE = 16 << 20


def word_list(distinct: pa.BinaryArray) -> list[str]:
    """Words without blanks as strings; cut from one long string, as Arrow makes single ones slowly."""
    together = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct.cast(pa.large_string()))
    return pc.binary_join(together, pa.scalar(" ", pa.large_string()))[0].as_py().split(" ") if len(distinct) else []


class LibraryWords:
    """Encodes distinct words with the tokenizer library."""

    def __init__(self, path: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.normalizer = self.library.normalizer
        self.closes = np.zeros(self.library.get_vocab_size(), bool)
        for name, at in self.library.get_vocab().items():
            self.closes[at] = name.endswith(WORD_END)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of the texts, and the ids of all texts; ``end_id`` closes each."""
        units = word_units(texts)
        words = word_list(units.distinct)
        # a run of small letters is one word to the library, so many go in one call, and need not be
        # normalized; letters that it takes apart into a letter and a mark first can make two words
        plain = np.fromiter((w.isalpha() and w.lower() == w and is_normalized("NFC", w) for w in words), bool, len(words))
        alone, grouped = np.flatnonzero(~plain), np.flatnonzero(plain)
        lines = [" ".join([words[k] for k in grouped[a : a + TOGETHER].tolist()]) for a in range(0, len(grouped), TOGETHER)]
        self.library.normalizer = None
        coded = [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(lines, add_special_tokens=False)]
        self.library.normalizer = self.normalizer
        ids = np.concatenate([*coded, np.empty(0, np.uint32)])
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(grouped):  # a letter that only newer tables know as one
            alone, grouped, ids, ends = np.arange(len(words)), grouped[:0], ids[:0], ends[:0]
        rest = [e.ids for e in self.library.encode_batch_fast([words[k] for k in alone.tolist()], add_special_tokens=False)]
        lengths = np.zeros(len(words), np.int64)
        lengths[grouped] = np.diff(np.append(0, ends))
        lengths[alone] = np.fromiter(map(len, rest), np.int64, len(rest))
        starts = np.cumsum(lengths) - lengths
        flat = np.empty(int(lengths.sum()) + 1, np.uint32)
        flat[gather_ragged(starts[grouped], lengths[grouped])] = ids
        flat[gather_ragged(starts[alone], lengths[alone])] = np.fromiter((i for e in rest for i in e), np.uint32)
        flat[-1] = end_id  # the last unit of each text
        index = np.insert(units.index, units.doc_starts[1:], len(words))
        closed = units._replace(doc_starts=units.doc_starts + np.arange(len(texts) + 1), index=index)
        return expand(closed, np.append(lengths, 1), flat)


@lru_cache(maxsize=1)
def library_words(path: str) -> LibraryWords:
    """Loaded once a process, as loading takes as long as encoding a megabyte of text."""
    return LibraryWords(path)


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Bits of each symbol in the best prefix code with words of ``most`` bits or
    fewer (package-merge); 0 for a symbol that does not occur."""
    used = np.flatnonzero(counts)
    bits = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        bits[used] = 1
        return bits
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(most):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[0 : len(merged) // 2 * 2 : 2] + merged[1::2]
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        leaves = int(np.count_nonzero(is_leaf[:take]))
        bits[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return bits


class CodeBook:
    """The canonical code that a list of word lengths defines."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.most = max(int(bits.max(initial=1)), 1)
        used = np.flatnonzero(bits)
        used = used[np.argsort(bits[used], kind="stable")]  # by length, then id
        span = 1 << (self.most - bits[used])
        first = np.cumsum(span) - span
        self.code = np.zeros(len(bits), np.uint64)
        self.code[used] = first >> (self.most - bits[used])
        self.symbol = np.zeros(1 << self.most, np.uint32)
        self.symbol[: int(span.sum())] = np.repeat(used, span)

    def pack(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """The bit stream and the checkpoints of each document."""
        length = self.bits[ids]
        ends = np.append(0, np.cumsum(length))
        size = -(-(ends[offsets[1:]] - ends[offsets[:-1]]) // 32) * 32  # whole words a document
        base = np.cumsum(size) - size
        at = ends[:-1] + np.repeat(base - ends[offsets[:-1]], np.diff(offsets))
        wide = self.code[ids] << (64 - length - (at & 31)).astype(np.uint64)
        word, total = at >> 5, int(size.sum()) // 32 + 1
        # code words do not overlap, so adding them up sets their bits; sums below 2**53 are exact
        packed = np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), total)
        packed += np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), total + 1)[:total]
        raw = packed.astype(">u4").tobytes()
        streams = [raw[a // 8 : (a + s) // 8] for a, s in zip(base.tolist(), size.tolist())]
        marks = [(at[a:b:BLOCK] - o).astype(np.int64) for a, b, o in zip(offsets[:-1].tolist(), offsets[1:].tolist(), base.tolist())]
        return streams, marks

    def unpack(self, streams: list[bytes], marks: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """The ids of all documents; all their blocks are decoded side by side."""
        raw = np.frombuffer(b"".join(streams) + b"\0" * 8, ">u4").astype(np.uint64)
        pairs = (raw[:-1] << np.uint64(32)) | raw[1:]
        size = np.fromiter(map(len, streams), np.int64, len(streams)) * 8
        blocks = -(-counts // BLOCK)
        doc = np.repeat(np.arange(len(counts)), blocks)
        inside = gather_ragged(np.zeros(len(counts), np.int64), blocks)
        at = np.concatenate([*marks, np.empty(0, np.int64)]) + (np.cumsum(size) - size)[doc]
        left = np.minimum(counts[doc] - inside * BLOCK, BLOCK)
        place = (np.cumsum(counts) - counts)[doc] + inside * BLOCK
        order = np.argsort(-left, kind="stable")
        at, place, left = at[order], place[order], left[order]
        out = np.empty(int(counts.sum()), np.uint32)
        going = np.searchsorted(-left, -np.arange(BLOCK), side="left")  # blocks with more than k ids
        shift, mask = np.uint64(64 - self.most), np.uint64((1 << self.most) - 1)
        for k in range(int(left.max(initial=0))):
            n = going[k]
            now = at[:n]
            peek = (pairs[now >> 5] >> (shift - (now & 31).astype(np.uint64))) & mask
            found = self.symbol[peek]
            out[place[:n] + k] = found
            now += self.bits[found]
        return out


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every document and write its ids, ``end_id`` last, below ``path``.

    A null text counts as empty and has the end id only.  Ids are integers;
    rows that repeat an id are written one after the other.  ``path`` must be
    new and in a store that all executors share.
    """
    spark = docs.sparkSession
    store = scratch_path(spark, "token-ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = library_words(vocabulary)
        narrow = np.uint16 if len(library.closes) <= 1 << 16 else np.uint32
        for batch in slices(batches, SLICE):
            offsets, ids = library.encode(batch.column(1), end_id)
            raw, width = ids.astype(narrow).tobytes(), np.dtype(narrow).itemsize
            own = [raw[a * width : b * width] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(offsets)), pa.array(own, pa.binary())], ["doc_id", "n_ids", "ids"])

    docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(encode, "doc_id bigint, n_ids bigint, ids binary").write.option("compression", "zstd").parquet(store)
    ids = spark.read.parquet(store)

    def numbers(batch: pa.RecordBatch) -> np.ndarray:
        n, raw = int(np.sum(batch.column("n_ids").to_numpy())), b"".join(batch.column("ids").to_pylist())
        return np.frombuffer(raw, np.uint16 if len(raw) == 2 * n else np.uint32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in slices(batches):
            new = np.bincount(numbers(batch), minlength=len(total))
            new[: len(total)] += total
            total = new
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    # one row for each id of the vocabulary at most
    counted = ids.mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["token"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    bits = code_lengths(counts, max(MOST_BITS, len(counts).bit_length()))
    book = spark.sparkContext.broadcast(CodeBook(bits))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets = np.append(0, np.cumsum(batch.column("n_ids").to_numpy()))
            streams, marks = book.value.pack(numbers(batch), offsets)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("part"), batch.column("n_ids"), pa.array(marks, pa.list_(pa.int64())), pa.array(streams, pa.binary())],
                ["doc_id", "part", "n_ids", "checkpoints", "bits"],
            )

    # ordered first: finding the ranges reads the rows once more, which must not pack them twice
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    packed = ordered.mapInArrow(pack, "doc_id bigint, part int, n_ids bigint, checkpoints array<bigint>, bits binary")
    packed.write.option("compression", "uncompressed").parquet(f"{path}/ids")
    spark.createDataFrame([(json.dumps(bits.tolist()),)], "bits string").coalesce(1).write.text(f"{path}/code")
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, n_tokens, ids`` of every document, ``ids`` as little-endian
    unsigned 32-bit integers in one binary value."""
    bits = np.array(json.loads(spark.read.text(f"{path}/code").first()[0]))
    book = spark.sparkContext.broadcast(CodeBook(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = batch.column("n_ids").to_numpy()
            marks = batch.column("checkpoints")
            raw = book.value.unpack(batch.column("bits").to_pylist(), [marks.flatten().to_numpy()], counts).astype("<u4").tobytes()
            ends = np.cumsum(counts) * 4
            own = [raw[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), batch.column("n_ids"), pa.array(own, pa.binary())], ["doc_id", "part", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/ids").select("doc_id", "part", "n_ids", "checkpoints", "bits")
    return stored.mapInArrow(run, "doc_id bigint, part int, n_tokens bigint, ids binary")


def token_positions(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents read from token files;
    ``start`` counts the ids of all documents before it.

    Totals add up within the range partitions first, then over them.
    """
    rows = files.select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32")).checkpoint()
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = totals.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    here = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.withColumn("_to", here)
        .join(checked_broadcast(before), "part")
        .select("doc_id", (F.col("_before") + F.col("_to") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )
