"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with a hierarchical index in
Gray-code order:

* The 64 bits fall into ``most_bits + 2`` blocks.  Two fingerprints within
  ``most_bits`` agree on two whole blocks at least, so each distinct
  fingerprint goes to one bucket for every choice of two blocks, keyed by
  those bits.
* A bucket is sorted by Gray rank, where neighbours share most bits.  Runs of
  neighbours form the lower nodes, runs of nodes the upper ones, and each node
  keeps the bits that all its members share.
* Node pairs are compared from the top.  The shared bits in which they differ
  are a lower bound for all their members, so whole groups drop out at once.

Only distinct fingerprints are compared: a text copied a million times is one.
A bucket above ``BLOCK`` fingerprints is dealt out as pairs of blocks to many
tasks, so a task holds two blocks at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import BLANKS, LOWER, gather_ragged, slices, text_bytes
from ridgeline.operators.graph import connected_components
from ridgeline.operators.joins import checked_broadcast
from ridgeline.runtime import checkpoint_dir

#: Fingerprints of one bucket that a task takes as one block.
BLOCK = 16_384
#: Children of an index node.
FANOUT = 16
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 17


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The SimHash of each text.

    ASCII letters are lower-cased and words are separated by blanks.  Every
    shingle of ``shingle_words`` words, joined by one space, is hashed; a
    shorter text is one shingle.  A bit is set when more than half of the
    hashes set it.  A text without words, or null, has fingerprint 0.
    """
    data, starts = text_bytes(texts)
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    gap = blank[data]
    data = np.where(gap, np.uint8(0x20), LOWER[data])
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = gap[:-1]
    after_gap[starts[:-1][starts[:-1] < starts[1:]]] = True
    first = np.flatnonzero(~gap & after_gap)
    ends_word = np.ones(len(data), bool)
    ends_word[:-1] = after_gap[1:] | gap[1:]
    last = np.flatnonzero(~gap & ends_word) + 1
    doc_words = np.searchsorted(first, starts)

    single = ~(gap & after_gap)  # of a run of blanks only the first stays
    place = np.append(0, np.cumsum(single))
    packed = memoryview(np.ascontiguousarray(data[single]))
    n_words = np.diff(doc_words)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    at = gather_ragged(doc_words[:-1], n_shingles)
    doc = np.repeat(np.arange(len(texts)), n_shingles)
    to = np.minimum(at + shingle_words, doc_words[1:][doc]) - 1

    ones = np.zeros((len(texts), 64), np.int64)
    for k in range(0, len(at), CHUNK):
        begin, end = place[first[at[k : k + CHUNK]]], place[last[to[k : k + CHUNK]] - 1] + 1
        pieces = map(packed.__getitem__, map(slice, begin.tolist(), end.tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, len(begin))
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        of = doc[k : k + CHUNK]
        heads = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        ones[of[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    return np.packbits(ones * 2 > n_shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def with_fingerprint(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (the 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = fingerprints(batch.column(1), shingle_words)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], [id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, fingerprint bigint")


def gray_rank(bits: Column) -> Column:
    """Place of a 64-bit word in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks(most_bits: int) -> list[int]:
    """A mask for every choice of two of the ``most_bits + 2`` blocks."""
    edges = [round(64 * k / (most_bits + 2)) for k in range(most_bits + 3)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = parent[at]
        if np.array_equal(up, at):
            return at
        at = up


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; the smallest member is the root."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def linked_rows(bucket_starts: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For rows in Gray order within buckets, the first row that each is linked
    to, directly or through others of its bucket."""
    parent = np.arange(len(prints))
    sizes = np.diff(np.append(bucket_starts, len(prints)))
    levels = [np.arange(len(prints))]  # first row of each node, from the rows up to one node a bucket
    step = FANOUT
    while len(levels[-1]) > len(bucket_starts):
        nodes = -(-sizes // step)
        inside = gather_ragged(np.zeros(len(sizes), np.int64), nodes)
        levels.append(np.repeat(bucket_starts, nodes) + inside * step)
        step *= FANOUT
    shared = [np.full(len(prints), ~np.uint64(0))]
    for heads in levels[1:]:
        varies = prints ^ np.repeat(prints[heads], np.diff(np.append(heads, len(prints))))
        shared.append(~np.bitwise_or.reduceat(varies, heads))

    top = np.arange(len(levels[-1]))[sizes > 1] if len(levels) > 1 else np.empty(0, np.int64)
    stack = [(len(levels) - 1, top, top)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 8192:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        if level == 0:
            unite(parent, a, b)
            continue
        below, heads = levels[level - 1], np.append(levels[level], len(prints))
        lo, hi = np.searchsorted(below, heads[:-1]), np.searchsorted(below, heads[1:])
        n_a, n_b = hi[a] - lo[a], hi[b] - lo[b]
        pair = np.repeat(np.arange(len(a)), n_a * n_b)
        k = gather_ragged(np.zeros(len(a), np.int64), n_a * n_b)
        x, y = lo[a][pair] + k // n_b[pair], lo[b][pair] + k % n_b[pair]
        ordered = x < y if level == 1 else x <= y
        x, y = x[ordered], y[ordered]
        known = shared[level - 1][x] & shared[level - 1][y]
        differ = np.bitwise_count((prints[below[x]] ^ prints[below[y]]) & known)
        near = differ <= most_bits
        if near.any():
            stack.append((level - 1, x[near], y[near]))
    return roots(parent, parent)


def fingerprint_links(prints: DataFrame, most_bits: int, block: int = BLOCK) -> DataFrame:
    """Links ``src, dst`` between the ids of distinct fingerprints that join all
    those within ``most_bits``; ``prints`` has ``first_id, fingerprint``."""
    masks = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits")) for k, m in enumerate(block_masks(most_bits))])
    keyed = prints.select("first_id", "fingerprint", F.explode(masks).alias("_b")).select("first_id", "fingerprint", "_b.choice", "_b.bits")
    large = keyed.groupBy("choice", "bits").count().filter(F.col("count") > block).checkpoint()
    parts = F.ceil(F.coalesce(F.col("count"), F.lit(1)) / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_parts"))
    dealt = (
        keyed.join(checked_broadcast(large), ["choice", "bits"], "left")
        .withColumn("_parts", parts)
        .withColumn("_own", own.cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select("choice", "bits", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), "first_id", "fingerprint")
    )
    bucket = ["choice", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            keys = [table[c].to_numpy() for c in bucket]
            starts = np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
            ids = table["first_id"].to_numpy()
            root = linked_rows(starts, table["fingerprint"].to_numpy().view(np.uint64), most_bits)
            own = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch([pa.array(ids[own]), pa.array(ids[root[own]])], ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(c).to_numpy() for c in bucket]
            new = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
            cut = int(new[-1]) + 1 if len(new) else 0  # the last bucket may go on in the next batch
            if cut:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in bucket):
                yield links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    ordered = dealt.repartition(*bucket).sortWithinPartitions(*bucket, gray_rank(F.col("fingerprint")))
    return ordered.mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle_words: int, most_bits: int, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per document: ``id_col, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in ``most_bits`` bits
    or fewer; ``component_id`` is the smallest id that links lead to, the
    document itself included.  Texts without words share fingerprint 0 and are
    linked like any others.  Ids are integers; rows without an id are left out.
    """
    checkpoint_dir(docs.sparkSession)
    known = docs.filter(F.col(id_col).isNotNull())
    prints = with_fingerprint(known, shingle_words, id_col, text_col).select(F.col(id_col).cast("bigint").alias("_id"), "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("_id").alias("first_id")).checkpoint()
    links = fingerprint_links(distinct, most_bits, block).distinct().checkpoint()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    components = connected_components(ends, links)
    labelled = distinct.join(components, F.col("first_id") == F.col("id"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, F.col("fingerprint") == F.col("_print")).select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
