"""Passages of a benchmark inside training documents.

Two texts overlap when they share ``window`` words in a row.  Both sides are
winnowed: of all ``GRAM``-word hashes in a window the smallest is its
fingerprint, so equal windows have equal fingerprints wherever they stand, and
neighbouring windows mostly share theirs.  Documents look up their few distinct
fingerprints among those of the benchmark; each hit is extended to the whole
windows around it, which are then compared.  No shared window can be missed.

The benchmark is joined in blocks of bounded size, each sent to all tasks, so
the documents are never shuffled.  Items shorter than a window are one window
of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.common import ROW, numbered
from ridgeline.llm.words import LOWER, rolled, slices, split_units, windows_of, word_rule

#: Words of one hash; smaller than a window.
GRAM = 5
#: Characters of benchmark text that one block holds; a longer item is a block of its own.
BLOCK_CHARS = 16_000_000
#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORDS = word_rule(bytes(b for b in range(0x80) if not chr(b).isalnum()))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start."""
    units = split_units(texts, WORDS, LOWER)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, units.distinct.to_pylist()), np.uint64, len(units.distinct))
    return each[units.index], units.doc_starts


class Block:
    """The windows of some benchmark items."""

    def __init__(self, ids: list[int | None], texts: pa.Array, window: int):
        words, starts = hashed_words(texts)
        self.window = window
        self.ids = ids
        of = np.repeat(np.arange(len(ids)), np.diff(starts))
        sizes = np.diff(starts)
        self.lookup: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({min(int(n), window) for n in sizes if n}):
            hashes = rolled(words, length)
            inside = windows_of(starts, length, len(hashes))
            inside &= (sizes[of[: len(hashes)]] == length) | (length == window)
            found, item = hashes[inside], of[: len(hashes)][inside]
            order = np.lexsort((item, found))
            self.lookup[length] = found[order], item[order]
            if length == window:
                self.prints = np.unique(fingerprint(words, window)[inside])

    def hits(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Window length, first word and window hash of the windows that occur in an item."""
        for length, (known, _) in self.lookup.items():
            if length == self.window:
                prints = fingerprint(words, length)
                if not len(prints):
                    continue
                heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
                near = np.repeat(member(prints[heads], self.prints), np.diff(np.append(heads, len(prints))))
                at = np.flatnonzero(near & windows_of(starts, length, len(prints)))
            else:
                n = max(len(words) - length + 1, 0)
                at = np.flatnonzero(windows_of(starts, length, n))
            hashes = rolled(words, length)[at]
            there = member(hashes, known)
            yield length, at[there], hashes[there]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[int]]]:
        """For each text: its words, the spans of words hit, and the ids of the items."""
        words, starts = hashed_words(texts)
        change = np.zeros(len(words) + 1, np.int64)
        owners, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for length, at, hashes in self.hits(words, starts):
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            known, item = self.lookup[length]
            doc = np.searchsorted(starts, at, side="right") - 1
            once = np.unique(np.rec.fromarrays([doc, hashes])) if len(at) else np.rec.fromarrays([doc, hashes])
            low, high = np.searchsorted(known, once.f1), np.searchsorted(known, once.f1, side="right")
            owners.append(np.repeat(once.f0, high - low))
            items.append(np.concatenate([np.empty(0, np.int64), *(item[a:b] for a, b in zip(low, high))]))
        hit = np.cumsum(change[:-1]) > 0
        edge = np.append(False, hit) != np.append(hit, False)
        edge[starts] |= np.append(False, hit)[starts] & np.append(hit, False)[starts]
        n_texts = len(starts) - 1
        spans: list[list[tuple[int, int]]] = [[] for _ in range(n_texts)]
        points = np.flatnonzero(edge)
        doc = np.searchsorted(starts, points, side="right") - 1
        for a, b, d in zip(points[:-1].tolist(), points[1:].tolist(), doc[:-1].tolist()):
            if hit[a]:
                spans[d].append((a - int(starts[d]), b - int(starts[d])))
        found: list[list[int]] = [[] for _ in range(n_texts)]
        pairs = np.unique(np.stack([np.concatenate(owners), np.concatenate(items)]), axis=1)
        for d, k in zip(*pairs.tolist()):
            if self.ids[k] is not None:
                found[d].append(self.ids[k])
        return np.diff(starts), spans, [list(dict.fromkeys(own)) for own in found]


def fingerprint(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest ``GRAM``-word hash in every window."""
    grams = rolled(words, min(GRAM, window))
    n = max(len(words) - window + 1, 0)
    out = grams[:n].copy()
    for k in range(1, window - min(GRAM, window) + 1):
        np.minimum(out, grams[k : k + n], out=out)
    return out


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def item_blocks(items: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of the benchmark, about ``block_chars`` characters at a time; one block at least."""
    ids, texts, size = [], [], 0
    wanted = items.select(F.col(item_col).cast("bigint"), text_col).filter(F.col(text_col).isNotNull())
    for item_id, text in wanted.toLocalIterator():
        if ids and size + len(text) > block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    yield ids, texts


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_words, spans, items``.

    ``spans`` are the hit words, as sorted (first, end) positions that do not
    overlap; ``items`` are the ids of the benchmark items that occur.  Items
    without an id give spans but no entry in ``items``.  Null texts have no
    words; items without words hit nothing.
    With an empty benchmark every document is returned without hits.
    """
    context = docs.sparkSession.sparkContext
    id_type = docs.schema[id_col].dataType.simpleString()
    blocks = item_blocks(items, item_col, item_text_col, block_chars)
    first, second = next(blocks), next(blocks, None)
    # the results of several blocks meet by row, as ids may repeat or be null
    rows = docs.select(id_col, text_col).withColumn(ROW, F.lit(0).cast("bigint")) if second is None else numbered(docs.select(id_col, text_col))
    schema = f"`{id_col}` {id_type}, {ROW} bigint, n_words bigint, spans array<struct<first:bigint,end:bigint>>, items array<bigint>"
    kinds = [pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.list_(pa.int64())]

    def search(ids: list[int | None], texts: list[str]) -> DataFrame:
        block = context.broadcast(Block(ids, pa.array(texts, pa.large_string()), window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                n_words, spans, found = block.value.scan(batch.column(1))
                spans = [[{"first": a, "end": b} for a, b in own] for own in spans]
                yield pa.record_batch([batch.column(0), batch.column(2), *map(pa.array, (n_words, spans, found), kinds)], [id_col, ROW, "n_words", "spans", "items"])

        return rows.mapInArrow(run, schema)

    every = search(*first)
    if second is None:
        return every.drop(ROW)

    for ids, texts in chain([second], blocks):
        every = every.unionByName(search(ids, texts))
    gathered = every.groupBy(ROW, id_col).agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
    return gathered.withColumn("spans", F.expr(MERGED_SPANS)).drop(ROW)


#: Sorted spans, those that overlap or touch joined to one.
MERGED_SPANS = """
aggregate(spans, cast(array() as array<struct<first:bigint,end:bigint>>), (done, s) ->
  if(size(done) > 0 and try_element_at(done, -1).end >= s.first,
     concat(slice(done, 1, size(done) - 1), array(named_struct('first', try_element_at(done, -1).first, 'end', greatest(try_element_at(done, -1).end, s.end)))),
     concat(done, array(s))))
"""


def without_overlap(docs: DataFrame, items: DataFrame, window: int, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that share no window with a benchmark item."""
    at, schema = docs.columns.index(text_col), docs.schema

    def clean(docs: DataFrame, ids: list[int | None], texts: list[str]) -> DataFrame:
        block = docs.sparkSession.sparkContext.broadcast(Block(ids, pa.array(texts, pa.large_string()), window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words, starts = hashed_words(batch.column(at))
                good = np.ones(batch.num_rows, bool)
                for _, first, _ in block.value.hits(words, starts):
                    good[np.searchsorted(starts, first, side="right") - 1] = False
                yield batch.filter(pa.array(good))

        return docs.mapInArrow(run, schema)

    for ids, texts in item_blocks(items, item_col, item_text_col, block_chars):
        docs = clean(docs, ids, texts)
    return docs
