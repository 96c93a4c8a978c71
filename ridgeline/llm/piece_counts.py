"""Token counts of texts for a piece vocabulary with byte fallback.

Only the number of tokens is wanted, so no ids are written.  A batch of texts
is cut into short sequences that no piece can span, each distinct sequence
once, and all of them are merged together as ragged arrays: in every round each
sequence applies its own best pair (the leftmost of equals), and sequences
without a pair left drop out.  What survives is counted.

One merge a round and sequence keeps the order exact: a merge may open a pair
that is better than the one next in line.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgeline.llm.words import CutRule, expand, slices, split_units

SPACE = "▁"
NONE = np.iinfo(np.int32).max
#: Symbols from which a sequence is merged alone, in time n log n.
LONG = 2048
#: A new sequence starts at a blank after any other byte; nothing is dropped.
BEFORE_BLANKS = CutRule(np.where(np.arange(256) == 0x20, 2, 1).astype(np.uint8), np.array([[0, 0, 0], [0, 0, 1], [0, 0, 0]], bool))


class Pieces:
    """The merges of a piece vocabulary.  Small, so it may be broadcast."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path}: a piece goes on after a space")
        places = {score: k for k, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        chars = sorted({c for p in pieces for c in p})
        symbol = {s: k for k, s in enumerate([*chars, *(p for p in pieces if len(p) > 1)])}
        self.n_chars, self.size = len(chars), len(symbol)
        self.codes = np.array([ord(c) for c in chars])
        # tokens of a character that stays alone: itself, or its bytes
        self.alone = np.array([1 if c in pieces else len(c.encode()) for c in chars])
        pairs = sorted(
            (symbol[p[:k]] * self.size + symbol[p[k:]], places[score], symbol[p])
            for p, score in pieces.items()
            for k in range(1, len(p))
            if p[:k] in symbol and p[k:] in symbol
        )
        keys, rank, made = (np.array(x, np.int64) for x in zip(*pairs))
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.rank, self.made = np.append(rank, NONE).astype(np.int32), np.append(made, -1).astype(np.int32)
        within = {symbol[a] * self.n_chars + symbol[b] for p in pieces for a, b in zip(p, p[1:])}
        self.within = np.array(sorted(within))

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair of symbols; the rank of no pair is ``NONE``."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        at[self.keys[at] != key] = len(self.keys) - 1
        return self.rank[at], self.made[at]

    def survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge ragged sequences to the end; returns, for each, how many symbols were merged away."""
        gone = np.zeros(len(lengths), np.int64)
        who = np.arange(len(lengths))
        rank, made = np.full(len(symbols), NONE, np.int32), np.full(len(symbols), -1, np.int32)
        rank[:-1], made[:-1] = self.pairs(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = NONE
        while len(who):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(rank, starts)
            going = best < NONE
            if not going.all():
                stay = np.repeat(going, lengths)
                symbols, rank, made = symbols[stay], rank[stay], made[stay]
                who, lengths, best = who[going], lengths[going], best[going]
                if not len(who):
                    break
            row = np.repeat(np.arange(len(who)), lengths)
            hits = np.flatnonzero(rank == best[row])
            at = hits[np.append(True, row[hits[1:]] != row[hits[:-1]])]  # the leftmost of each sequence
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, row = symbols[keep], row[keep]
            rank, made = rank[keep], made[keep]
            at = at - np.arange(len(at))
            gone[who] += 1
            lengths = lengths - 1
            for left in (at, at - 1):
                left = left[(left >= 0) & (left + 1 < len(symbols))] if len(symbols) > 1 else left[:0]
                joined = row[left] == row[left + 1]
                rank[left[~joined]] = NONE
                left = left[joined]
                rank[left], made[left] = self.pairs(symbols[left], symbols[left + 1])
            rank[-1] = NONE
        return gone

    def merged_alone(self, symbols: np.ndarray) -> int:
        """As ``survivors`` for one long sequence, with a heap of its pairs."""
        sym, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, made = self.pairs(symbols[:-1], symbols[1:])
        heap = [(int(rank[k]), k, sym[k], sym[k + 1], int(made[k])) for k in np.flatnonzero(rank < NONE).tolist()]
        heapq.heapify(heap)
        merged = 0
        while heap:
            _, k, left, right, new = heapq.heappop(heap)
            other = after[k]
            if other >= n or sym[k] != left or sym[other] != right:
                continue
            sym[k], sym[other], after[k] = new, -1, after[other]
            if after[k] < n:
                before[after[k]] = k
            merged += 1
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < n:
                    key = sym[a] * self.size + sym[b]
                    at = int(np.searchsorted(self.keys, key))
                    if self.keys[at] == key:
                        heapq.heappush(heap, (int(self.rank[at]), a, sym[a], sym[b], int(self.made[at])))
        return merged

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; none for a null or empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        filled = pc.binary_length(texts).to_numpy() > 0
        marked = pc.replace_substring(texts, SPACE, " ")
        marked = pc.if_else(pa.array(filled), pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), marked, pa.scalar("", pa.large_string())), marked)
        units = split_units(marked, BEFORE_BLANKS)
        distinct = pc.replace_substring(units.distinct.cast(pa.large_string()), " ", SPACE)
        codes = np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)
        unit = np.repeat(np.arange(len(distinct)), pc.utf8_length(distinct).to_numpy())
        if not len(codes):
            return np.zeros(len(texts), np.int64)

        table = np.full(0x110000, -1, np.int32)
        table[self.codes] = np.arange(self.n_chars)
        symbols = table[codes]
        known = symbols >= 0
        width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        tokens = np.bincount(unit, np.where(known, self.alone[symbols], width), len(distinct)).astype(np.int64)

        # sequences end where the next character is unknown or never follows in a piece
        follows = known[:-1] & known[1:] & (unit[:-1] == unit[1:])
        key = symbols[:-1].astype(np.int64) * self.n_chars + symbols[1:]
        at = np.minimum(np.searchsorted(self.within, key), len(self.within) - 1)
        follows &= self.within[at] == key
        starts = np.flatnonzero(np.append(True, ~follows))
        lengths = np.diff(np.append(starts, len(symbols)))
        long = np.flatnonzero(lengths >= LONG)
        for k in long.tolist():
            own = slice(starts[k], starts[k] + lengths[k])
            tokens[unit[starts[k]]] -= self.merged_alone(symbols[own])
        use = (lengths > 1) & (lengths < LONG)
        part = np.repeat(use, lengths)
        if use.any():
            np.subtract.at(tokens, unit[starts[use]], self.survivors(symbols[part], lengths[use]))
        offsets, values = expand(units, np.ones(len(distinct), np.int64), tokens)
        return np.diff(np.append(0, np.cumsum(values))[offsets])


def token_counts(docs: DataFrame, vocabulary: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` of every document.

    ``vocabulary`` is a piece model; begin and end tokens are not counted.  A
    null or empty text has no bytes and no tokens; ``over_limit`` is true above
    ``limit`` tokens.  Rows stay as they are, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column(1)
            n_bytes = pc.binary_length(text).fill_null(0).cast(pa.int64())
            tokens = shared.value.count(text)
            yield pa.record_batch([batch.column(0), n_bytes, pa.array(tokens), pa.array(tokens > limit)], [id_col, "n_bytes", "n_tokens", "over_limit"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
