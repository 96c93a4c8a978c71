"""Byte-pair encoding with word ends, and decoding, without a tokenizer library.

The vocabulary file holds ranked merges over byte symbols; the last symbol of a
word carries a word-end mark.  A batch of texts is encoded together: each
distinct word is laid into one array of symbols, and an index maps every
adjacent pair that has a rank to all its positions.  The ranks are taken in
ascending order; each merges its pair everywhere at once, and only the pairs
next to a merge are looked up again.

That order is exact because a pair can only contain symbols made by earlier
merges, so a merge never creates a pair of lower rank.  ``WordBpe`` checks this
when it reads a file.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ridgeline.llm.words import BLANKS, LOWER, CutRule, expand, slices, split_units, text_bytes

#: What the vocabulary's own splitter takes as one word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"


def punctuation_rule() -> CutRule:
    """Cut at blanks, and between an ASCII letter or digit and ASCII punctuation.

    Such a cut always is a word boundary of ``WORD``.  Apostrophes stay, as
    they can open a contraction, and so do ``<``, ``|`` and ``>``, as they can
    belong to a special token.
    """
    kind = np.ones(256, np.uint8)
    for byte in range(0x21, 0x7F):
        kind[byte] = 2 if chr(byte).isalnum() else 1 if chr(byte) in "'<|>" else 3
    kind[list(BLANKS)] = 0
    cut = np.zeros((4, 4), bool)
    cut[0, 1:] = cut[2, 3] = cut[3, 2] = True
    return CutRule(kind, cut)


RULE = punctuation_rule()


def word_units(texts: pa.Array):
    """Distinct units of the texts, in lower case unless a special token may occur
    (those are told apart by case)."""
    special = text_bytes(texts)[0].tobytes().find(b"<|") >= 0
    return split_units(texts, RULE, None if special else LOWER)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself for visible Latin-1 characters, else the next one from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def folded(text: str) -> str:
    """Composed and lower-cased character by character."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class WordBpe:
    """A vocabulary with its merges.  Small, so it may be broadcast."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        names = [""] * self.size
        for name, at in (vocab | self.special).items():
            names[at] = name
        self.names = pa.array(names)
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.final = np.array([vocab[s + WORD_END] for s in symbols], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int32)
        self.right = np.array([vocab[b] for _, b in pairs], np.int32)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        born = np.full(self.size, -1)
        born[self.made[::-1]] = np.arange(len(pairs))[::-1]
        if np.any(np.maximum(born[self.left], born[self.right]) >= np.arange(len(pairs))):
            raise ValueError(f"{path}: a merge uses a symbol that only a later merge makes")
        keys = self.left.astype(np.int64) * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], np.iinfo(np.int64).max)
        self.order = np.append(self.order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or -1."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge all words (``starts``: where each begins) in place; merged-away places become -1."""
        n = len(symbols)
        sym = np.append(symbols, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        before[starts] = n
        after[np.append(starts[1:], n) - 1] = n
        after[n] = before[n] = n
        inside = np.flatnonzero(after[:n] < n)
        rank = self.ranks(sym[inside], sym[inside + 1])
        inside, rank = inside[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        inside, rank = inside[order], rank[order]
        heads = np.flatnonzero(np.append(True, rank[1:] != rank[:-1])) if len(rank) else rank
        index = {int(rank[a]): inside[a:b].tolist() for a, b in zip(heads, np.append(heads[1:], len(rank)))}
        active = sorted(index)
        while active:
            now = heapq.heappop(active)
            at = np.array(index.pop(now))
            to = after[at]
            left, right, made = self.left[now], self.right[now], self.made[now]
            there = (sym[at] == left) & (sym[to] == right)
            if not there.all():
                at = at[there]
            if left == right:  # of overlapping pairs, the first, third and so on
                at = np.unique(at)
                place = np.arange(len(at))
                fresh = np.ones(len(at), bool)
                fresh[1:] = at[1:] != after[at[:-1]]
                at = at[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            if not len(at):
                continue
            to = after[at]
            sym[to] = -1
            sym[at] = made
            beyond = after[to]
            after[at] = beyond
            before[beyond] = at
            before[n] = n
            touched = np.concatenate([before[at], at])
            partner = after[touched]
            rank = self.ranks(sym[touched], sym[partner])
            good = rank >= 0
            for r, where in zip(rank[good].tolist(), touched[good].tolist()):
                if r in index:
                    index[r].append(where)
                else:
                    index[r] = [where]
                    heapq.heappush(active, r)
        return sym[:n]

    def split(self, unit: str) -> list[str]:
        """The words of a unit; special tokens stay as they are."""
        if unit.isalpha() and unit.isascii():
            return [unit.lower()]
        if "<|" not in unit:
            return WORD.findall(folded(unit))
        out = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", unit):
            out += [part] if part in self.special else WORD.findall(folded(part))
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text counts as empty."""
        units = word_units(texts)
        words: list[str] = []
        n_words = []
        for unit in units.distinct.cast(pa.large_string()).to_pylist():
            own = self.split(unit)
            words += own
            n_words.append(len(own))
        coded = list(map(str.encode, words))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        special = [(k, self.special[w]) for k, w in enumerate(words) if w in self.special] if self.special else []
        if special:
            for k, _ in special:
                coded[k] = b"\0"
            sizes[[k for k, _ in special]] = 1
        raw = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.final[raw[ends - 1]]
        for k, at in special:
            symbols[ends[k] - 1] = at
        symbols = self.merge(symbols, ends - sizes)
        left = np.append(0, np.cumsum(symbols >= 0))
        word_ends = np.append(0, left[ends])
        lengths = np.diff(word_ends[np.append(0, np.cumsum(n_words, dtype=np.int64))])
        offsets, ids = expand(units, lengths, symbols[symbols >= 0])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary's names of the ids, joined by a space (it has no other decoder)."""
        return joined(ids, self.names)


def joined(ids: pa.ListArray, names: pa.Array) -> pa.Array:
    """For each list of ids, their names joined by a space."""
    flat = names.cast(pa.large_string()).take(ids.flatten())
    offsets = ids.offsets.to_numpy()
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), flat), pa.scalar(" ", pa.large_string()))


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` of every document.  No special tokens are added; their
    strings inside a text are taken as the special tokens.  Null texts give no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(WordBpe(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), shared.value.encode(batch.column(1))], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every document and return digests of both:
    ``id_col, n_tokens, ids_sha256, decoded_sha256``."""
    from hashlib import sha256

    shared = docs.sparkSession.sparkContext.broadcast(WordBpe(vocabulary))

    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([sha256(t).hexdigest() for t in texts.cast(pa.large_binary()).to_pylist()], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimals = pa.array(map(str, range(shared.value.size)))
        for batch in slices(batches):
            ids = shared.value.encode(batch.column(1))
            lengths = pc.list_value_length(ids).cast(pa.int64())
            yield pa.record_batch(
                [batch.column(0), lengths, digests(joined(ids, decimals)), digests(shared.value.decode(ids))],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
