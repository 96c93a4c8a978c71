"""Split whole batches of texts into short units, each distinct unit once.

The text operators spend their time on words, and most words of a batch
repeat.  ``split_units`` cuts the UTF-8 buffer of an Arrow string array with a
few vectorised passes, without a Python object per word, and returns every
document as a row of indexes into the distinct units.  Work such as byte-pair
merging or hashing then runs once per distinct unit.

The cuts depend only on pairs of neighbouring ASCII bytes, so a character is
never torn apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words in the text contracts: tab to carriage return, and space.
BLANKS = bytes([*range(0x09, 0x0E), 0x20])

#: Upper-case ASCII letters to lower case; every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class CutRule(NamedTuple):
    """``kind`` gives each byte a class (class 0 is dropped); ``cut[a, b]`` says
    whether a new unit starts between a byte of class a and one of class b."""

    kind: np.ndarray
    cut: np.ndarray


def word_rule(separators: bytes) -> CutRule:
    """Units are maximal runs of bytes other than ``separators``."""
    kind = np.ones(256, np.uint8)
    kind[list(separators)] = 0
    return CutRule(kind, np.array([[False, True], [False, False]]))


class Units(NamedTuple):
    """``index[doc_starts[d]:doc_starts[d + 1]]`` are the units of document d."""

    doc_starts: np.ndarray
    index: np.ndarray
    distinct: pa.BinaryArray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (nulls are empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def unit_bounds(data: np.ndarray, starts: np.ndarray, rule: CutRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept bytes, the offsets of the units in them, and the first unit of each document."""
    kind = rule.kind[data]
    kept = kind != 0
    width = len(rule.cut)
    pair = kind * np.uint8(width)
    pair[1:] = pair[:-1] + kind[1:]
    begins = rule.cut.ravel()[pair]
    first = starts[:-1][starts[:-1] < starts[1:]]
    begins[first] = True
    begins &= kept
    # a document that opens with dropped bytes starts its first unit after them by the (0, b) cut
    at = np.flatnonzero(begins)
    doc_starts = np.searchsorted(at, starts)
    if not kept.all():
        offsets = np.append(np.cumsum(kept)[at] - 1, np.count_nonzero(kept))
        data = data[kept]
    else:
        offsets = np.append(at, len(data))
    return data, offsets, doc_starts


def split_units(texts: pa.Array, rule: CutRule, fold: np.ndarray | None = None) -> Units:
    """Split every text by ``rule``, after mapping its bytes by ``fold``."""
    data, starts = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    data, offsets, doc_starts = unit_bounds(data, starts, rule)
    flat = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return Units(doc_starts, flat.indices.to_numpy(), flat.dictionary)


def gather_ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i]`` of all i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` at most (a longer row
    stands alone), so that the memory of a task stays bounded."""
    for batch in batches:
        parts = [batch]
        while parts:
            part = parts.pop()
            if part.nbytes > max_bytes and part.num_rows > 1:
                half = part.num_rows // 2
                parts += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part
                pa.default_memory_pool().release_unused()


def expand(units: Units, lengths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of every text, from the values of each distinct unit.

    ``values`` holds ``lengths[u]`` values for distinct unit u, one unit after
    the other.  Returns the offsets of the texts and all their values.
    """
    starts = np.cumsum(lengths) - lengths
    each = lengths[units.index]
    offsets = np.append(0, np.cumsum(each))[units.doc_starts]
    return offsets, values[gather_ragged(starts[units.index], each)]


def rolled(words: np.ndarray, n: int) -> np.ndarray:
    """A well-mixed hash of every ``n`` neighbouring words."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out = (out ^ (out >> np.uint64(shift))) * np.uint64(factor)
    return out ^ (out >> np.uint64(31))


def windows_of(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the ``n`` windows of ``length`` words lie inside one text."""
    text_end = np.repeat(starts[1:], np.diff(starts))[:n]
    return np.arange(n) + length <= text_end
