"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A three-letter
sequence binds its letters: their vectors, each rotated by its place, are
multiplied element by element.  A text bundles (adds up) the vectors of all its
sequences, a language those of its texts, and a text gets the language whose
prototype has the largest cosine with it.

Letter vectors follow from the code point alone, so all tasks agree on them and
nothing but the prototypes is sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.common import sampled_ids
from ridgeline.llm.words import slices

#: Length of the vectors.
WIDTH = 1024
#: Texts of each language from which its prototype is made.
TEXTS_A_LANGUAGE = 2000
UNKNOWN = "und"
#: Sequences whose vectors a task holds at a time, and letters it remembers.
SEQUENCES_HELD, LETTERS_HELD = 1 << 14, 1 << 15


@lru_cache(LETTERS_HELD)
def letter_vector(code: int) -> np.ndarray:
    """The vector of a letter; code 0 stands for everything between words."""
    return np.random.Generator(np.random.PCG64(code)).choice(np.array([-1, 1], np.int8), WIDTH)


def profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bundle of each text, scaled to length 1, and whether it has a letter."""
    padded = [f" {(t or '').lower()} " for t in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    doc = np.repeat(np.arange(len(padded), dtype=np.int32), sizes)
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    letters = np.array([0, *(c for c in np.flatnonzero(seen).tolist() if chr(c).isalpha())])
    place = np.zeros(0x110000, np.int32)
    place[letters[1:]] = np.arange(1, len(letters))
    letter = place[codes]
    before = np.append(0, letter[:-1])
    keep = (letter > 0) | (before > 0)
    keep[(np.cumsum(sizes) - sizes)] = True  # a text starts with one gap
    letter, doc = letter[keep].astype(np.int64), doc[keep]

    bundle = np.zeros((len(padded), WIDTH), np.float32)
    has_letter = np.bincount(doc, letter > 0, len(padded)) > 0
    whole = doc[:-2] == doc[2:]
    n = len(letters)
    code, triple = pd.factorize(((letter[:-2] * n + letter[1:-1]) * n + letter[2:])[whole])
    doc = doc[:-2][whole]
    if not len(triple):
        return bundle, has_letter
    vectors = np.stack([letter_vector(c) for c in letters.tolist()])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(triple), SEQUENCES_HELD):
        some = triple[low : low + SEQUENCES_HELD]
        bound = (first[some // (n * n)] * second[some // n % n] * vectors[some % n]).astype(np.float32)
        here = (code >= low) & (code < low + len(some))
        of, which = doc[here].astype(np.int64), code[here] - low
        rows = max(1, (1 << 22) // len(some))  # texts counted at a time
        for a in range(0, len(padded), rows):
            own = slice(*np.searchsorted(of, [a, a + rows]))
            b = min(a + rows, len(padded))
            counts = np.bincount((of[own] - a) * len(some) + which[own], minlength=(b - a) * len(some))
            bundle[a:b] += counts.astype(np.float32).reshape(b - a, -1) @ bound
    length = np.linalg.norm(bundle, axis=1, keepdims=True)
    return np.divide(bundle, length, out=bundle, where=length > 0), has_letter


def language_prototypes(docs: DataFrame, texts_a_language: int = TEXTS_A_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and their prototypes, from about ``texts_a_language``
    labelled texts of each."""
    chosen = sampled_ids(docs.filter(F.col(text_col).isNotNull()), lang_col, texts_a_language, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            bundle, has_letter = profiles(batch.column(0))
            names, which = np.unique(batch.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            sums = [bundle[(which == k) & has_letter].sum(axis=0) for k in range(len(names))]
            yield pa.record_batch([pa.array(names.tolist()), pa.array([s.astype("<f4").tobytes() for s in sums], pa.binary())], ["lang", "sum"])

    ids = F.broadcast(chosen.select(id_col))  # so many a language at most
    sums = docs.join(ids, id_col).filter(F.col(lang_col).isNotNull()).select(text_col, lang_col).mapInArrow(run, "lang string, sum binary").collect()
    names = sorted({r["lang"] for r in sums})
    prototypes = np.zeros((len(names), WIDTH), np.float32)
    for r in sums:
        prototypes[names.index(r["lang"])] += np.frombuffer(r["sum"], "<f4")
    return names, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)


def predicted_languages(docs: DataFrame, names: list[str], prototypes: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` of every document; ``score`` is the cosine, 0 at least.

    A text that is null or has no letter, and any text when there is no
    prototype, is ``und`` with score 0.  Of equal cosines the language that
    sorts first wins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            bundle, known = profiles(batch.column(1))
            cosine = bundle @ prototypes.T if names else np.zeros((len(bundle), 1), np.float32)
            best = cosine.argmax(axis=1)
            known = known & bool(names)
            score = np.where(known, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            lang = [names[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known.tolist())]
            yield pa.record_batch([batch.column(0), pa.array(lang, pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
