"""Token operators against the public tokenizer libraries, and exact round trips."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm.piece_counts import token_counts
from ridgeline.llm.token_files import CodeBook, LibraryWords, code_lengths, read_token_files, token_positions, write_token_files
from ridgeline.llm.word_bpe import WordBpe, encoded, round_trip_digests
from ridgeline.runtime import scratch_path


@pytest.fixture(scope="module")
def library(vocabularies):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_piece_counts_equal_the_library(docs, texts, vocabularies):
    from sentencepiece import SentencePieceProcessor

    path = f"{vocabularies}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    got = token_counts(docs, path, 300).collect()
    expected = {(i, len(t.encode()), n := len(model.encode(t)), n > 300) for i, t in texts.items()}
    assert {tuple(r) for r in got} == expected


def test_round_trip_digests_equal_the_library(docs, texts, vocabularies, library):
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = set()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected.add((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in round_trip_digests(docs, f"{vocabularies}/word_bpe_49k.json").collect()} == expected


def test_encoded_ids(small_docs, vocabularies, library):
    for row in encoded(small_docs, f"{vocabularies}/word_bpe_49k.json").collect():
        text = small_docs.filter(small_docs.doc_id == row.doc_id).first().text or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids


def test_overlapping_pairs_merge_from_the_left(vocabularies, library):
    codec = WordBpe(f"{vocabularies}/word_bpe_49k.json")
    runs = ["a" * n + "b" * (n % 3) for n in range(1, 60)]
    assert codec.encode(pa.array(runs)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in runs]


def test_token_files_return_every_id_in_order(spark, docs, texts, vocabularies, library):
    path = write_token_files(docs, f"{vocabularies}/word_bpe_49k.json", scratch_path(spark, "test-tokens"), end_id=1)
    files = read_token_files(spark, path)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in files.collect()}
    ids = {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert got == ids
    expected, start = set(), 0
    for i in sorted(ids):
        expected.add((i, start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes())))
        start += len(ids[i])
    assert {tuple(r) for r in token_positions(files).collect()} == expected


def test_documents_are_packed_once(small_docs, vocabularies, monkeypatch):
    """Finding the ranges reads the rows once more, so they must not hold packed bits yet."""
    frame, ranged = type(small_docs), []
    split = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda self, *by: ranged.append(self.columns) or split(self, *by))
    write_token_files(small_docs, f"{vocabularies}/word_bpe_49k.json", scratch_path(small_docs.sparkSession, "test-tokens"), end_id=1)
    assert ranged and not any("bits" in columns for columns in ranged)


def test_token_files_of_an_empty_table(spark, no_docs, vocabularies):
    path = write_token_files(no_docs, f"{vocabularies}/word_bpe_49k.json", scratch_path(spark, "test-tokens"), end_id=1)
    assert token_positions(read_token_files(spark, path)).count() == 0


@pytest.mark.parametrize("most", [5, 8, 30])
def test_code_lengths_are_optimal_within_the_limit(most):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 0, 233, 377, 610])
    bits = code_lengths(counts, most)
    used = counts > 0
    assert (bits[used] > 0).all() and not bits[~used].any() and bits.max() <= most
    assert np.sum(0.5 ** bits[used]) == 1
    if most == 30:  # no limit in effect: the cost of Huffman's own tree
        import heapq

        heap, cost = sorted(counts[used].tolist()), 0
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (bits * counts).sum() == cost


def test_blocks_decode_from_their_checkpoints():
    rng = np.random.default_rng(0)
    ids = np.minimum(rng.geometric(0.01, 9000) - 1, 499)
    book = CodeBook(code_lengths(np.bincount(ids, minlength=500), 12))
    offsets = np.array([0, 0, 1, 1025, 4097, 9000])
    streams, marks = book.pack(ids, offsets)
    assert book.unpack(streams, marks, np.diff(offsets)).tolist() == ids.tolist()
    # one document alone
    assert book.unpack(streams[3:4], marks[3:4], np.diff(offsets)[3:4]).tolist() == ids[1025:4097].tolist()


def test_every_letter_encodes_as_in_the_library(vocabularies, library):
    letters = [chr(c) for c in range(0x32400) if chr(c).isalpha()]
    texts = [*letters, "सड़क", "বড়", "one सड़क two"]
    offsets, ids = LibraryWords(f"{vocabularies}/word_bpe_49k.json").encode(pa.array(texts), 1)
    expected = [e.ids + [1] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
