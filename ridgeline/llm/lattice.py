"""Probabilities of words under a piece vocabulary, over every way to cut them.

The pieces of a word form a lattice: its nodes are the places between bytes, its
edges the pieces that fit.  Forward recursion in log space adds up all paths, so
a word gets its whole probability and not only that of its best cut.  Bytes are
pieces as well; thus every word has a path.

The vocabulary is taken as it is.  Its order gives the pieces their first
weights, by Zipf's law, and expected counts over given words refine them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import slices

#: Pieces that the first weights count for beside the expected counts.
PRIOR = 200.0


class Vocabulary(NamedTuple):
    """``step[node, byte]`` leads through the pieces from node 0 (0: no way on),
    ``piece`` names the piece that ends in a node (-1: none), ``single`` the
    piece of each byte alone, ``prior`` holds the first weight of each piece."""

    step: np.ndarray
    piece: np.ndarray
    single: np.ndarray
    prior: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model; a blank stands for its word mark."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    used = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    used.sort(key=lambda i: (-model.get_score(i), i))
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in used]
    ways: list[dict[int, int]] = [{}]
    ends = {}
    for k, piece in enumerate(pieces):
        node = 0
        for byte in piece:
            if byte not in ways[node]:
                ways[node][byte] = len(ways)
                ways.append({})
            node = ways[node][byte]
        ends[node] = k
    # nodes that lead on come first, so the others need no row of the table
    order = sorted(range(len(ways)), key=lambda n: (not ways[n], n))
    place = {n: k for k, n in enumerate(order)}
    step = np.zeros((sum(map(bool, ways)), 256), np.int32)
    piece = np.full(len(ways), -1, np.int32)
    for node, on in enumerate(ways):
        for byte, to in on.items():
            step[place[node], byte] = place[to]
        piece[place[node]] = ends.get(node, -1)
    prior = 1 / np.arange(2.0, len(pieces) + 258)
    return Vocabulary(step, piece, np.arange(len(pieces), len(pieces) + 256, dtype=np.int32), prior / prior.sum())


class Lattice(NamedTuple):
    """Edges of all words, each from one node to another with a piece; word w
    has the nodes ``first[w]`` to ``last[w]``."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray


def lattice(words: pa.Array, vocabulary: Vocabulary) -> Lattice:
    """All pieces in all words; each word has a blank in front."""
    marked = b"".join(b" " + w for w in words.to_pylist())
    data = np.frombuffer(marked, np.uint8)
    sizes = np.fromiter((len(w) for w in words.to_pylist()), np.int64, len(words)) + 1
    close = np.repeat(np.cumsum(sizes), sizes)
    at = np.arange(len(data))
    found = [(at, at + 1, vocabulary.single[data])]
    node, length = np.zeros(len(data), np.int32), 0
    while len(at):
        node = vocabulary.step[node, data[at + length]]
        length += 1
        own = vocabulary.piece[node]
        hit = (node > 0) & (own >= 0)
        found.append((at[hit], at[hit] + length, own[hit]))
        on = (node > 0) & (node < len(vocabulary.step)) & (at + length < close[at])
        at, node = at[on], node[on]
    start, end, piece = (np.concatenate(x) for x in zip(*found))
    word = np.repeat(np.arange(len(sizes)), sizes)[start]  # a word has one node more than bytes
    last = np.cumsum(sizes + 1) - 1
    return Lattice(start + word, end + word, piece, last - sizes, last)


def path_sums(start: np.ndarray, end: np.ndarray, gain: np.ndarray, origin: np.ndarray, far: np.ndarray, n_nodes: int) -> np.ndarray:
    """Log sum over all paths from ``origin`` to each node.  ``far`` tells how
    far from its origin an edge ends; edges are taken in this order."""
    total = np.full(n_nodes, -np.inf)
    total[origin] = 0
    order = np.lexsort((end, far))
    start, end, gain, far = start[order], end[order], gain[order], far[order]
    groups = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    bounds = np.searchsorted(far[groups], np.arange(1, far[-1] + 2)).tolist() if len(far) else []
    sizes = np.diff(np.append(groups, len(end)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        first = groups[a]
        own = slice(first, first + int(sizes[a:b].sum()))
        paths, cuts = total[start[own]] + gain[own], groups[a:b] - first
        top = np.maximum.reduceat(paths, cuts)
        total[end[groups[a:b]]] = top + np.log(np.add.reduceat(np.exp(paths - np.repeat(top, sizes[a:b])), cuts))
    return total


def word_log_probabilities(words: pa.Array, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability; the last of ``weights`` (logs) is
    that of the end of a word."""
    if not len(words):
        return np.empty(0)
    net = lattice(words, vocabulary)
    far = net.end - np.repeat(net.first, net.last - net.first + 1)[net.end]
    return path_sums(net.start, net.end, weights[net.piece], net.first, far, int(net.last[-1]) + 1)[net.last] + weights[-1]


def expected_pieces(words: pa.Array, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``words``, over all paths by their share."""
    if not len(words):
        return np.zeros(len(vocabulary.prior))
    net = lattice(words, vocabulary)
    gain = weights[net.piece]
    sizes, n_nodes = net.last - net.first + 1, int(net.last[-1]) + 1
    first, last = np.repeat(net.first, sizes), np.repeat(net.last, sizes)
    ahead = path_sums(net.start, net.end, gain, net.first, net.end - first[net.end], n_nodes)
    back = path_sums(net.end, net.start, gain, net.last, last[net.start] - net.start, n_nodes)
    share = np.exp(ahead[net.start] + gain + back[net.end] - ahead[last[net.end]])
    return np.bincount(net.piece, share, len(vocabulary.prior))


def fit_weights(words: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> np.ndarray:
    """Log weights of the pieces and of the end of a word, from the distinct
    words in the only column.  The driver gets one number a piece."""
    spark = words.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    weights = np.log(np.append(vocabulary.prior * 0.7, 0.3))
    for _ in range(rounds):
        now = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, n = np.zeros(len(shared.value.prior)), 0
            for batch in slices(batches, 1 << 18):
                counts += expected_pieces(batch.column(0), shared.value, now.value)
                n += batch.num_rows
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], float(n)))], ["piece", "n"])

        sums = words.mapInArrow(run, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        counts = np.append(vocabulary.prior * PRIOR, 1.0)
        for r in sums:
            counts[r["piece"]] += r["n"]
        weights = np.log(counts / counts.sum())
    return weights
