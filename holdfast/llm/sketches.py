"""Parity sketches for pruning dissimilar pairs of sets (Sandes, Teodoro and Melo, 2017).

Each element of a set flips one bit of its sketch. Shared elements flip the same bits, so the
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
difference. Similar pairs are therefore never pruned. At a threshold of 80%, a sketch takes one or
two bits per shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from holdfast.llm.tasks import offsets

WORD_BITS = 64
# Sketch bits allocated per element in which two similar sets may differ.
BITS_PER_DIFFERENCE = 4


def sketch_sets(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> pa.Array:
    """Build a sketch for each of the concatenated hash sets. Sketch lengths are powers of two."""
    min_bits = np.maximum(
        BITS_PER_DIFFERENCE * sizes * (100 - percent) // percent, WORD_BITS
    )
    bits = 1 << np.frexp(min_bits - 1)[1].astype(np.int64)
    bounds = offsets(bits)
    bit_idx = np.repeat(bounds[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(bits - 1, sizes)
    )
    parities = np.packbits(
        np.bincount(bit_idx, minlength=bounds[-1]).astype(np.uint8) & 1
    )
    buffers = [
        None,
        pa.py_buffer((bounds // 8).astype(np.int32)),
        pa.py_buffer(parities),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _fold_sketches(sketches: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold sketches to ``n_words`` words, equivalent to sketching the sets at that length."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, n_words), axis=1)


class Sketches:
    """A collection of parity sketches, stored as one matrix per sketch length."""

    def __init__(self, sketches: list[bytes], sizes: np.ndarray):
        self._sizes = sizes
        self._places = np.zeros(len(sizes), np.int64)
        self._words = np.array([8 * len(sketch) // WORD_BITS for sketch in sketches])
        self._matrices = {}
        for n_words in set(self._words.tolist()):
            rows = np.flatnonzero(self._words == n_words)
            buffer = b"".join(sketches[row] for row in rows)
            self._matrices[n_words] = np.frombuffer(buffer, np.uint64).reshape(
                -1, n_words
            )
            self._places[rows] = np.arange(len(rows))

    def maybe_similar(
        self, probe: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return all candidates similar to the probe, plus a few near-threshold false positives."""
        size = self._sizes[probe]
        sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
        ]
        probe_sketch = self._matrices[self._words[probe]][
            self._places[probe], np.newaxis
        ]
        lengths = self._words[candidates]
        distances = np.zeros(len(candidates), np.int64)
        for n_words in set(lengths.tolist()):
            mask = lengths == n_words
            width = min(n_words, probe_sketch.size)
            folded = _fold_sketches(
                self._matrices[n_words][self._places[candidates[mask]]], width
            )
            distances[mask] = np.bitwise_count(
                folded ^ _fold_sketches(probe_sketch, width)
            ).sum(axis=1)
        max_distances = (
            (100 - percent) * (size + self._sizes[candidates]) // (100 + percent)
        )
        return candidates[distances <= max_distances]


def find_candidate_clusters(
    sketches: Sketches, labels: np.ndarray, tiles: np.ndarray, percent: int
) -> np.ndarray:
    """Return the index of the first row in each row's cluster. Rows must be sorted by tile.

    Two similar sets in the same tile with different labels always end up in the same cluster.
    """
    clusters = np.arange(len(labels))
    for probe, end in enumerate(np.searchsorted(tiles, tiles, "right").tolist()):
        remaining = slice(probe + 1, end)
        unmerged = (labels[remaining] != labels[probe]) & (
            clusters[remaining] != clusters[probe]
        )
        candidates = probe + 1 + np.flatnonzero(unmerged)
        if len(candidates) and len(
            matches := sketches.maybe_similar(probe, candidates, percent)
        ):
            merged = np.append(clusters[matches], clusters[probe])
            clusters[np.isin(clusters, merged, kind="sort")] = merged.min()
    return clusters
