"""Word shingles for batches of texts: hashed for candidate generation, exact for verification."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from holdfast.llm.tasks import offsets, concat_ranges

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words are hashed in 8-byte limbs; these masks keep the first 0 to 8 bytes of a limb.
LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(LIMB_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size
    has a single shingle of all its words. A text without words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class TokenizedTexts:
    """The lowercased words of a batch of texts, stored as offsets into a single buffer."""

    def __init__(self, texts: list[bytes]):
        self._buffer = b" ".join([b"", *texts, b" " * LIMB_BYTES]).lower()
        data = np.frombuffer(self._buffer, np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        # Alternating word start and end offsets.
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        text_starts = offsets(np.array([len(text) + 1 for text in texts])) + 1
        self.counts = np.diff(np.searchsorted(self._edges, text_starts)) // 2

    def hashed(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        limbs = np.ndarray(
            len(self._buffer) - LIMB_BYTES + 1, "<u8", self._buffer, strides=(1,)
        )

        def hash_limbs(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            values = limbs[starts] & LIMB_MASKS.take(remaining, mode="clip")
            return mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA)

        starts = self._edges[0::2]
        ends = self._edges[1::2]
        lengths = ends - starts
        hashes = hash_limbs(starts, lengths)
        long_words = np.flatnonzero(lengths > LIMB_BYTES)
        extra_limbs = (lengths[long_words] - 1) // LIMB_BYTES
        word_idx = np.repeat(long_words, extra_limbs)
        pos = starts[word_idx] + LIMB_BYTES * concat_ranges(
            np.ones_like(extra_limbs), extra_limbs
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(hash_limbs(pos, ends[word_idx] - pos) ^ hashes[word_idx]),
        )
        return hashes

    def literal(self) -> pa.Array:
        """Return the bytes of each word."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._buffer)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def _shingle_columns(
    words: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return sliding word windows as ``width`` columns, shingle row indices and per-text counts."""
    # Zero padding between texts completes the single shingle of a text shorter than ``width``.
    starts = offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, words.dtype)
    padded[concat_ranges(starts[:-1], lengths)] = words
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    columns = [padded[shift : shift + starts[-1]] for shift in range(width)]
    return columns, concat_ranges(starts[:-1], counts), counts


def _sort_and_deduplicate_runs(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run in place, then return the distinct values and distinct count of each run."""
    bounds = offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return values[is_first], counts - np.diff(
        np.searchsorted(np.flatnonzero(~is_first), bounds)
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = TokenizedTexts(texts.fill_null("").cast(pa.binary()).to_pylist())
    columns, shingle_rows, counts = _shingle_columns(
        words.hashed(), words.counts, width
    )
    window_hashes = columns[0].copy()
    for column in columns[1:]:
        window_hashes *= GOLDEN_GAMMA
        window_hashes += column
    return _sort_and_deduplicate_runs(mix64(window_hashes[shingle_rows]), counts)


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode values, returning 1-based codes and their exclusive upper bound."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64) + 1, len(encoded.dictionary) + 1


class ExactShingleSets:
    """Shingle sets encoded as collision-free integer IDs. Every text must contain a word."""

    def __init__(self, texts: list[bytes], width: int):
        text_to_index = {text: i for i, text in enumerate(dict.fromkeys(texts))}
        words = TokenizedTexts(list(text_to_index))
        word_ids, base = _factorize(words.literal())
        columns, shingle_rows, counts = _shingle_columns(word_ids, words.counts, width)
        # Pack word IDs as the digits of a shingle key, re-encoding keys before they can overflow.
        keys, bound = columns[0], base
        for column in columns[1:]:
            if bound * base >= 1 << 63:
                keys, bound = _factorize(pa.array(keys))
            keys, bound = keys * base + column, bound * base
        shingle_ids, bound = _factorize(pa.array(keys[shingle_rows]))
        self._members, sizes = _sort_and_deduplicate_runs(
            shingle_ids.astype(np.int32), counts
        )
        indices = [text_to_index[text] for text in texts]
        self._starts = offsets(sizes)[indices]
        self._sizes = sizes[indices]
        self._marked = np.zeros(bound, bool)

    def similar(self, probe: int, candidates: np.ndarray, percent: float) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe is at least ``percent``."""
        size = self._sizes[probe]
        sizes = self._sizes[candidates]
        size_mask = 100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)
        candidates = candidates[size_mask]
        sizes = sizes[size_mask]
        if not len(candidates):
            return candidates
        probe_shingles = self._members[self._starts[probe] :][:size]
        self._marked[probe_shingles] = True
        in_probe = self._marked.take(
            self._members.take(concat_ranges(self._starts[candidates], sizes))
        )
        self._marked[probe_shingles] = False
        overlap = np.add.reduceat(in_probe, offsets(sizes)[:-1], dtype=np.int64)
        return candidates[100 * overlap >= percent * (size + sizes - overlap)]


def merge_similar(
    texts: list[bytes],
    labels: np.ndarray,
    tiles: np.ndarray,
    similarity: JaccardSimilarity,
) -> np.ndarray:
    """Merge the labels of similar texts within each tile, keeping the smallest label.

    The texts must contain words and be sorted by tile. The comparison is exact. Texts that already
    share a label are not compared, so a cluster of near-duplicates costs about one comparison per
    member.
    """
    sets = ExactShingleSets(texts, similarity.words)
    labels = labels.copy()
    for probe, end in enumerate(np.searchsorted(tiles, tiles, "right").tolist()):
        candidates = (
            probe + 1 + np.flatnonzero(labels[probe + 1 : end] != labels[probe])
        )
        if len(candidates) and len(
            matches := sets.similar(probe, candidates, similarity.percent)
        ):
            merged = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, merged, kind="sort")] = merged.min()
    return labels
