"""Pigeonhole signatures for set similarity joins, based on Deng, Li, Wen and Feng (2015).

Sets are grouped into bands by size, and each band partitions the shingle hash space into its own
number of equal segments. Candidate pairs are generated in the band of the smaller set. If two sets
differ in at most H shingles, at least one of any H + 1 *tests* must pass. Each segment has two:

1. the sets have the same subset in that segment;
2. the subsets are the same after deleting at most one shingle from either.

Each set selects the tests whose signatures have the lowest estimated frequency, which avoids empty
segments and boilerplate. All sets rank matches in the same order: by estimated cost, whole subsets
before deletions, then by segment. Each indexes every signature up to the rank of its last test.
The lowest-ranked match of a similar pair is then within both limits, so both sets index it. This
holds for any cost estimate; a poor estimate only produces more candidates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from holdfast.llm.shingles import mix64
from holdfast.llm.tasks import offsets, concat_ranges, segment_sums

# Bit layout of a rank, from high to low: cost, deletion flag, segment number.
DELETION_BIT = 1 << 32
COST_SHIFT = 33
RANK_BITS = 40

# Spare tests let a set skip posting lists that turn out to be longer than estimated.
MIN_SPARE_TESTS = 3
TESTS_PER_SPARE = 24


class Postings(NamedTuple):
    """Inverted index entries, stored as parallel arrays."""

    row: np.ndarray
    """The set's row index in the batch."""
    band: np.ndarray
    signature: np.ndarray
    whole: np.ndarray
    """Whether the signature represents a whole subset rather than one with a deletion."""
    cost: np.ndarray
    stake: np.ndarray
    """Number of the set's tests that depend on this entry."""
    spare: np.ndarray
    """Number of tests the set can skip in this band."""


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size. Band b covers sizes from 2^(b - 1) to 2^b - 1."""
    return np.frexp(sizes)[1].astype(np.int64)


class SegmentedSets:
    """A batch of sets, each partitioned into segments for every band where it can have a match."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray, percent: int):
        min_band = _size_band(-(-sizes * percent // 100))
        band_counts = np.where(sizes > 0, _size_band(sizes) - min_band + 1, 0)
        # One entry per (set, band) pair; ``self.cut`` maps each segment back to its pair.
        self.row = np.repeat(np.arange(len(sizes)), band_counts)
        self.band = concat_ranges(min_band, band_counts)
        size, band_limit = sizes[self.row], 1 << self.band
        max_match_size = np.where(
            size < band_limit, size * 100 // percent, band_limit - 1
        )
        self.needed = (100 - percent) * (size + max_match_size) // (100 + percent) + 1
        self.segments = (100 - percent) * band_limit // percent + 1

        self.cut = np.repeat(np.arange(len(size)), self.segments)
        self.number = concat_ranges(np.zeros_like(size), self.segments)
        self.shingles = shingles[concat_ranges(offsets(sizes)[self.row], size)]
        # Segments are hash ranges, so the sorted shingles are already ordered by subset.
        segment_ids = (self.shingles >> 33).view(np.int64) * np.repeat(
            self.segments, size
        ) >> 31
        self.subset = np.repeat(offsets(self.segments)[:-1], size) + segment_ids

        # A signature is a sum of hashes, so deleting a shingle just subtracts its hash.
        self.signatures = mix64(
            (self.band[self.cut] << 32 | self.number).view(np.uint64)
        )
        np.add.at(self.signatures, self.subset, self.shingles)

    def allocate(self, costs: np.ndarray) -> Postings:
        """Select each set's tests and return the postings to index.

        ``costs`` is a lookup table keyed by the low bits of a signature: 0 if it is estimated to
        be rare, otherwise the logarithm of the number of sets that contain it.
        """
        deletions = self.signatures[self.subset] - self.shingles
        whole_cost, deletion_cost = (
            costs[signatures.view(np.int64) & (len(costs) - 1)].astype(np.int64)
            for signatures in (self.signatures, deletions)
        )
        max_cost = whole_cost.copy()
        np.maximum.at(max_cost, self.subset, deletion_cost)
        whole_rank = whole_cost << COST_SHIFT | self.number
        deletion_rank = max_cost << COST_SHIFT | DELETION_BIT | self.number

        n_zero_cost = segment_sums(whole_cost == 0, self.segments) + segment_sums(
            max_cost == 0, self.segments
        )
        spare = np.clip(
            n_zero_cost - self.needed,
            0,
            MIN_SPARE_TESTS + self.needed // TESTS_PER_SPARE,
        )
        group_prefix = self.cut << RANK_BITS
        ranked = np.sort(
            np.concatenate([group_prefix | whole_rank, group_prefix | deletion_rank])
        )
        last_test = ranked[2 * offsets(self.segments)[:-1] + self.needed + spare - 1]
        max_rank = (last_test & ((1 << RANK_BITS) - 1))[self.cut]

        test_counts = (whole_rank <= max_rank).astype(np.int64) + (
            deletion_rank <= max_rank
        )
        cost_limit = (max_rank - (DELETION_BIT | self.number)) >> COST_SHIFT
        whole_idx = np.flatnonzero(test_counts)
        deletion_idx = np.flatnonzero(deletion_cost <= cost_limit[self.subset])
        subset = np.concatenate([whole_idx, self.subset[deletion_idx]])
        is_whole = np.arange(len(subset)) < len(whole_idx)
        set_band_idx = self.cut[subset]
        return Postings(
            row=self.row[set_band_idx],
            band=self.band[set_band_idx],
            signature=np.concatenate(
                [self.signatures[whole_idx], deletions[deletion_idx]]
            ).view(np.int64),
            whole=is_whole,
            cost=np.concatenate([whole_cost[whole_idx], deletion_cost[deletion_idx]]),
            stake=np.where(is_whole, test_counts[subset], test_counts[subset] // 2),
            spare=spare[set_band_idx],
        )
