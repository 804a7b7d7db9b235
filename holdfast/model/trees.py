"""Symmetric (oblivious) decision trees, evaluated on batches of users.

A symmetric tree uses the same split at every node of a level. The split outcomes form the bits of
a user's leaf index, so both predictions and Shapley values are lookups by leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# One array per feature, each with one entry per user.
Batch = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Split:
    """Split condition: ``feature == category`` if a category is set, else ``feature > border``."""

    feature: str
    border: float | None = None
    category: str | int | None = None

    def passes(self, batch: Batch) -> np.ndarray:
        """Return a boolean mask of the users that satisfy the split condition."""
        values = batch[self.feature]
        return (
            values > self.border if self.category is None else values == self.category
        )


def compute_leaf_indices(splits: Sequence[Split], batch: Batch) -> np.ndarray:
    """Return each user's leaf index: the sum of ``2**level`` over the splits they satisfy."""
    leaf_indices = np.zeros(len(next(iter(batch.values()))), np.uint16)
    for split in reversed(splits):
        leaf_indices += leaf_indices
        leaf_indices += split.passes(batch)
    return leaf_indices.astype(np.intp)


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree with one split per level (root first) and a value and training weight per leaf."""

    splits: tuple[Split, ...]
    leaf_values: np.ndarray
    leaf_weights: np.ndarray

    def expectations(self) -> np.ndarray:
        """Return expected outputs by ``[mask, leaf]``, conditioned on the levels in the bitmask.

        Other levels are marginalized by averaging both branches by their training weights.
        """
        leaves = np.arange(len(self.leaf_values))
        means = self.leaf_values[np.newaxis]
        weights = self.leaf_weights
        for level in reversed(range(len(self.splits))):
            left = leaves & ~(1 << level)
            right = leaves | (1 << level)
            totals = weights[left] + weights[right]
            p_right = np.divide(
                weights[right], totals, out=np.full(len(totals), 0.5), where=totals > 0
            )
            marginalized = means[:, left] + p_right * (means[:, right] - means[:, left])
            means = np.stack([marginalized, means], axis=1).reshape(-1, len(leaves))
            weights = totals
        return means

    def shapley_values(self) -> dict[str, np.ndarray]:
        """Return the exact per-leaf Shapley values of each feature in the tree."""
        level_masks: dict[str, int] = {}
        for level, split in enumerate(self.splits):
            level_masks[split.feature] = level_masks.get(split.feature, 0) | 1 << level
        coalitions = np.zeros(1, int)
        sizes = np.zeros(1, int)
        for mask in level_masks.values():
            coalitions = np.append(coalitions, coalitions | mask)
            sizes = np.append(sizes, sizes + 1)
        n_features = len(level_masks)
        weights = np.array(
            [
                1 / (n_features * math.comb(n_features - 1, size))
                for size in range(n_features)
            ]
        )

        means, values = self.expectations(), {}
        for feature, mask in level_masks.items():
            without_feature = (coalitions & mask) == 0
            contributions = (
                means[coalitions[without_feature] | mask]
                - means[coalitions[without_feature]]
            )
            values[feature] = (
                weights[sizes[without_feature], np.newaxis] * contributions
            ).sum(axis=0)
        return values


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees in boosting order, whose outputs sum to the log-odds of churn."""

    trees: tuple[Tree, ...]

    def _features(self, categorical: bool) -> list[str]:
        splits = (split for tree in self.trees for split in tree.splits)
        return sorted(
            {s.feature for s in splits if (s.category is not None) == categorical}
        )

    @property
    def numeric_features(self) -> list[str]:
        """Names of the features used in numeric threshold splits."""
        return self._features(categorical=False)

    @property
    def categorical_features(self) -> list[str]:
        """Names of the features used in categorical splits."""
        return self._features(categorical=True)

    @property
    def base_value(self) -> float:
        """The SHAP base value: expected log-odds with all features marginalized."""
        return math.fsum(tree.expectations()[0, 0] for tree in self.trees)

    def first(self, n_rounds: int) -> Ensemble:
        """Return the model truncated to its first ``n_rounds`` boosting rounds."""
        return Ensemble(self.trees[:n_rounds])

    def outputs(self, batch: Batch) -> Iterator[np.ndarray]:
        """Yield each tree's predictions for the batch."""
        return (
            tree.leaf_values[compute_leaf_indices(tree.splits, batch)]
            for tree in self.trees
        )

    def staged_log_odds(self, batch: Batch) -> Iterator[np.ndarray]:
        """Yield the cumulative log-odds for the batch after each boosting round."""
        return accumulate(self.outputs(batch))
