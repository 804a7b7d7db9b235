"""Persistence for models and their scoring settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from holdfast.model.trees import Ensemble, Split, Tree
from holdfast.runtime import collect_bounded, create_small_df
from holdfast.sources import Results
from holdfast.sources.schemas import SCHEMAS

# This name lets a training run's output directory be read directly as a ``model_trees`` source.
MODEL_TABLE = "model_trees.parquet"
SETTINGS_FILE = "scoring_settings.json"

# The model is serialized with every task. At about 1 KB per tree, this caps it at roughly 20 MB.
MAX_TREES = 20_000

_SETTINGS_SCHEMA = (
    "numeric_features array<string>, categorical_features array<string>, "
    "all_features array<string>, categorical_positions array<int>, "
    "churn_threshold double, pltv_median double"
)


@dataclass(frozen=True)
class ScoringSettings:
    """Model metadata needed to reproduce the training run's scoring and segmentation."""

    numeric_features: list[str]
    categorical_features: list[str]
    all_features: list[str]
    categorical_positions: list[int]
    churn_threshold: float
    pltv_median: float | None

    @classmethod
    def of(
        cls,
        numeric: Sequence[str],
        categorical: Sequence[str],
        churn_threshold: float,
        pltv_median: float | None,
    ) -> ScoringSettings:
        """Build settings for a feature matrix with numeric features first, then categorical."""
        features = [*numeric, *categorical]
        positions = list(range(len(numeric), len(features)))
        return cls(
            [*numeric],
            [*categorical],
            features,
            positions,
            churn_threshold,
            pltv_median,
        )


def _parse_tree(row: Row) -> Tree:
    if not len(row.leaf_values) == len(row.leaf_weights) == 2 ** len(row.splits):
        raise ValueError(
            f"Tree {row.tree_id} needs a value and a weight for each of its leaves"
        )
    splits = tuple(Split(**split.asDict()) for split in row.splits)
    return Tree(
        splits, np.array(row.leaf_values, float), np.array(row.leaf_weights, float)
    )


def read_model(trees: DataFrame) -> Ensemble:
    """Build a model from a DataFrame with one row per tree, in any row order."""
    rows = collect_bounded(trees, MAX_TREES, "trees in a model")
    return Ensemble(tuple(map(_parse_tree, sorted(rows, key=lambda row: row.tree_id))))


def save_model(model: Ensemble, results: Results) -> None:
    """Save or overwrite the model. Splits store their category values, so it is self-contained."""
    rows = [
        (
            tree_id,
            [(split.feature, split.border, split.category) for split in tree.splits],
            tree.leaf_values.tolist(),
            tree.leaf_weights.tolist(),
        )
        for tree_id, tree in enumerate(model.trees, start=1)
    ]
    trees = create_small_df(results.spark, rows, SCHEMAS["model_trees"])
    results.write_table(trees.coalesce(1), MODEL_TABLE)


def load_model(results: Results) -> Ensemble:
    """Load the model written by ``save_model``."""
    if not results.is_complete(MODEL_TABLE):
        raise FileNotFoundError(f"There is no finished model in {results.path()}")
    return read_model(results.read_table(MODEL_TABLE, SCHEMAS["model_trees"]))


def save_settings(settings: ScoringSettings, results: Results) -> None:
    """Save scoring settings as a single JSON record, overwriting any existing settings."""
    settings_df = create_small_df(results.spark, [astuple(settings)], _SETTINGS_SCHEMA)
    settings_df.coalesce(1).write.mode("overwrite").json(results.reserve(SETTINGS_FILE))


def load_settings(results: Results) -> ScoringSettings:
    """Load the settings written by ``save_settings``."""
    reader = results.spark.read.schema(_SETTINGS_SCHEMA).option("mode", "FAILFAST")
    (record,) = reader.json(results.path(SETTINGS_FILE)).collect()
    return ScoringSettings(*record)
