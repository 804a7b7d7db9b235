"""Tests for gradient boosting, with synthetic users whose churn follows a known rule."""

import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from holdfast import BoostingParams
from holdfast.model import store
from holdfast.model.trees import Split

NUMERIC = ["signal", "noise", "constant"]
CATEGORICAL = ["gender"]
FAST_PARAMS = BoostingParams(max_rounds=12, depth=3, learning_rate=0.3)


def make_synthetic_users(count, seed):
    """Generate users whose churn probability depends only on ``signal`` and ``gender``."""
    rng = np.random.default_rng(seed)
    users = pd.DataFrame(
        {
            "user_id": np.arange(count),
            "signal": rng.integers(0, 10, count).astype(float),
            "noise": rng.integers(0, 10, count).astype(float),
            "constant": 5.0,
            "gender": rng.choice(["F", "M", ""], count),
        }
    )
    log_odds = 5.0 * (users.signal > 5) + 3.0 * (users.gender == "") - 4.0
    users["churn_label"] = (rng.logistic(size=count) < log_odds).astype("int32")
    return users.assign(weight=1.0 + users.churn_label)


TRAIN = make_synthetic_users(2000, seed=1)
HOLDOUT = make_synthetic_users(600, seed=2)


def as_batch(users):
    return {name: users[name].to_numpy() for name in users}


def dump_trees(model):
    return [
        (t.splits, t.leaf_values.tolist(), t.leaf_weights.tolist()) for t in model.trees
    ]


def test_read_model_rejects_too_many_trees(spark, tiny_source, monkeypatch):
    monkeypatch.setattr(store, "MAX_TREES", 10)
    with pytest.raises(ValueError, match="at most 10 trees"):
        store.read_model(spark.read.parquet(f"{tiny_source}/model_trees.parquet"))
