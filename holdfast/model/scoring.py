"""Batch and streaming user scoring. The model is serialized with tasks, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import sigmoid
from holdfast.model.trees import Batch, Ensemble
from holdfast.operators.model_features import imputed_feature_columns


def to_feature_batch(
    names: Iterable[str], columns: Iterable[pa.Array | pa.ChunkedArray]
) -> Batch:
    """Convert Arrow columns to NumPy arrays keyed by feature name."""
    return {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(names, columns)
    }


def model_inputs(model: Ensemble, users: DataFrame) -> list[Column]:
    """Return the imputed feature columns the model splits on; raise if ``users`` lacks any."""
    return imputed_feature_columns(
        users, model.numeric_features, model.categorical_features
    )


def apply_batch_udf(
    batch_fn: Callable[[Batch, int], pa.Array],
    result_type: str,
    inputs: Sequence[Column],
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF, passing it each input batch and its row count."""

    def process_batch(users: pa.Array) -> pa.Array:
        return batch_fn(to_feature_batch(users.type.names, users.flatten()), len(users))

    # The literal column preserves the batch length even if the model uses no features.
    return F.arrow_udf(process_batch, result_type)(
        F.struct(*inputs, F.lit(True).alias("_user"))
    )


def score_users(model: Ensemble, users: DataFrame) -> DataFrame:
    """Add ``log_odds`` and ``churn_prob``. Missing values are imputed in the model inputs only."""

    def predict_log_odds(batch: Batch, n_rows: int) -> pa.Array:
        return pa.array(sum(model.outputs(batch), np.zeros(n_rows)))

    scored = users.withColumn(
        "log_odds",
        apply_batch_udf(predict_log_odds, "double", model_inputs(model, users)),
    )
    return scored.withColumn("churn_prob", sigmoid(F.col("log_odds")))
