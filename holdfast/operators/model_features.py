"""Build model inputs from the stored feature table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.functions import rules
from holdfast.operators.lookups import join_lookups
from holdfast.sources.schemas import require_columns


def derive_features(features: DataFrame, paid_channels: Collection[str]) -> DataFrame:
    """Add the nine derived features. ``features`` must include ``acq_channel``.

    A ratio is null if an input is null or its denominator is 0; imputation is left to the model.
    """
    return features.withColumns(
        {
            "tx_trend": rules.weekly_trend("tx_cnt"),
            "evt_trend": rules.weekly_trend("evt_cnt"),
            "vol_trend": rules.weekly_trend("tx_vol"),
            **rules.friction_rates(),
            "completed_evt_rate": rules.smoothed_rate("completed_evt_7d", "evt_cnt_7d"),
            "digital_ratio": rules.digital_ratio(),
            "product_depth": rules.product_depth(),
            "is_paid_channel": rules.is_paid_channel(
                F.col("acq_channel"), paid_channels
            ),
        }
    )


def enrich_features(
    features: DataFrame, first_channels: DataFrame, paid_channels: Collection[str]
) -> DataFrame:
    """Add the acquisition channel and derived features to a batch or streaming DataFrame."""
    return derive_features(join_lookups(features, first_channels), paid_channels)


def imputed_feature_columns(
    users: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> list[Column]:
    """Return columns that impute missing numeric values with 0 and categories with 'Unknown'.

    Raises:
        SchemaError: If ``users`` lacks any feature column. Lists all missing columns.
    """
    require_columns(users, [*numeric_cols, *categorical_cols], "model features")
    numeric_exprs = [
        f"coalesce(nanvl(double(`{name}`), 0D), 0D) AS `{name}`"
        for name in numeric_cols
    ]
    categorical_exprs = [
        f"coalesce(`{name}`, '{rules.UNKNOWN}') AS `{name}`"
        for name in categorical_cols
    ]
    return [F.expr(expr) for expr in numeric_exprs + categorical_exprs]


def build_training_matrix(
    labelled: DataFrame,
    churner_weight: float,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Select ``user_id``, the imputed features, ``churn_label`` and the class ``weight``."""
    weight = F.when(F.col("churn_label") == 1, float(churner_weight)).otherwise(1.0)
    return labelled.select(
        "user_id",
        *imputed_feature_columns(labelled, numeric_cols, categorical_cols),
        "churn_label",
        weight.alias("weight"),
    )
