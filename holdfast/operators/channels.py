"""Acquisition channel costs and return on marketing investment (ROMI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.rules import return_on_marketing
from holdfast.operators.lookups import join_lookups

# Channel metric columns that reports always include, mapped to their data types.
CHANNEL_METRIC_TYPES = {"users": "bigint", "avg_pltv": "double", "cac_kzt": "double"}


def _add_missing_metrics(channels: DataFrame) -> DataFrame:
    missing = {
        name: dtype
        for name, dtype in CHANNEL_METRIC_TYPES.items()
        if name not in channels.columns
    }
    return channels.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def with_romi(channels: DataFrame) -> DataFrame:
    """Add ``romi_pct`` unless it already exists; it is null if an input column is missing."""
    if "romi_pct" in channels.columns:
        return channels
    if {"avg_pltv", "cac_kzt"} <= set(channels.columns):
        return channels.withColumn(
            "romi_pct", return_on_marketing(channels.avg_pltv, channels.cac_kzt)
        )
    return channels.withColumn("romi_pct", F.lit(None).cast("double"))


def rank_channels(channels: DataFrame) -> DataFrame:
    """Rank named channels from a manually maintained sheet by descending ROMI, nulls last.

    Ties share a rank. Missing metric columns are null, and any extra columns are placed last.
    """
    metrics = _add_missing_metrics(with_romi(channels)).filter(F.col("channel") != "")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("romi_pct")))
    columns = dict.fromkeys(
        ["channel", *CHANNEL_METRIC_TYPES, "romi_pct", *channels.columns]
    )
    return metrics.select(rank.alias("rank"), *columns).orderBy("rank", "channel")


def compute_channel_economics(
    first_channels: DataFrame, pltv: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute user count, mean pLTV, CAC, net value and ROMI for each channel's acquired users.

    If a channel has multiple rows in ``channels``, its highest CAC is used.
    """
    costs = (
        _add_missing_metrics(channels)
        .groupBy("channel")
        .agg(F.max("cac_kzt").alias("cac_kzt"))
    )
    return with_romi(
        join_lookups(first_channels, pltv)
        .groupBy(F.col("acq_channel").alias("channel"))
        .agg(F.count("*").alias("users"), F.avg("pltv_predicted").alias("avg_pltv"))
        .join(costs, "channel", "left")
        .withColumn("net_value_per_user", F.col("avg_pltv") - F.col("cac_kzt"))
    )
