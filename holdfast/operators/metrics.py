"""Evaluation metrics for ``churn_prob`` against ``churn_label``. Churn is the positive class."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import flag, named, ratio_or_zero, explode_records
from holdfast.operators.ordering import rank_rows

HEADLINE_METRICS = ("auc_roc", "f1", "precision", "recall")


def predicted_label(threshold: float) -> Column:
    """Return 1 where the score is at or above the threshold, otherwise 0."""
    return flag(F.col("churn_prob") >= threshold)


def merge_score_ranges(
    range_counts: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge the partial AUC counts of adjacent score ranges into one row per group.

    Each row holds ``churned`` and ``active`` user counts and ``wins``, the number of concordant
    pairs, where a churned user scores above an active one. A range's churned users also form
    concordant pairs with all active users in lower ranges. Other count columns are summed.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_below = F.coalesce(F.sum("active").over(preceding_window), F.lit(0)).cast(
        "double"
    )
    count_cols = [name for name in range_counts.columns if name not in (*by, order_col)]
    return (
        range_counts.withColumn("wins", F.col("wins") + F.col("churned") * active_below)
        .groupBy(*by)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )


def auc_from_counts() -> Column:
    """Return AUC as the fraction of concordant pairs, or null if either class is empty."""
    pair_count = F.col("churned").cast("double") * F.col("active")
    return F.try_divide("wins", pair_count).alias("auc_roc")


def _aggregate_by_score(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_churned = F.col("churn_label") == 1
    return (
        scored.groupBy(*by, "churn_prob")
        .agg(
            F.count_if(is_churned).alias("churned"),
            F.count_if(~is_churned).alias("active"),
            *extra_aggs,
        )
        .withColumn("wins", F.col("churned") * (F.col("active") / 2))
    )


def _aggregate_auc_counts(
    scored: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate by score, range partition, then group, so no task processes a whole group."""
    score_counts = (
        _aggregate_by_score(scored, by, *extra_aggs)
        .repartitionByRange(*by, "churn_prob")
        .withColumn("score_range", F.spark_partition_id())
    )
    range_counts = merge_score_ranges(score_counts, [*by, "score_range"], "churn_prob")
    return merge_score_ranges(range_counts, by, "score_range")


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``users``, ``churned`` and exact ``auc_roc`` per group; tied pairs count as half."""
    user_count = (F.col("churned") + F.col("active")).alias("users")
    return _aggregate_auc_counts(scored, by).select(
        *by, user_count, "churned", auc_from_counts()
    )


def estimate_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance`` without shuffling or sorting the scores.

    Each class is represented by evenly spaced quantiles from a sketch. The error in its CDF is at
    most 0.35 times the tolerance, and the AUC error is bounded by the sum of the two CDF errors.
    """
    num_quantiles = math.ceil(2 / tolerance)
    probabilities_sql = ",".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )
    quantiles = F.percentile_approx(
        "churn_prob", F.expr(f"array({probabilities_sql})"), 5 * num_quantiles
    )
    class_quantiles = (
        scored.groupBy(*by, "churn_label")
        .agg(F.count("*").alias("class_size"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("point", "churn_prob"))
    )
    first_row_class_size = F.when(F.col("point") == 0, F.col("class_size"))
    score_counts = _aggregate_by_score(
        class_quantiles,
        by,
        F.sum(first_row_class_size).alias("users"),
        F.sum(first_row_class_size * F.col("churn_label")).alias("churned_users"),
    )
    return merge_score_ranges(score_counts, by, "churn_prob").select(
        *by, "users", F.col("churned_users").alias("churned"), auc_from_counts()
    )


def _confusion_count_aggs(threshold: float) -> dict[str, Column]:
    predicted_churn = F.col("churn_prob") >= threshold
    is_churned = F.col("churn_label") == 1
    return {
        "tp": F.count_if(predicted_churn & is_churned),
        "fp": F.count_if(predicted_churn & ~is_churned),
        "fn": F.count_if(~predicted_churn & is_churned),
        "tn": F.count_if(~predicted_churn & ~is_churned),
    }


def _precision_recall_f1(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(
    scored: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC, F1, precision, recall and confusion counts per group.

    F1, precision and recall are 0 when their denominator is zero.
    """
    confusion_aggs = _confusion_count_aggs(threshold)
    return (
        _aggregate_auc_counts(scored, by, *named(confusion_aggs))
        .select(*by, auc_from_counts(), *named(_precision_recall_f1()), *confusion_aggs)
        .select(*by, *HEADLINE_METRICS, *confusion_aggs)
    )


def threshold_sweep(scored: DataFrame, risk_percents: Sequence[int]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each threshold in one aggregation."""
    threshold_structs = [
        F.struct(
            F.lit(percent).alias("risk_pct"),
            *named(_confusion_count_aggs(percent / 100)),
        )
        for percent in risk_percents
    ]
    counts = scored.agg(F.array(*threshold_structs).alias("settings")).select(
        F.inline("settings")
    )
    return counts.withColumns(_precision_recall_f1())


def class_report(scored: DataFrame, threshold: float) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    active_metrics = _precision_recall_f1("tn", "fn", "fp")
    churned_metrics = _precision_recall_f1("tp", "fp", "fn")
    active_support = F.col("tn") + F.col("fp")
    churned_support = F.col("tp") + F.col("fn")
    total_support = active_support + churned_support
    accuracy = dict.fromkeys(active_metrics, F.lit(None).cast("double"))
    accuracy["f1"] = ratio_or_zero(F.col("tp") + F.col("tn"), total_support)
    macro_avg = {
        name: (active_metrics[name] + churned_metrics[name]) / 2
        for name in active_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            active_metrics[name] * active_support
            + churned_metrics[name] * churned_support,
            total_support,
        )
        for name in active_metrics
    }
    return scored.agg(*named(_confusion_count_aggs(threshold))).select(
        explode_records(
            [
                {"name": "Active", **active_metrics, "support": active_support},
                {"name": "Churned", **churned_metrics, "support": churned_support},
                {"name": "accuracy", **accuracy, "support": total_support},
                {"name": "macro avg", **macro_avg, "support": total_support},
                {"name": "weighted avg", **weighted_avg, "support": total_support},
            ]
        )
    )


def label_balance(labelled: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Compute class counts and churn rate, overall and for each ``split``."""

    def build_split_stats(name: str, in_split: Column) -> Column:
        user_count = F.count_if(in_split)
        churned_count = F.count_if(in_split & (F.col("churn_label") == 1))
        return F.struct(
            F.lit(name).alias("split"),
            user_count.alias("users"),
            (user_count - churned_count).alias("active"),
            churned_count.alias("churned"),
            F.try_divide(churned_count, user_count).alias("churn_rate"),
        )

    split_stats = [
        build_split_stats("all", F.lit(True)),
        *(build_split_stats(s, F.col("split") == s) for s in splits),
    ]
    return labelled.agg(F.array(*split_stats).alias("parts")).select(F.inline("parts"))


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed churn per score decile; decile 1 has the highest risk."""
    ranking = rank_rows(
        scored.select("user_id", "churn_prob", "churn_label"),
        [F.desc("churn_prob"), "user_id"],
    )
    decile = F.expr(f"10 * (rank - 1) div {max(ranking.size, 1)} + 1").cast("int")
    cumulative_window = Window.orderBy("decile")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churned = F.sum("churned").over(global_window)
    return (
        ranking.rows.groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("users"),
            F.sum("churn_label").alias("churned"),
            F.avg("churn_prob").alias("avg_churn_prob"),
            F.avg("churn_label").alias("churn_rate"),
        )
        .withColumns(
            {
                "lift": F.try_divide(F.col("churn_rate") * ranking.size, total_churned),
                "captured_share": F.try_divide(
                    F.sum("churned").over(cumulative_window), total_churned
                ),
            }
        )
    )
