"""Reports built from a run's stored results, without reading source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators import campaigns, segments
from holdfast.operators.metrics import HEADLINE_METRICS
from holdfast.operators.quality import union_all
from holdfast.plans import evaluation, outputs, segmentation
from holdfast.policy import POLICY_SEGMENTS
from holdfast.runtime import collect_bounded, materialize, run_concurrently
from holdfast.sources import Results, SourceLike

# (risk threshold in percent, value percentile) pairs: the default and a stricter alternative.
THRESHOLDS = ((40, 50), (55, 70))
LIST_SIZE = 200


def stored_results_report(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    results_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Sequence[Sequence[int]] = THRESHOLDS,
) -> DataFrame:
    """Re-segment a run's scored users and write the overview, model metrics and target lists.

    ``results_dir`` is the output directory of a training run. If it is given, the source is not
    read. Otherwise, the source's current scored users and their metrics are written first.
    """
    output = Results(spark, output_dir)
    if results_dir is None:
        results_dir = output.path()
        jobs = segmentation.scored_users_export, evaluation.score_metrics
        options = {"output_dir": results_dir, "settings": settings}
        run_concurrently(
            spark, [partial(job, spark, source, **options) for job in jobs]
        )
    return build_results_report(
        Results(spark, results_dir), output, thresholds, settings
    )


def build_results_report(
    run_results: Results,
    output: Results,
    thresholds: Sequence[Sequence[int]] = THRESHOLDS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return segment metrics for each threshold pair, along with the model metrics.

    For each pair, writes a ``risk-<percent>-value-<percentile>`` directory with the overview, the
    risk histogram and a target list for each segment in the policy. The model metric columns are
    null if no metrics were stored.

    Raises:
        FileNotFoundError: If there are no stored scored users.
    """
    users = outputs.read_scored_users(run_results)
    metrics_df = outputs.read_metrics(run_results)
    rows = (
        [] if metrics_df is None else collect_bounded(metrics_df, 1, "rows of metrics")
    )
    metric_cols = {
        name: F.lit(rows[0][name] if rows else None).cast("double")
        for name in HEADLINE_METRICS
    }

    def write_threshold_report(risk_pct: int, percentile: int) -> DataFrame:
        report_settings = replace(
            settings, risk_threshold=risk_pct / 100, value_percentile=percentile
        )
        segmented = segments.assign_segments(
            outputs.keep_stored_segment(users), report_settings
        )
        targets = materialize(
            campaigns.top_users(segmented, POLICY_SEGMENTS, LIST_SIZE)
        )
        report_dfs = {
            "overview.csv": segments.segment_kpis(segmented).withColumns(metric_cols),
            "risk_histogram.csv": segments.risk_histogram(segmented).orderBy(
                "segment", "bin"
            ),
            **outputs.target_lists(targets),
        }
        report_dir = f"risk-{risk_pct}-value-{percentile}"
        output.write_reports(
            {f"{report_dir}/{name}": df for name, df in report_dfs.items()}
        )
        return segments.segment_metrics(segmented).select(
            F.lit(risk_pct).alias("risk_pct"),
            F.lit(percentile).alias("value_percentile"),
            "*",
        )

    unique_pairs = dict.fromkeys(map(tuple, thresholds))
    reports = run_concurrently(
        run_results.spark,
        [partial(write_threshold_report, *pair) for pair in unique_pairs],
    )
    return union_all(reports).withColumns(metric_cols)
