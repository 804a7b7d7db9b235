"""Tests for model metrics and recalibration against their mathematical definitions."""

import numpy as np
import pytest

from holdfast.operators import calibration, metrics
from holdfast.plans import evaluation
from holdfast.runtime import create_small_df
from tests.support import pairwise_auc


def make_scored_df(spark, scores, labels):
    rows = zip(map(float, scores), map(int, labels))
    return create_small_df(
        spark, rows, "churn_prob double, churn_label int"
    ).repartition(3)


def make_score_cases():
    rng = np.random.default_rng(5)
    labels = rng.random(6000) < 0.3
    scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.2), 0, 1)
    return {
        "spread": (scores, labels),
        "a third tied": (np.where(rng.random(6000) < 1 / 3, 0.5, scores), labels),
        "crowded": (0.5 + scores * 1e-9, labels),
        "all tied": (np.full(6000, 0.4), labels),
        "four users": ([0.1, 0.5, 0.5, 0.9], [0, 0, 1, 1]),
        "one churner": (scores[:700], np.arange(700) == 3),
        "nobody churned": ([0.2, 0.7], [0, 0]),
    }


@pytest.mark.parametrize("name", make_score_cases())
def test_exact_and_estimated_auc_match_pairwise_auc(spark, name):
    scores, labels = make_score_cases()[name]
    expected_auc = pairwise_auc(scores, labels)

    exact = metrics.roc_auc(make_scored_df(spark, scores, labels)).first()
    estimate = metrics.estimate_auc(
        make_scored_df(spark, scores, labels), by=()
    ).first()

    assert exact[:2] == estimate[:2] == (len(scores), sum(labels))
    if expected_auc is None:
        assert exact.auc_roc is None and estimate.auc_roc is None
    else:
        assert exact.auc_roc == pytest.approx(expected_auc, abs=1e-12)
        assert estimate.auc_roc == pytest.approx(expected_auc, abs=0.002)


def test_precision_recall_and_f1_are_zero_without_predicted_churn(spark):
    result = metrics.binary_metrics(
        make_scored_df(spark, [0.1, 0.2], [0, 1]), 0.5
    ).first()
    assert result == (1.0, 0.0, 0.0, 0.0, 0, 0, 1, 1)


def assert_maximum_likelihood(calibrated_df):
    """Assert a zero gradient: residuals sum to 0, both unweighted and weighted by log-odds."""
    users = calibrated_df.toPandas()
    clipped = users.churn_prob.clip(0.001, 0.999)
    residuals = users.churn_label - users.calibrated_prob
    assert residuals.mean() == pytest.approx(0, abs=1e-10)
    assert (residuals * np.log(clipped / (1 - clipped))).mean() == pytest.approx(
        0, abs=1e-10
    )


@pytest.mark.parametrize("tables", ["small_source", "awkward_source"])
def test_recalibration_maximises_likelihood(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_maximum_likelihood(evaluation.score_recalibration(spark, source))


@pytest.mark.parametrize(
    ("scores", "labels"),
    [
        ([0.0] * 300 + [0.4999, 0.5001] + [1.0] * 300, [0] * 300 + [1, 0] + [1] * 300),
        ([0.9, 0.900001, 0.900002, 0.900003], [0, 1, 0, 1]),
        ([0.5] * 50 + [0.5, 0.5003, 0.5003, 1.0, 0.0], [0] * 50 + [1, 0, 1, 0, 1]),
    ],
    ids=["nearly separated", "nearly constant", "outliers"],
)
def test_recalibration_converges_on_ill_conditioned_scores(spark, scores, labels):
    assert_maximum_likelihood(
        calibration.recalibrate(make_scored_df(spark, [*scores, 0.5], [*labels, 1]))
    )


@pytest.mark.parametrize(
    ("scores", "labels"),
    [
        ([0.2, 0.7], [1, 1]),
        ([0.3, 0.3], [0, 1]),
        ([0.0, 0.0005], [1, 0]),
        ([0.2, 0.7], [1, 0]),
        ([0.2, 0.5, 0.5, 0.7], [0, 0, 1, 1]),
    ],
    ids=["one label", "constant", "constant once limited", "separated", "touching"],
)
def test_recalibration_is_null_without_finite_mle(spark, scores, labels):
    fitted_df = calibration.recalibrate(make_scored_df(spark, scores, labels))
    assert set(fitted_df.select("calibrated_prob", "intercept", "slope").collect()) == {
        (None,) * 3
    }
