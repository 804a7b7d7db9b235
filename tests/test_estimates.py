"""Tests that approximate and sampled results stay within their documented error bounds."""

import pytest

from holdfast.plans import evaluation, profiling
from tests.support import expected, records


@pytest.fixture(params=["large_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, percentile, rank_error):
    assert estimate in values
    assert (values < estimate).sum() <= (percentile / 100 + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate).sum() >= (percentile / 100 - rank_error) * len(
        values
    ) - 1


def test_approx_feature_quantiles_are_within_rank_error(spark, source):
    numeric_features = expected("stored_numbers", source)
    rows = profiling.approx_feature_quantiles(spark, source).collect()
    assert len({(row.feature, row.percentile) for row in rows}) == 160
    for row in rows:
        values = numeric_features[row.feature].drop_null().to_numpy()
        assert row[3:] == (len(values), values.min(), values.max())
        assert_near_rank(row.estimate, values, row.percentile, 0.005)


def test_approx_auc_is_within_tolerance_for_every_run(spark, source):
    runs = [
        row
        for row in records(expected("auc_by_group", source))
        if row["dimension"] == "all"
    ]
    estimates = evaluation.approx_score_auc(spark, source).collect()
    assert {row.run_date: row[1:] for row in estimates} == {
        run["run_date"]: (
            run["users"],
            run["churned"],
            pytest.approx(run["auc_roc"], abs=0.002),
        )
        for run in runs
    }
