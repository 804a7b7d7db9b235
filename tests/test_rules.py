"""Boundary tests for the business rules, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from holdfast import BoostingParams, Settings
from holdfast.functions import rules
from holdfast.functions.values import round_half_even
from holdfast.operators import channels, lookups, segments
from holdfast.runtime import create_small_df


def evaluate_expression(spark, expression, schema, *rows):
    return [
        value
        for (value,) in create_small_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_action_segment_uses_first_matching_rule(spark):
    cases = {
        (0.41, 500.0, 0.31, 0.31): "Sleeping Dogs",
        (0.41, 0.0, 0.31, 0.31): "Sleeping Dogs",
        (0.40, 100.0, 0.9, 0.9): "Persuadables",
        (0.90, 99.0, 0.3, 0.9): "Lost Causes",
        (0.90, 100.0, None, 0.9): "Persuadables",
        (0.90, 100.0, float("nan"), 0.9): "Persuadables",
        (0.39, 100.0, 0.9, 0.9): "Sure Things",
        (0.39, 0.0, 0.0, 0.0): "Low Value Stable",
    }
    segment = rules.action_segment(rules.has_friction(0.3), 0.4, F.lit(100.0))
    columns = ("churn_prob", "pltv_predicted", "error_evt_rate", "failed_tx_rate")
    schema = ", ".join(f"{name} double" for name in columns)
    assert evaluate_expression(spark, segment, schema, *cases) == list(cases.values())


def test_null_pltv_counts_as_zero_in_value_threshold(spark):
    rows = [(1, 0.9, None), (2, 0.9, None), (3, 0.9, 50.0)]
    df = create_small_df(
        spark, rows, "user_id long, churn_prob double, pltv_predicted double"
    )
    segmented = segments.assign_segments(df, Settings()).collect()
    assert {(row.value_cut, row.uplift_segment) for row in segmented} == {
        (0.0, "Persuadables")
    }


def test_weekly_trend_is_null_when_undefined(spark):
    rows = [(4.0, 4.0), (2.0, 4.0), (0.0, 0.0), (None, 4.0), (1.0, 0.5)]
    trends = evaluate_expression(
        spark, rules.weekly_trend("x"), "x_7d double, x_14d double", *rows
    )
    assert trends == [8.0, 0.8, 0.0, None, None]


def test_rounds_half_to_even(spark):
    rounded = evaluate_expression(
        spark, round_half_even(F.col("x"), 3), "x double", (0.0625,), (0.1875,)
    )
    assert rounded == [0.062, 0.188]


def test_romi_is_null_unless_cost_is_positive(spark):
    rows = [(150.0, 100.0), (None, 100.0), (150.0, 0.0), (150.0, None), (150.0, -1.0)]
    romi = rules.return_on_marketing(F.col("value"), F.col("cost"))
    actual = evaluate_expression(spark, romi, "value double, cost double", *rows)
    assert actual == [50.0, -100.0, None, None, None]


def test_rank_channels_preserves_supplied_romi_and_allows_missing_columns(spark):
    rows = [("a", 150.0, 100.0, 1.0), ("b", 10.0, 100.0, 2.0)]
    schema = "channel string, avg_pltv double, cac_kzt double, romi_pct double"
    channels_df = create_small_df(spark, rows, schema)

    with_romi_df = channels.rank_channels(channels_df).select(
        "rank", "channel", "romi_pct"
    )
    cost_only_df = channels.rank_channels(channels_df.select("channel", "cac_kzt"))

    assert with_romi_df.collect() == [(1, "b", 2.0), (2, "a", 1.0)]
    assert cost_only_df.collect() == [
        (1, name, None, None, 100.0, None) for name in "ab"
    ]


def test_duplicate_lookup_key_raises_row_count_error(spark):
    users_df = create_small_df(spark, [(1,), (2,)], "user_id long")
    lookup_df = create_small_df(
        spark, [(1, 5.0), (1, 9.0)], "user_id long, pltv_predicted double"
    )
    with pytest.raises(lookups.RowCountError, match="2 rows into 3"):
        lookups.join_lookups_checked(users_df, lookup_df)


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        (Settings, "risk_threshold", 0.95),
        (Settings, "value_percentile", 5),
        (BoostingParams, "depth", 9),
        (BoostingParams, "max_bins", 300),
        (BoostingParams, "l2", 0),
    ],
)
def test_rejects_out_of_range_settings(kind, name, value):
    with pytest.raises(ValueError, match=name):
        kind(**{name: value})
