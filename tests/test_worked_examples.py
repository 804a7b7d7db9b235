"""Small hand-computed cases that catch logic errors shared by a job and its reference SQL."""

import math
from datetime import date, datetime

import pytest

from holdfast.jobs import JOBS
from holdfast.operators.quality import join_fanout
from holdfast.runtime import create_small_df
from tests.support import close_to, records, write_tables


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def day(month_day):
    return date.fromisoformat(f"2026-{month_day}")


def at(month_day_time):
    return datetime.fromisoformat(f"2026-{month_day_time}")


def make_events(*pairs):
    """Build events with sequential IDs from (user ID, timestamp) pairs."""
    event_rows = (
        (event_id, user_id, ts and at(ts))
        for event_id, (user_id, ts) in enumerate(pairs)
    )
    return rows("event_id user_id event_timestamp", *event_rows)


def assert_rows(df, *expected_rows):
    """Assert that ``df``, sorted by all columns from left to right, matches the expected rows."""
    actual_rows = [tuple(row.values()) for row in records(df.orderBy(*df.columns))]
    assert actual_rows == [tuple(map(close_to, row)) for row in expected_rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_fanout_multiplies_across_lookup_joins(run):
    def make_users(*user_ids):
        return [{"user_id": user_id} for user_id in user_ids]

    audit_df = run(
        "join_fanout_audit",
        feature_store=make_users(1, 2, 3),
        app_events=make_users(1, 2, 4),
        pltv_predictions=make_users(1, 3, 3, None, None),
        user_segments=make_users(1, 1, 2),
        acquisition=make_users(1, 1, 1, 2, 2),
    )
    assert_rows(
        audit_df,
        (1, "pltv_predictions", 2, 1, 0, 2, True),
        (2, "user_segments", 2, 2, 1, 3, False),
        (3, "acquisition", 2, 2, 2, 8, False),
    )


def test_fanout_is_exact_beyond_64_bits(spark):
    counts_df = create_small_df(spark, [(10**7 + 1,) * 3], "a long, b long, c long")
    assert (
        join_fanout(counts_df, "abc").collect()[-1].raw_rows
        == 1_000_000_300_000_030_000_001
    )


def test_decile_lift_for_four_users_with_tied_scores(run):
    scores = {1: 0.9, 3: 0.5, 2: 0.5, 4: 0.1, 5: 1.0}
    score_rows = rows(
        "user_id churn_prob run_date", *((*row, day("05-12")) for row in scores.items())
    )
    events = make_events((1, "04-11 23:59"), (2, "04-12"), (3, "01-01"), (4, None))
    assert_rows(
        run("risk_decile_lift", risk_scores=score_rows, app_events=events),
        (1, 1, 1, 0.9, 1.0, 2.0, 0.5),
        (3, 1, 0, 0.5, 0.0, 0.0, 0.5),
        (6, 1, 1, 0.5, 1.0, 2.0, 1.0),
        (8, 1, 0, 0.1, 0.0, 0.0, 1.0),
    )


# Seven users with a median predicted LTV of 50. Users 1 to 3 are Persuadables: user 1 does not
# exceed the risk threshold, and user 2 does not exceed the error limit. Users 4 to 7 are a Sure
# Thing, a Sleeping Dog, a Lost Cause and a stable low-value user, respectively.
SEGMENTATION_TABLES = {
    "feature_store": rows(
        "user_id evt_cnt_7d error_evt_7d tx_cnt_7d failed_tx_7d tx_vol_14d",
        (1, 9, 4, 9, 4, 80.01),
        (2, 9, 3, 9, 4, 100.0),
        (3, None, 4, 9, 4, math.nan),
        (4, 9, 4, 9, 4, 1.0),
        (5, 9, 4, 9, 4, 1.0),
        (6, 0, 0, 0, 0, 1.0),
        (7, 0, 0, 0, 0, 1.0),
    ),
    "risk_scores": [
        {"user_id": user_id, "churn_prob": churn_prob, "run_date": day("05-12")}
        for user_id, churn_prob in enumerate(
            (0.4, 0.9, 0.6, 0.39, 0.41, 0.7, 0.1), start=1
        )
    ],
    "pltv_predictions": rows(
        "user_id pltv_predicted",
        *zip((1, 1, 2, 3, 4, 5, 6), (50.0, 5.0, 50.0, 90.0, 70.0, 20.0, math.nan)),
    ),
}


def test_funds_offer_that_exactly_exhausts_budget(run):
    assert_rows(
        run("retention_budget_allocation", **SEGMENTATION_TABLES),
        (1, 2, 50.0, 5, 5, True),
        (2, 3, 50.0, 5, 10, False),
        (3, 1, 90.0, 0, 0, True),
    )


def test_contact_due_dates_depend_on_segment(run):
    last_active = {
        1: "04-28 23:00",
        2: "04-29",
        3: None,
        4: "01-01",
        5: "01-01",
        6: "04-01",
        7: "01-01",
    }
    assert_rows(
        run(
            "contact_schedule",
            **SEGMENTATION_TABLES,
            app_events=make_events(*last_active.items()),
        ),
        (1, "Persuadables", 50.0, day("04-28"), "Push + In-App", day("05-12"), True),
        (2, "Persuadables", 50.0, day("04-29"), "Push + In-App", day("05-13"), False),
        (4, "Sure Things", 70.0, day("01-01"), "In-App only", day("05-12"), True),
        (6, "Lost Causes", 0.0, day("04-01"), "Email", day("05-16"), False),
    )


def test_upsell_excludes_previously_owned_products(run):
    owned = rows(
        "user_id product_type",
        (4, "media"),
        (4, "media"),
        (4, "tickets"),
        (4, "Flights"),
    )
    offers_df = run("upsell_candidates", **SEGMENTATION_TABLES, user_products=owned)
    assert_rows(offers_df, (4, "flights", 2, 70.0), (4, "groceries", 2, 70.0))


def test_hotspots_rank_by_frustrated_users_then_by_name(run):
    events = rows(
        "event_id user_id event_type status",
        (1, 5, "transfer", "error"),
        (1, 5, "transfer", "error"),
        (2, 5, "transfer", "error"),
        (3, None, "transfer", "completed"),
        (4, 1, "login", "error"),
        (5, 5, "Login", "Error"),
        (6, 2, None, "error"),
    )
    assert_rows(
        run("error_hotspots", **SEGMENTATION_TABLES, app_events=events),
        (1, "transfer", 3, 2, 2 / 3, 2, 1),
        (2, "Login", 1, 0, 0.0, 0, 0),
        (3, "login", 1, 1, 1.0, 0, 0),
        (4, None, 1, 1, 1.0, 0, 0),
    )
