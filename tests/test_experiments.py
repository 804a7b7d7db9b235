"""Tests that arm assignment is stable and uplift is detected only where an effect exists."""

from datetime import date, datetime

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from holdfast.operators import experiments
from holdfast.plans.experiments import offer_enrolment, offer_uplift_experiment
from holdfast.runtime import create_small_df
from tests.support import records, write_tables


def test_recovers_simulated_treatment_effect(spark):
    segment = F.when(F.col("id") < 10_001, "responsive").otherwise("indifferent")
    users_df = spark.range(20_000).select(
        F.col("id").alias("user_id"), segment.alias("segment")
    )
    has_effect = (F.col("segment") == "responsive") & (F.col("arm") == "offer")
    churned = (F.col("user_id") % 100 < F.when(has_effect, 30).otherwise(40)).cast(
        "int"
    )
    outcomes_df = experiments.assign_arms(users_df, seed=42).withColumn(
        "churned", churned
    )

    indifferent, responsive = sorted(experiments.measure_uplift(outcomes_df).collect())

    assert (responsive.offer_users, responsive.control_users) == (5000, 5001)
    assert (
        responsive.is_significant
        and responsive.uplift_low < 0.1 < responsive.uplift_high
    )
    assert (
        not indifferent.is_significant
        and indifferent.uplift_low < 0 < indifferent.uplift_high
    )
    offer_user_ids = outcomes_df.where("arm = 'offer'").toPandas().user_id
    assert np.bincount(offer_user_ids // 2000) == pytest.approx(1000, abs=80)


def test_uplift_is_null_when_an_arm_is_empty(spark):
    df = create_small_df(
        spark, [("few", "offer", 1)], "segment string, arm string, churned int"
    )
    result = experiments.measure_uplift(df).first()
    assert (result.uplift, result.uplift_low, result.is_significant) == (
        None,
        None,
        False,
    )


def make_scored_tables(count, **features):
    users = [{"user_id": user_id} for user_id in range(count)]
    score = {"run_date": date(2026, 5, 12), "churn_prob": 0.9}
    return {
        "feature_store": [user | features for user in users],
        "risk_scores": [user | score for user in users],
    }


def test_sleeping_dogs_segment_is_enrolled_only_when_explicitly_eligible(
    spark, tmp_path
):
    counts = dict.fromkeys(
        ("evt_cnt_7d", "error_evt_7d", "tx_cnt_7d", "failed_tx_7d"), 5
    )
    source = write_tables(tmp_path, **make_scored_tables(3, **counts))
    assert offer_enrolment(spark, source).isEmpty()
    assert offer_enrolment(spark, source, eligible=["Sleeping Dogs"]).count() == 3


def experiment(last_load_date):
    offers = [
        (0, "control", date(2026, 5, 12)),
        (0, "control", date(2026, 5, 20)),
        (0, "offer", date(2026, 5, 13)),
        (0, "control", date(2026, 5, 13)),
        (1, "offer", date(2026, 5, 13)),
        (2, "control", date(2026, 5, 14)),
        (3, "control", date(2026, 5, 14)),
        (4, "offer", date(2026, 5, 15)),
        (5, "Offer", date(2026, 5, 13)),
        (None, "offer", date(2026, 5, 13)),
    ]
    activity_times = [
        datetime(2026, 6, 12, 23),
        datetime(2026, 6, 13),
        datetime(2026, 5, 13),
        None,
    ]
    return {
        "retention_offers": [
            {"offer_id": offer_id, "user_id": user_id, "arm": arm, "sent_on": sent_on}
            for offer_id, (user_id, arm, sent_on) in enumerate(offers)
        ]
        * 2,
        "followup_activity": [
            {
                "user_id": user_id,
                "activity_time": activity_time,
                "load_date": last_load_date,
            }
            for user_id, activity_time in enumerate(activity_times)
        ]
        * 2,
    }


def test_followup_starts_at_first_offer_and_assignments_persist(spark, tmp_path):
    tables = make_scored_tables(6) | experiment(date(2026, 6, 16))
    source = write_tables(tmp_path / "first", **tables)

    (result,) = offer_uplift_experiment(spark, source, output_dir=tmp_path).collect()

    assert result[:8] == ("Persuadables", 2, 1, 0.5, 2, 2, 1.0, 1)
    assert (result.uplift, result.followup_days) == (0.5, 30)
    tables["risk_scores"] = [row | {"churn_prob": 0.1} for row in tables["risk_scores"]]
    tables["retention_offers"] = [
        row | {"arm": "offer"} for row in tables["retention_offers"][:8]
    ]
    updated_source = write_tables(tmp_path / "changed", **tables)
    assert offer_uplift_experiment(
        spark, updated_source, output_dir=tmp_path
    ).collect() == [result]


def test_rejects_incomplete_followup_window(spark, tmp_path):
    source = write_tables(
        tmp_path, **make_scored_tables(6) | experiment(date(2026, 6, 14))
    )
    with pytest.raises(ValueError, match="No 30-day follow-up is settled"):
        offer_uplift_experiment(spark, source)


def test_sample_offers_show_significant_uplift_for_persuadables(spark, large_source):
    results = {
        row.segment: row
        for row in offer_uplift_experiment(spark, large_source).collect()
    }
    assert results["Persuadables"].is_significant and results["Persuadables"].uplift > 0
