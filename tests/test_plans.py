"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.jobs import JOBS


@pytest.fixture
def plan_of(spark, tiny_source):
    """Yield a function that returns a job's physical plan.

    Automatic broadcast joins are disabled so the plan matches the one used for large tables.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)

    def get_physical_plan(job, source=tiny_source):
        return JOBS[job](spark, source)._jdf.queryExecution().executedPlan().toString()

    yield get_physical_plan
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("join_fanout_audit", 2),
        ("churn_by_channel", 4),
    ],
)
def test_relational_jobs_are_jvm_only_with_expected_shuffle_count(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("class_report", "EqualTo(run_date,2026-05-12)"),
        ("source_query_extract", "LessThanOrEqual(age,75)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job)


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    materialized_df = runtime.materialize(spark.range(10).withColumn("draw", F.rand()))
    lineage = materialized_df._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage and "ParallelCollectionRDD" not in lineage


def test_checkpoint_dir_falls_back_to_warehouse_dir(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert [runtime.shared_folder(spark)] == checkpoint_dirs
    assert checkpoint_dirs[0].startswith(spark.conf.get("spark.sql.warehouse.dir"))
