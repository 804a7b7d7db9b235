"""Tests that reports from stored results match source-based reports without reading the source."""

import pytest
from holdfast.plans import reporting


def test_missing_scored_users_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no scored users"):
        reporting.stored_results_report(spark, "nowhere", results_dir=tmp_path)
