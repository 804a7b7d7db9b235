"""Tests for the command-line interface."""

import re
import shlex
from datetime import date
from pathlib import Path

import pytest

from holdfast import cli
from holdfast.jobs import JOBS
from tests.support import read_report


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_readme_commands_run_end_to_end(spark, tiny_source, tmp_path):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for command in re.findall(
        "^python -m holdfast (.*)", readme.replace("\\\n", ""), re.MULTILINE
    ):
        resolved = command.replace("/data/bank", tiny_source).replace(
            "/data/churn", str(tmp_path)
        )
        cli.main(shlex.split(resolved))

    quality_report = read_report(tmp_path / "overview" / "model_quality.csv")
    assert quality_report == read_report(tmp_path / "model" / "metrics.csv")
    changes_df = spark.read.parquet(
        str(tmp_path / "live" / "results" / "crm_segment_sync")
    )
    assert "update" in {row.operation for row in changes_df.collect()}
    assert read_report(tmp_path / "report" / "risk-55-value-70" / "overview.csv")[0][
        "f1"
    ]
