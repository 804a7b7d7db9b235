"""The command line: list the jobs, or run one of them."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import SparkSession

from holdfast.config import BoostingParams, Settings
from holdfast.jobs import JOBS, Job
from holdfast.session import build_session
from holdfast.sources import CatalogSource, FolderSource, JdbcSource, Results, Source

CATALOG_PREFIX = "catalog:"


def _assignment(text: str) -> tuple[str, object]:
    """``NAME=VALUE``, where the value is read as TOML if it can be and as text otherwise."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Churn and retention analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet tables, catalog:DATABASE or a JDBC URL",
    )
    run.add_argument(
        "--source-config",
        type=Path,
        help="a TOML file with the source's login and own names",
    )
    run.add_argument(
        "--overlay",
        action="append",
        default=[],
        metavar="FOLDER",
        help="an earlier job's output, whose tables take precedence; the first given comes first",
    )
    run.add_argument(
        "--output", help="the folder for the job's files and for results/JOB"
    )
    run.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a business rule, a training parameter or an option of the job",
    )
    return parser


def build_job_options(job: Job, values: Mapping[str, object]) -> dict[str, object]:
    """The keyword arguments of a job, with rules and training parameters put into its settings."""
    parameters = inspect.signature(job).parameters
    options = dict(values)

    def take(kind: type) -> dict[str, object]:
        return {f.name: options.pop(f.name) for f in fields(kind) if f.name in options}

    if "settings" in parameters:
        settings = replace(parameters["settings"].default, **take(Settings))
        boosting = replace(settings.boosting, **take(BoostingParams))
        options["settings"] = replace(settings, boosting=boosting)
    unknown = sorted(options.keys() - parameters.keys())
    if unknown:
        raise ValueError(f"{job.__name__} has no setting {', '.join(unknown)}")
    return options


def _open(spark: SparkSession, location: str, config: Path | None) -> Source:
    options = tomllib.loads(config.read_text(encoding="utf-8")) if config else {}
    if location.startswith("jdbc:"):
        return JdbcSource(spark, location, **options)
    if location.startswith(CATALOG_PREFIX):
        return CatalogSource(spark, location.removeprefix(CATALOG_PREFIX), **options)
    return FolderSource(spark, location, **options)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line."""
    parser = _build_parser()
    given = parser.parse_args(arguments)
    if given.command == "list":
        for name, job in JOBS.items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[given.job]
    try:
        options = build_job_options(job, dict(given.set))
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = given.output

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session(f"holdfast {given.job}")
    layers = [*given.overlay, _open(spark, given.source, given.source_config)]
    result = job(spark, layers, **options)
    if given.output:
        result = Results(spark, given.output).write_table(
            result, f"results/{given.job}"
        )
    result.show(truncate=40)
