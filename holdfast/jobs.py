"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.plans import (
    campaigns,
    evaluation,
    experiments,
    exploration,
    features,
    incremental,
    ingest,
    labelling,
    profiling,
    reporting,
    scoring,
    segmentation,
    training,
    weekly,
)
from holdfast.streaming import ingest as stream_ingest
from holdfast.streaming import monitoring as stream_monitoring
from holdfast.streaming import scoring as stream_scoring

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    profiling,
    labelling,
    features,
    incremental,
    training,
    scoring,
    evaluation,
    segmentation,
    reporting,
    campaigns,
    weekly,
    experiments,
    exploration,
    stream_ingest,
    stream_monitoring,
    stream_scoring,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
