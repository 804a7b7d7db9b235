"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The queries live in the ``sql`` directories next to the jobs, each named after what it computes.
Jobs never run them: they are minimal reference implementations that tests compare job output to.
``$name`` in a query is a placeholder for the result of the query with that name.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("holdfast.plans", "holdfast.streaming")


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((file for file in candidates if file.is_file()), None)


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return _find_sql_file(name) is not None


def load_sql_definition(name: str) -> str:
    """Load a query over views of the input tables, inlining its dependencies as subqueries."""
    file = _find_sql_file(name)
    if file is None:
        raise LookupError(f"No SQL definition of {name}")
    template = Template(file.read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"(\n{load_sql_definition(dep)})" for dep in template.get_identifiers()}
    )
