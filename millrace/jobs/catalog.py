"""Discover jobs and look up their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from millrace import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data``."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters[:2] == ["spark", "data"]:
                jobs_by_name[name] = function
    return jobs_by_name


def equivalent_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query for validating a job's result, or ``None`` if absent."""
    sql_file = resources.files(jobs) / "sql" / f"{job_name}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
