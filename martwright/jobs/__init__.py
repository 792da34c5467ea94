"""Built-in jobs for the shop tables.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that
write tables use a temporary warehouse and return the data read back from it.

Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds a DuckDB reference query, and
the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions of this package's public modules, keyed by name."""
    names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.startswith("_")
    )
    modules = [importlib.import_module(f"{__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference SQL, or ``None`` if it has none."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
