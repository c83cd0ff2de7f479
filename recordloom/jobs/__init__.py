"""Runnable jobs.

Every job is a function that takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Inputs are
never modified. The ``.sql`` file named after a job is an independent reference implementation for DuckDB.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is any public function in this package's modules that returns a DataFrame."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Load the equivalent DuckDB query stored next to a job's module, or return None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
