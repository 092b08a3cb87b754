"""Registry of jobs that run on a directory of input tables.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also accept
``output_dir``, and jobs that write catalog tables accept ``database``. If omitted, output goes to
a new location in the shared scratch directory, so a trial run cannot overwrite existing data. Only
``warehouse_publish_star`` defaults to a persistent target, the database that dashboards read.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import wraps
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.scratch import staging_area

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plans", "quality", "reports", "models", "streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def writing_job(function: Job) -> Job:
    """Register a job that returns only its written output. Staged data is deleted on exit."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with staging_area(spark):
            return function(spark, *args, **kwargs)

    return job(wrapper)


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def job_summary(function: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def expected_sql(function: Job) -> str | None:
    """Return the DuckDB SQL for a job's expected result, or None if it has no SQL equivalent.

    The query is read from ``sql/<job name>.sql`` in the job's package. Each ``${package.name}``
    placeholder expands to the contents of ``<package>/sql/<name>.sql``.
    """
    return _load_sql(function.__module__.split(".")[1], function.__name__)


def _load_sql(package: str, name: str) -> str | None:
    path = files(f"{__package__}.{package}") / "sql" / f"{name}.sql"
    if not path.is_file():
        return None
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\.(\w+)\}", lambda match: _load_sql(*match.groups()).strip(), sql
    )
