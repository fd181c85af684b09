"""The job registry and a common runner that executes any job with a source and an output directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinsift.storage import save_table

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("kinsift.plans", "kinsift.streaming")
_jobs: dict[str, Job] = {}
_file_jobs: set[Job] = set()


def job(function: Job) -> Job:
    """Register a function with signature `(spark, source, ...)` as a CLI job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def file_job(function: Job) -> Job:
    """Register a job whose source is a directory of files in a generic format instead of the input tables."""
    _file_jobs.add(function)
    return job(function)


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_table_jobs() -> dict[str, Job]:
    """Return the jobs that need only the input tables, excluding file jobs and those that require a saved index."""
    return {
        name: function
        for name, function in get_all_jobs().items()
        if "saved" not in inspect.signature(function).parameters
        and function not in _file_jobs
    }


def run_job(
    spark: SparkSession, function: Job, source: str, output: str, **options: object
) -> DataFrame:
    """Run a job and write its result to `output/result`, alongside any indexes, models and quarantine tables."""
    if "output" in inspect.signature(function).parameters:
        options["output"] = output
    return save_table(
        function(spark, source, **options), f"{output.rstrip('/')}/result"
    )
