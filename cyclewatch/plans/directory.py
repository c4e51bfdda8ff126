"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.plans import (
    comparisons,
    cycles,
    dashboards,
    exports,
    ingestion,
    loading,
    modelling,
    reports,
    revisions,
    series,
    steps,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    ingestion,
    loading,
    exports,
    series,
    dashboards,
    reports,
    cycles,
    comparisons,
    revisions,
    modelling,
    streams,
    steps,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
