"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

from tablewright.plans import (
    cleaning,
    enrichment,
    evaluation,
    exploration,
    features,
    loading,
    mortgages,
    pricing,
    rating_data,
    suggestions,
    training,
)
from tablewright.recipes import (
    joins,
    models,
    reading,
    rows,
    scalars,
    series,
    summaries,
    transforms,
)
from tablewright.streaming import housing, ratings

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    exploration,
    cleaning,
    enrichment,
    features,
    pricing,
    mortgages,
    rating_data,
    training,
    evaluation,
    suggestions,
    housing,
    ratings,
    reading,
    rows,
    joins,
    summaries,
    series,
    scalars,
    transforms,
    models,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs (the public functions it defines), keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return all jobs in the given modules, keyed by name."""
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_job_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it has no SQL equivalent."""
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )
