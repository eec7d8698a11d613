"""Finding the jobs by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

JOB_MODULES = (
    "natalis.plans.loading.jobs",
    "natalis.plans.quality.jobs",
    "natalis.plans.reports.jobs",
    "natalis.plans.analytics.jobs",
    "natalis.plans.models.jobs",
    "natalis.streaming.jobs",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the job modules; each takes a session and a folder of tables."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(import_module(module)).items()
        if isfunction(job) and job.__module__ == module and not name.startswith("_")
    }
