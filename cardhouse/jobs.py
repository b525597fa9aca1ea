"""Batch job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardhouse import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions under `cardhouse.plans` that take `(spark, location, ...)`, keyed by name."""
    modules = (
        importlib.import_module(m.name)
        for m in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def get_job_description(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "location"] and not function.__name__.startswith(
        "_"
    )
