"""Registry of the jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from placemill import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``jobs`` module, keyed by name.

    Each job takes a SparkSession and the input directory.
    """
    packages = [
        f"placemill.plans.{package.name}" for package in iter_modules(plans.__path__)
    ]
    modules = [
        import_module(f"{package}.jobs")
        for package in [*packages, "placemill.streaming"]
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
