"""Catalog of built-in jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in ``plans`` by name. Each takes a SparkSession and a data directory."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if not module_info.name.startswith("_") and not module_info.name.endswith(
            "_sql"
        ):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = function
    return jobs
