"""Predefined jobs and reports. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Queries that write tables also take a warehouse ``location``. If it is omitted, they use an
empty, temporary warehouse in the cluster's shared folder. The ``sql`` folder contains reference SQL
for most queries, which the tests use to verify their results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
