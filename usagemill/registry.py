"""Registry for looking up usage queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QueryFn = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "adoption",
    "engagement",
    "estimates",
    "export",
    "learning",
    "plans",
    "quality",
    "retention",
    "sources",
    "subscriptions",
)


def discover_queries() -> dict[str, QueryFn]:
    """Return the public functions of each package's `queries` module, keyed by name.

    Each function takes a SparkSession and a source location.
    """
    modules = [import_module(f"usagemill.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
