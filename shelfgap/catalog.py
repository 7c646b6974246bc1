"""Discover named queries: functions in each package's `queries` module that take a Spark session and a data folder."""

from collections.abc import Callable, Iterable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "silver",
    "priorities",
    "detectors",
    "alerts",
    "plans",
    "marts",
    "dashboard",
    "diagnostics",
    "models",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries in the library."""
    return discover_queries(f"shelfgap.{package}.queries" for package in PACKAGES)


def discover_queries(
    module_names: Iterable[str],
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
