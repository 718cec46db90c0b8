"""Every query of the library by name. Each takes a session and the folder that holds the source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "bronze",
    "silver",
    "gold",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def discover_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's `queries` module."""
    module = import_module(f"tillhouse.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """The queries of all packages."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
