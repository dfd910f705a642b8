"""Discover the built-in queries: the public functions of each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "tables",
    "plans",
    "streaming",
    "quality",
    "users",
    "engagement",
    "threads",
    "recommendations",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and the root path of a dump."""
    modules = [
        importlib.import_module(f"forumlake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
