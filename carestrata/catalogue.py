"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "plans",
    "incremental",
    "dimensions",
    "retention",
    "quality",
    "reports",
    "journeys",
    "identity",
    "estimates",
    "sharing",
    "learning",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession, an input directory and optional parameters."""
    modules = [import_module(f"carestrata.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
