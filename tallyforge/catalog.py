"""Query catalog. A query is any public function in a package's `queries` module and takes (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "patents",
    "landscape",
    "tabular",
    "charts",
    "documents",
    "runs",
    "threads",
    "tools",
    "security",
    "memory",
    "workspaces",
    "packages",
    "evals",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's query functions, keyed by name."""
    module = import_module(f"tallyforge.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions from all packages, keyed by name."""
    return {
        name: function
        for package in PACKAGES
        for name, function in get_package_queries(package).items()
    }
