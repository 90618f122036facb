"""Catalog of built-in banking queries. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = "customers fraud ingest operations plans profiling quality reports settlement streaming warehouse".split()


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"tallylake.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
