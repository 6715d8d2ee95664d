"""Discover the ready-to-run queries in all packages and index them by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "metrics",
    "drilldowns",
    "ingest",
    "audits",
    "floor",
    "patrons",
    "sketches",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``queries`` modules whose required parameters are ``spark`` and ``location``."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"floortally.{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "location",
                ]:
                    queries[name] = function
    return queries
