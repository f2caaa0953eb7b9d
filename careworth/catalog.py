"""Registry of named queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("careworth.plans", "careworth.streaming")
_query_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a CLI query under its function name."""
    _query_registry[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package_name in _PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_query_registry.items()))
