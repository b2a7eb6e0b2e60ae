"""Built-in queries, each taking a SparkSession and a directory of Parquet tables.

Queries that persist output write to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds the DuckDB SQL reference implementations that the tests compare its sibling module against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "jobs",
    "storage",
    "quality",
    "features",
    "models",
    "evaluation",
    "drift",
    "monitoring",
    "streams",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
