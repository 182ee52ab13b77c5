"""Predefined queries that run each job and analysis on the tables of one tracker site.

A query takes ``(spark, data_dir)``, uses the default settings, and returns a DataFrame. Any job
outputs are written to `backlog_gate.runs.job_folder`. To override the settings, call the job in
`backlog_gate.plans` or `backlog_gate.streaming` directly.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries
