"""All jobs and reports, exposed as functions that take a SparkSession and a folder of input tables.

Queries that write output create a new folder under ``spark.checkpoint.dir`` on each call. To set the output location
or resume a run, use the jobs in ``slotwise.plans`` and ``slotwise.streaming`` directly.

Where a result can be expressed in plain SQL, the function is followed by a constant holding an unoptimized DuckDB
reference query. The tests compare the function's output against that query.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loads",
    "formats",
    "quality",
    "deliveries",
    "metrics",
    "stations",
    "streams",
    "learned",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
