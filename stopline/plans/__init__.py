"""Named queries over a directory of input tables.

Each query is a function of (spark, data_dir) that returns a DataFrame. Queries that write output
use a new directory under spark.checkpoint.dir. Where a query can be expressed in plain SQL, the
adjacent NAME_SQL constant is an unoptimized DuckDB reference that the tests compare it against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stopline.plans import (
    cameras,
    dashboard,
    estimates,
    hotspots,
    incremental,
    ingest,
    maps,
    records,
    reports,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    records,
    reports,
    hotspots,
    trends,
    dashboard,
    maps,
    cameras,
    incremental,
    streams,
    estimates,
)


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
