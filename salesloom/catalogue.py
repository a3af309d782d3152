"""Registry of named queries. Each takes a session and a directory of source tables and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesloom.loads import queries as loads
from salesloom.plans import queries as plans
from salesloom.quality import queries as quality
from salesloom.reports import queries as reports
from salesloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (quality, loads, plans, reports, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
