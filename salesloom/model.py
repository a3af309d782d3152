"""The star schema that reports and planning jobs read."""

from typing import Protocol

from pyspark.sql import DataFrame


class SalesModel(Protocol):
    """Fact and dimension tables with the warehouse's column names.

    Both a folder of source tables (``Dataset``) and a ``Warehouse`` implement this protocol, so every report runs
    on either. Each dimension has one row per key; facts may reference keys that are missing from a dimension.
    """

    sales: DataFrame
    budgets: DataFrame
    forecasts: DataFrame
    market: DataFrame
    products: DataFrame
    customers: DataFrame
    territories: DataFrame
    calendar: DataFrame
    versions: DataFrame
