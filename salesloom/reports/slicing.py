"""Filter fact tables and join them to their related dimensions.

Filters and groupings on a dimension apply only to the fact tables related to it:

=========  =====  =====  ======
dimension  sales  plans  market
=========  =====  =====  ======
calendar   yes    yes    yes
brand      yes    yes    yes
product    yes    yes    no
territory  yes    yes    yes
customer   yes    no     no
=========  =====  =====  ======

A fact ignores unrelated dimensions: for example, a single channel is compared with the total budget.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import cost_of_goods, net_sales
from salesloom.model import SalesModel
from salesloom.operators.frames import sum_by
from salesloom.operators.joins import can_broadcast, lookup_join

CALENDAR = (
    "year",
    "quarter",
    "month_key",
    "month_start",
    "month_name",
    "fiscal_period",
    "is_closed",
)
BRAND = ("therapeutic_area", "brand_name")
PRODUCT = ("sku_code", "sku_name", "form_strength", "launch_date", "loe_date", "status")
TERRITORY = ("country", "region", "territory_code", "territory_name", "sales_rep")
CUSTOMER = ("channel", "city", "customer_code", "customer_name")
ATTRIBUTES = (*CALENDAR, *BRAND, *PRODUCT, *TERRITORY, *CUSTOMER)

# Maps an attribute name to its allowed values (exact match). Include ``None`` to keep nulls.
Filters = Mapping[str, Collection]


def filter_names(names: Iterable[str], allowed: Collection[str]) -> list[str]:
    return [name for name in names if name in allowed]


def apply_filters(
    df: DataFrame, filters: Filters, attributes: Collection[str]
) -> DataFrame:
    """Apply the ``filters`` on the given attributes and ignore the rest."""
    for name in filter_names(filters, attributes):
        condition = F.col(name).isin(
            [value for value in filters[name] if value is not None]
        )
        df = df.where(
            condition | F.col(name).isNull() if None in filters[name] else condition
        )
    return df


def get_distinct_brands(products_df: DataFrame) -> DataFrame:
    """Return one row per brand, using the first therapeutic area alphabetically if its products have several."""
    return products_df.groupBy("brand_name").agg(
        F.min("therapeutic_area").alias("therapeutic_area")
    )


class Slice:
    """A model's fact tables with ``filters`` applied and the ``by`` attributes joined in.

    Rows whose SKU, brand, customer or territory has no match in its dimension table are dropped. Calendar
    filters are passed as a list of ``months``, which is pushed down to the scans.
    """

    def __init__(
        self,
        model: SalesModel,
        by: Sequence[str],
        filters: Filters,
        months: Sequence[int] | None = None,
    ):
        self.model = model
        self.by = by
        self.filters = filters
        self.months = months

    def sales(self, measure_cols: Sequence[str]) -> DataFrame:
        """Return sales with the given additive measures. Lines with identical attributes may be pre-aggregated."""
        with_margin = "gross_margin_eur" in measure_cols
        required_cols = sorted(
            {*measure_cols, *(("units", "net_sales_eur") if with_margin else ())}
            - {"gross_margin_eur"}
        )
        lines_df = self._in_months(self.model.sales).withColumns(
            {"line_count": F.lit(1), "net_sales_eur": net_sales()}
        )
        with_customer_df = lookup_join(lines_df, self._customers, "customer_code")
        df = self._with_masters(
            with_customer_df,
            self._products,
            "sku_code",
            required_cols,
            filter_names(self.by, CUSTOMER),
        )
        if with_margin:
            df = df.withColumn(
                "gross_margin_eur", F.col("net_sales_eur") - cost_of_goods()
            )
        return df

    def plan(self, plan_df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
        """Return plan rows with the measures in ``column_mapping``, which maps measure names to source columns."""
        measure_exprs = (
            F.col(column).alias(name) for name, column in column_mapping.items()
        )
        selected_df = self._in_months(plan_df).select(
            "month_key", "sku_code", "territory_code", *measure_exprs
        )
        return self._with_masters(
            selected_df, self._products, "sku_code", list(column_mapping)
        )

    def market(self, measure_cols: Sequence[str]) -> DataFrame:
        return self._with_masters(
            self._in_months(self.model.market), self._brands, "brand_name", measure_cols
        )

    def members(
        self, dimension: Sequence[str], grouping: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the distinct members of the filtered product or customer dimension at the grain of ``grouping``.

        Also returns the names of the parent dimension (brand or territory) columns included in the result.
        """
        if dimension == PRODUCT:
            df = self._products
            parent_cols = filter_names(grouping, BRAND)
        else:
            df = self._customers
            parent_cols = filter_names(grouping, TERRITORY)
            if parent_cols or filter_names(self.filters, TERRITORY):
                df = lookup_join(df, self._territories, "territory_code")
        return (
            df.select(*parent_cols, *filter_names(grouping, dimension)).distinct(),
            parent_cols,
        )

    @cached_property
    def _products(self) -> DataFrame:
        return self._dimension(
            self.model.products, BRAND + PRODUCT, "sku_code", "cogs_per_unit_eur"
        )

    @cached_property
    def _brands(self) -> DataFrame:
        return self._dimension(
            get_distinct_brands(self.model.products), BRAND, "brand_name"
        )

    @cached_property
    def _customers(self) -> DataFrame:
        return self._dimension(
            self.model.customers, CUSTOMER, "customer_code", "territory_code"
        )

    @cached_property
    def _territories(self) -> DataFrame:
        return self._dimension(self.model.territories, TERRITORY, "territory_code")

    def _dimension(
        self, df: DataFrame, attributes: Sequence[str], *required_cols: str
    ) -> DataFrame:
        columns = dict.fromkeys([*required_cols, *filter_names(self.by, attributes)])
        return apply_filters(df, self.filters, attributes).select(*columns)

    def _with_masters(
        self,
        df: DataFrame,
        dimension_df: DataFrame,
        join_key: str,
        measure_cols: Sequence[str],
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to ``dimension_df`` (products or brands) and to the territory dimension."""
        group_cols = ["month_key", join_key, "territory_code", *extra_cols]
        # If the dimension can't be broadcast, pre-aggregate to reduce the data shuffled by the join.
        df = (
            df.select(*group_cols, *measure_cols)
            if can_broadcast(dimension_df)
            else sum_by(df, group_cols, measure_cols)
        )
        return lookup_join(
            lookup_join(df, dimension_df, join_key), self._territories, "territory_code"
        )

    def _in_months(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.months is None
            else df.where(F.col("month_key").isin(list(self.months)))
        )
