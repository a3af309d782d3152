"""Rolling forecasts: a new version freezes actuals up to a cutoff and copies later months from its source."""

from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.errors import InputRejectedError, SnapshotExistsError, VersionExistsError
from salesloom.functions.dates import MONTH_KEY_YEAR_STEP
from salesloom.functions.money import total_or_zero
from salesloom.functions.text import BUDGET_PREFIX
from salesloom.model import SalesModel
from salesloom.operators.calendar import is_closed, last_closed_month, list_months
from salesloom.operators.frames import create_literal_df
from salesloom.operators.joins import join_attributes, join_null_safe
from salesloom.plans.versions import (
    FORECAST_TYPE,
    tag_source_sheet,
    latest_forecast,
    filter_versions,
)
from salesloom.reports.views import actuals_at_plan_grain
from salesloom.schemas import BIGINT, DIM_VERSION, FORECAST_SHEET, PLAN_CELL, SNAPSHOT
from salesloom.sources.warehouse import Warehouse

# Maps each version name to its last month of actuals; ``None`` means no months are frozen.
Cutoffs = Mapping[str, int | None]


def freeze_actuals(source: DataFrame, model: SalesModel, cutoffs: Cutoffs) -> DataFrame:
    """Copy the ``source`` rows for each new version, replacing plan values with actuals up to its cutoff.

    Frozen plan cells without sales are set to 0. Only the source's cells are kept, so unplanned sales
    are excluded. Sales are read only for the source's frozen months.
    """
    max_cutoff = max(
        (month for month in cutoffs.values() if month is not None), default=None
    )
    first_plan_month = source.agg(F.min("month_key")).scalar()
    sales = model.sales.where(
        F.col("month_key").between(first_plan_month, F.lit(max_cutoff))
    )
    actuals = actuals_at_plan_grain(sales, model.customers).select(
        *PLAN_CELL,
        F.col("units").alias("actual_units"),
        F.col("net_sales_eur").alias("actual_net_sales_eur"),
    )
    version_structs = [
        F.struct(
            F.lit(name).alias("version_name"),
            F.lit(month).cast(BIGINT).alias("cutoff_month"),
        )
        for name, month in cutoffs.items()
    ]
    plan = source.select(*PLAN_CELL, "units", "net_sales_eur")
    # A plain equi-join would reuse the actuals' partitioning, preventing Spark from splitting skewed join keys.
    versioned_plan = join_null_safe(plan, actuals, PLAN_CELL, "left").select(
        "*", F.inline(F.array(*version_structs))
    )
    is_frozen = F.col("month_key") <= F.col("cutoff_month")
    measures = [
        F.when(is_frozen, F.coalesce(f"actual_{name}", F.lit(0)))
        .otherwise(F.col(name))
        .alias(name)
        for name in ("units", "net_sales_eur")
    ]
    return versioned_plan.select("version_name", *PLAN_CELL, *measures)


def snapshot_forecast(
    warehouse: Warehouse,
    new_version: str,
    source_version: str | None = None,
    cutoff: int | None = None,
    supersede: bool = False,
) -> None:
    """Write and register a forecast snapshot, by default from the latest forecast up to the last closed month.

    Raises if a forecast already has the name (case-insensitive), the name has the budget prefix, or the source is
    empty. With ``supersede``, a manual forecast of the same name is allowed: it stays stored but is no longer used.
    """
    with warehouse.log.job("snapshot_forecast") as run:
        if new_version in _get_registered_snapshots(warehouse):
            raise SnapshotExistsError(f"version {new_version} exists already")
        _check_version_names([new_version], warehouse, supersede)
        source_version = source_version or latest_forecast(warehouse.versions)
        source = filter_versions(warehouse.forecasts, source_version)
        if source.isEmpty():
            raise InputRejectedError(f"there is no forecast {source_version} to copy")
        if cutoff is None:
            cutoff = last_closed_month(warehouse.calendar).first()[0]
        _store(source, {new_version: cutoff}, warehouse)
        run.message = (
            f"{new_version} made from {source_version} with actuals through {cutoff}"
        )


def roll_forecasts(
    warehouse: Warehouse,
    start_version: str,
    first_month: int,
    last_month: int,
    supersede: bool = False,
) -> list[str]:
    """Ensure each closed month in the range has a forecast version, and return all their names in order.

    An interrupted run resumes from the last registered version. Freezing months incrementally gives the
    same rows as freezing them all at once, so the missing versions are written by a single job that
    aggregates sales once. An empty start version produces no versions. Name validation and ``supersede``
    work as in ``snapshot_forecast``.
    """
    if filter_versions(warehouse.forecasts, start_version).isEmpty():
        return []
    closed_months = warehouse.calendar.where(
        is_closed() & F.col("month_key").between(first_month, last_month)
    )
    cutoffs = {f"FC {month}": month for month in list_months(closed_months)}
    registered_snapshots = _get_registered_snapshots(warehouse)
    completed_versions = list(
        takewhile(lambda name: name in registered_snapshots, cutoffs)
    )
    missing = {
        name: month
        for name, month in cutoffs.items()
        if name not in registered_snapshots
    }
    if missing:
        with warehouse.log.job("roll_forecasts") as run:
            _check_version_names(list(missing), warehouse, supersede)
            source_version = (
                completed_versions[-1] if completed_versions else start_version
            )
            source = filter_versions(warehouse.forecasts, source_version).dropna(
                subset=list(PLAN_CELL)
            )
            _store(source, missing, warehouse)
            run.message = f"{', '.join(missing)} made from {source_version}"
    return list(cutoffs)


def summarise_outlook_changes(
    model: SalesModel, start_version: str, later_versions: Sequence[str]
) -> DataFrame:
    """Return frozen, open and total net sales per SKU and version, with the change from the previous version."""
    version_names = [start_version, *later_versions]
    forecasts = filter_versions(model.forecasts, *version_names).dropna(
        subset=list(PLAN_CELL)
    )
    forecasts = join_attributes(
        forecasts, model.versions, "version_name", "cutoff_month", how="left"
    )
    net = F.col("net_sales_eur")
    is_frozen = F.col("month_key") <= F.col("cutoff_month")
    sku_totals = forecasts.groupBy("version_name", "sku_code", "cutoff_month").agg(
        total_or_zero(F.when(is_frozen, net)).alias("frozen_net_eur"),
        total_or_zero(F.when(~is_frozen, net)).alias("open_net_eur"),
        total_or_zero(net).alias("total_net_eur"),
    )
    sku_window = Window.partitionBy("sku_code").orderBy(
        F.array_position(F.lit(version_names), F.col("version_name"))
    )
    change = F.col("total_net_eur") - F.lag("total_net_eur").over(sku_window)
    return sku_totals.withColumn("change_eur", change).where(
        F.col("version_name") != start_version
    )


def _get_registered_snapshots(warehouse: Warehouse) -> set[str]:
    """Return registered snapshot names. Unregistered rows from an interrupted run are ignored and overwritten."""
    return {
        row.version_name
        for row in filter_versions(
            warehouse.versions, *warehouse.snapshot_names()
        ).collect()
    }


def _check_version_names(
    names: Sequence[str], warehouse: Warehouse, supersede: bool
) -> None:
    upper_names = [name.upper() for name in names]
    if any(name.lower().startswith(BUDGET_PREFIX) for name in names):
        raise InputRejectedError("a forecast must not be named like a budget")
    conflicts = [
        name
        for name in warehouse.snapshot_names()
        if name.upper() in upper_names and name not in names
    ]
    if not supersede:
        manual_forecasts = warehouse.fact_plan.read().where(
            F.col("source_sheet") == FORECAST_SHEET
        )
        conflicts += [
            row.version_name
            for row in manual_forecasts.where(
                F.upper("version_name").isin(upper_names)
            ).take(1)
        ]
    if conflicts:
        raise VersionExistsError(f"version {conflicts[0]} exists already")


def _store(source: DataFrame, cutoffs: Cutoffs, warehouse: Warehouse) -> None:
    """Write the versions' rows, then register them. A version counts as complete once it is registered."""
    warehouse.fact_plan.replace_partitions(
        tag_source_sheet(freeze_actuals(source, warehouse, cutoffs), SNAPSHOT)
    )
    version_records = [
        {"version_name": name, "version_type": FORECAST_TYPE, "cutoff_month": month}
        for name, month in cutoffs.items()
    ]
    last_plan_month = source.agg(F.max("month_key")).scalar()
    plan_year = F.floor(
        F.coalesce("cutoff_month", last_plan_month) / MONTH_KEY_YEAR_STEP
    )
    new_versions = create_literal_df(
        warehouse.spark, version_records, DIM_VERSION.schema
    )
    warehouse.dim_version.upsert(new_versions.withColumn("plan_year", plan_year))
