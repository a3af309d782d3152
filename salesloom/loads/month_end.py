"""Month-end pipeline: load the extract, validate, snapshot a new forecast and compare it with the budget."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.errors import InputRejectedError, SnapshotExistsError
from salesloom.functions.dates import MONTH_KEY_YEAR_STEP, month_keys
from salesloom.functions.money import total
from salesloom.loads.admission import LoadGuards
from salesloom.loads.monthly import load_extract
from salesloom.plans.forecasts import snapshot_forecast
from salesloom.quality.checks import check_warehouse
from salesloom.reports.measures import BUDGET, NET_SALES, evaluate
from salesloom.scratch import materialise
from salesloom.sources.inbox import Inbox
from salesloom.sources.run_log import OK
from salesloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MonthEndConfig:
    """The month to close, its extract, and the names of the current forecast and its replacement."""

    month: int
    extract: str
    old_forecast: str
    new_forecast: str


def close_month(
    config: MonthEndConfig,
    inbox: Inbox,
    warehouse: Warehouse,
    strict: bool = True,
    guards: LoadGuards = LoadGuards(),
) -> DataFrame:
    """Run and log every stage, and return the year's outlook. A rerun adds no sales or plan rows.

    A rejected extract aborts the pipeline, because the new forecast would snapshot a month without its sales.
    So does a missing old forecast, or a manually entered draft that already uses the new name. Disable ``strict``
    to continue with the stored data and supersede such a draft. Failed quality checks are logged but never
    abort the pipeline.
    """
    load_run = load_extract(config.extract, inbox, warehouse, guards)
    if load_run.status != OK and strict:
        raise InputRejectedError(f"{config.extract} was not loaded: {load_run.message}")
    check_warehouse(warehouse)
    with suppress(SnapshotExistsError if strict else InputRejectedError):
        snapshot_forecast(
            warehouse,
            config.new_forecast,
            config.old_forecast,
            config.month,
            supersede=not strict,
        )
    with warehouse.log.job("outlook") as run:
        run.message = f"{config.new_forecast} against budget as of {config.month}"
        return materialise(outlook(config, warehouse))


def outlook(config: MonthEndConfig, warehouse: Warehouse) -> DataFrame:
    """Return monthly and year-to-date net sales with the full-year budget and both forecasts, by brand and region.

    The new forecast is null until its snapshot exists.
    """
    group_columns = ["brand_name", "region"]
    snapshot_name = (
        config.new_forecast
        if config.new_forecast in warehouse.snapshot_names()
        else None
    )
    forecasts = {
        "old_forecast_eur": config.old_forecast,
        "new_forecast_eur": snapshot_name,
    }
    plan_measures = [BUDGET, *forecasts]
    january = config.month // MONTH_KEY_YEAR_STEP * MONTH_KEY_YEAR_STEP + 1
    year_filter = {"month_key": month_keys(january, january + 11)}
    monthly_df = evaluate(
        warehouse,
        [NET_SALES, *plan_measures],
        [*group_columns, "month_key"],
        year_filter,
        forecasts=forecasts,
        keep_blank=True,
    )
    return (
        monthly_df.groupBy(*group_columns)
        .agg(
            total(F.when(F.col("month_key") == config.month, F.col(NET_SALES))).alias(
                "month_net_eur"
            ),
            total(F.when(F.col("month_key") <= config.month, F.col(NET_SALES))).alias(
                "ytd_net_eur"
            ),
            *(total(name).alias(name) for name in plan_measures),
        )
        .withColumn("outlook_gap_eur", F.col("new_forecast_eur") - F.col(BUDGET))
    )
