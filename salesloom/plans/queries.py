"""Planning jobs exposed as named queries over a directory of source tables, which are never modified."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.errors import InputRejectedError
from salesloom.functions.dates import month_keys
from salesloom.plans import analysis, baseline, erosion, exchange, forecasts, versions
from salesloom.sandbox import clone_warehouse, new_warehouse
from salesloom.schemas import PLAN_COLUMNS, SNAPSHOT, TOTAL
from salesloom.scratch import new_work_path
from salesloom.sources.dataset import Dataset

# The year's rolling forecasts: two manually entered versions, and the next one to generate.
FIRST_FORECAST = "FC 2026-Q1"
LATEST_FORECAST = "FC 2026-Q2"
NEXT_FORECAST = "FC 2026-Q3"


def stack_enriched_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all budget and forecast rows and enrich them with brand and region."""
    dataset = Dataset(spark, data_dir)
    return versions.enrich_plan(versions.union_plans(dataset), dataset)


def plan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct, duplicate and conflicting keys per plan version."""
    return versions.audit_keys(versions.union_plans(Dataset(spark, data_dir)))


def load_plan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid versions into an empty plan table and report each version's load status."""
    dataset = Dataset(spark, data_dir)
    return versions.load_versions(
        versions.union_plans(dataset), dataset.versions, dataset, new_warehouse(spark)
    )


def snapshot_forecast_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the next forecast with actuals for closed months and return its stored rows (empty if rejected)."""
    dataset = Dataset(spark, data_dir)
    warehouse = clone_warehouse(dataset)
    with suppress(InputRejectedError):
        forecasts.snapshot_forecast(warehouse, NEXT_FORECAST, LATEST_FORECAST)
    snapshot = warehouse.forecasts.where(F.col("source_sheet") == SNAPSHOT).select(
        *PLAN_COLUMNS
    )
    return versions.enrich_plan(
        snapshot.withColumn("net_sales_eur", F.col("net_sales_eur").cast(TOTAL)),
        dataset,
    )


def roll_forecast_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a forecast version for each closed month after Q1 and summarise the outlook changes per SKU."""
    warehouse = clone_warehouse(Dataset(spark, data_dir))
    rolled_versions = forecasts.roll_forecasts(
        warehouse, FIRST_FORECAST, 202604, 202612, supersede=True
    )
    return forecasts.summarise_outlook_changes(
        warehouse, FIRST_FORECAST, rolled_versions
    )


def export_planning_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export closed-month actuals for the planning tool and return the data read back from the export."""
    return exchange.export_actuals(
        Dataset(spark, data_dir), new_work_path(spark, "planning")
    )


def load_returned_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the planning tool's budgets, forecasts and scenarios, and report their load status."""
    dataset = Dataset(spark, data_dir)
    return exchange.load_returned_versions(
        dataset.returned_versions,
        dataset.returned_plan_rows,
        dataset,
        new_warehouse(spark),
    )


def plan_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals to budget and the latest forecast per brand, region and month, with a traffic-light status."""
    return analysis.plan_variances(Dataset(spark, data_dir), LATEST_FORECAST)


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's yearly budget variance into volume, price and unplanned sales effects."""
    return analysis.price_volume_variance(Dataset(spark, data_dir))


def plan_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise plan cells without sales and sales without a plan cell for each version."""
    return analysis.coverage_gaps(Dataset(spark, data_dir))


def forecast_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest forecast to the previous one per SKU and territory."""
    return analysis.forecast_revision(
        Dataset(spark, data_dir).forecasts, FIRST_FORECAST, LATEST_FORECAST
    )


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE per forecast version and brand over the version's forecast horizon."""
    return analysis.forecast_mape(Dataset(spark, data_dir))


def loe_erosion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's volume after loss of exclusivity, indexed to the preceding six months."""
    return erosion.erosion_curve(Dataset(spark, data_dir))


def fit_loe_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each brand's decay rate and floor share after loss of exclusivity."""
    return erosion.fit_erosion(loe_erosion_curve(spark, data_dir))


def fit_sales_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline forecast per brand: train through February 2026 and test on the next six months."""
    return baseline.backtest(
        Dataset(spark, data_dir), month_keys(202401, 202602), month_keys(202603, 202608)
    )
