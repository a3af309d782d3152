"""Numbered data quality checks on invoice lines, with an overall pass/fail verdict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import has_lower_case
from salesloom.model import SalesModel
from salesloom.operators.calendar import join_calendar, last_closed_month
from salesloom.operators.joins import flag_key_exists
from salesloom.quality.cleaning import get_valid_codes
from salesloom.scratch import materialise
from salesloom.sources.run_log import FAIL, MAX_MESSAGE_LENGTH, OK, RunLog
from salesloom.sources.warehouse import Warehouse

PASS = "PASS"
CHECK = "CHECK"
INFO = "INFO"

_ROWS = "rows"
_RETURNS = "returns"
_QUARANTINED = "rows in quarantine"
_INFORMATIONAL_CHECKS = (_ROWS, _RETURNS, _QUARANTINED)


def check_sales(
    sales_df: DataFrame, model: SalesModel, quarantine_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per data quality check on ``sales_df``, each including the overall verdict.

    There are ten checks, plus an eleventh if ``quarantine_df`` is given. A non-informational check passes
    when its count is zero. Id comparisons and master table lookups are case-insensitive, so a lower-case
    code is reported only once, as a casing issue. All checks on ``sales_df`` except the id check share one scan.
    """
    df = sales_df
    for name, valid_codes_df in get_valid_codes(model).items():
        df = flag_key_exists(
            df,
            F.upper(name),
            valid_codes_df.select(F.upper(name)).distinct(),
            f"known_{name}",
        )
    df = join_calendar(df, model.calendar, "year", how="left")
    df = df.withColumn("last_closed_month", last_closed_month(model.calendar).scalar())
    rules = {
        "unknown SKUs": ~F.col("known_sku_code"),
        "unknown customers": ~F.col("known_customer_code"),
        "SKUs not in upper case": has_lower_case("sku_code"),
        "SKUs with outer spaces": F.col("sku_code") != F.trim("sku_code"),
        _RETURNS: F.col("units") < 0,
        "rows after the last closed month": F.col("month_key")
        > F.col("last_closed_month"),
        "missing dates": F.col("invoice_date").isNull(),
        "rows outside the calendar": F.col("year").isNull(),
    }
    counts_df = df.agg(
        F.count("*").alias(_ROWS),
        *(F.count_if(rule).alias(name) for name, rule in rules.items()),
    )

    metrics = {
        _ROWS: F.col(_ROWS),
        "repeated or missing ids": F.col(_ROWS)
        - sales_df.agg(F.count_distinct(F.upper("transaction_id"))).scalar(),
        **{name: F.col(name) for name in rules},
    }
    if quarantine_df is not None:
        metrics[_QUARANTINED] = quarantine_df.agg(F.count("*")).scalar()
    return _build_check_results(
        counts_df.select([expr.alias(name) for name, expr in metrics.items()])
    )


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run all eleven checks on the warehouse tables and log the verdict."""
    checks_df = check_sales(warehouse.sales, warehouse, warehouse.quarantine.read())
    return log_check_results(checks_df, warehouse.log, "check_warehouse")


def log_check_results(checks_df: DataFrame, log: RunLog, job_name: str) -> DataFrame:
    """Run the checks, log the verdict with each failed check and its count, and return the results."""
    with log.job(job_name) as run:
        results_df = materialise(checks_df)
        failed_checks = sorted(results_df.where(F.col("status") == CHECK).collect())
        run.status = FAIL if failed_checks else OK
        run.findings = {row.check_name: row.check_value for row in failed_checks}
        full_message = (
            "; ".join(f"{name}: {count}" for name, count in run.findings.items())
            or PASS
        )
        run.message = (
            full_message
            if len(full_message) <= MAX_MESSAGE_LENGTH
            else f"{len(failed_checks)} checks fail; see findings"
        )
    return results_df


def _build_check_results(metrics_df: DataFrame) -> DataFrame:
    """Unpivot a single row of counts, one column per check, into one result row per check."""

    def build_result_struct(check_no: int, name: str) -> Column:
        status = (
            F.lit(INFO)
            if name in _INFORMATIONAL_CHECKS
            else F.when(F.col(name) == 0, OK).otherwise(CHECK)
        )
        return F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(name).alias("check_name"),
            F.col(name).alias("check_value"),
            status.alias("status"),
        )

    checks = F.array(
        *(
            build_result_struct(check_no, name)
            for check_no, name in enumerate(metrics_df.columns, start=1)
        )
    )
    failed_count = F.size(F.filter("checks", lambda result: result["status"] == CHECK))
    return metrics_df.select(checks.alias("checks")).select(
        F.inline("checks"),
        failed_count.alias("failed_checks"),
        F.when(failed_count == 0, PASS).otherwise(FAIL).alias("verdict"),
    )
