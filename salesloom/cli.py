"""Run a job, a report or a named query. The exit status is 1 if the input is rejected or a check fails."""

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.catalogue import QUERIES
from salesloom.errors import InputRejectedError
from salesloom.loads import (
    actuals,
    history,
    migration,
    month_end,
    monthly,
    publish,
    release,
    report_model,
)
from salesloom.loads.admission import LoadGuards
from salesloom.plans import exchange, forecasts
from salesloom.quality import checks
from salesloom.reports import pages
from salesloom.schemas import DIM_VERSION
from salesloom.session import build_session
from salesloom.sources.csv_files import CsvSheets, read_csv
from salesloom.sources.database import SETTINGS_PREFIX, Database, DatabaseModel
from salesloom.sources.dataset import Dataset
from salesloom.sources.inbox import Inbox
from salesloom.sources.run_log import OK, Run
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.ingest import watch_inbox

# Maps each report name to its builder function and sort columns.
REPORTS = {
    "overview": (pages.overview_kpis, ["year", "month_key", "region"]),
    "budget": (pages.budget_kpis, ["year", "month_key", "region"]),
    "trend": (pages.monthly_trend, ["region", "month_key"]),
    "regions": (pages.region_performance, ["year", "sort_rank"]),
    "brands": (pages.brand_sku_sales, ["year", "brand_name", "sku_name"]),
    "variance": (pages.brand_variance, ["year", "sort_rank"]),
}

# A command returns either a DataFrame to display or a success flag.
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | bool]


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except InputRejectedError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    if isinstance(result, bool):
        return 0 if result else 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesloom", description=__doc__)
    parser.add_argument(
        "--output",
        help="write a resulting table to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=1000,
        help="how many rows to show; %(default)s by default",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    def add_last_month_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--last-month",
            type=int,
            help="YYYYMM; lines dated later are kept in quarantine",
        )

    def add_guard_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="refuse unusual headers, bad rows and overlaps",
        )
        subparser.add_argument(
            "--allow-overlap",
            action="store_true",
            help="let a strict load add to stored months",
        )
        add_last_month_option(subparser)

    load = add_command("load-history", _load_history, "warehouse", "sheets")
    load.add_argument(
        "--csv",
        metavar="VERSIONS",
        help="the sheets are CSV exports; this CSV lists the plan versions",
    )
    add_last_month_option(load)
    migrate = add_command(
        "migrate", _migrate, "warehouse"
    ).add_mutually_exclusive_group()
    migrate.add_argument(
        "--old",
        help="a stored warehouse to copy instead of the configured SQL database",
    )
    migrate.add_argument(
        "--tables",
        help="a folder of source tables with clean sales, to check and load instead",
    )
    add_guard_options(
        add_command("load-extract", _load_extract, "warehouse", "inbox", "file")
    )
    add_guard_options(add_command("load-backlog", _load_backlog, "warehouse", "inbox"))
    add_last_month_option(add_command("release", _release, "warehouse", "additions"))
    watch = add_command("watch-inbox", _watch_inbox, "warehouse", "inbox")
    add_guard_options(watch)
    watch.add_argument(
        "--interval",
        help="such as '10 minutes'; by default, load what has arrived and stop",
    )
    add_command("check", _check, "warehouse")
    add_command("merge-actuals", _merge_actuals, "warehouse")

    snapshot = add_command(
        "snapshot-forecast", _snapshot_forecast, "warehouse", "new_version"
    )
    snapshot.add_argument(
        "--source", help="the version to copy; by default the latest forecast"
    )
    snapshot.add_argument(
        "--cutoff", type=int, help="YYYYMM; by default the last closed month"
    )
    close = add_command(
        "close-month",
        _close_month,
        "warehouse",
        "inbox",
        "file",
        "old_forecast",
        "new_forecast",
    )
    close.add_argument("--month", type=int, required=True, help="YYYYMM")
    add_guard_options(close)
    add_command("send-actuals", _send_actuals, "warehouse", "folder")
    add_command("receive-plans", _receive_plans, "warehouse", "folder")

    add_command("refresh-model", _refresh_model, "warehouse", "folder")
    add_command("publish", _publish, "warehouse")
    report = add_command("report", _report, "warehouse")
    report.add_argument("table", choices=REPORTS)
    report.add_argument("--year", type=int)
    report.add_argument("--month", type=int, help="YYYYMM")
    report.add_argument("--region", action="append", help="may be given several times")
    add_command("query", _query, "tables").add_argument(
        "name", choices=QUERIES, metavar="name", help="%(choices)s"
    )
    return parser


def _load_history(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Create the warehouse and load a directory of source sheets into it."""
    if args.csv:
        sheets = CsvSheets(
            spark, args.sheets, read_csv(spark, args.csv, DIM_VERSION.schema)
        )
    else:
        sheets = Dataset(spark, args.sheets)
    return _print_statuses(
        history.load_history(sheets, Warehouse(spark, args.warehouse), args.last_month)
    )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Migrate a legacy warehouse to a new one, including its quarantine and run log."""
    target = Warehouse(spark, args.warehouse)
    if args.tables:
        return _print_statuses(history.load_tables(Dataset(spark, args.tables), target))
    source = (
        Warehouse.open(spark, args.old) if args.old else DatabaseModel(_database(spark))
    )
    return _print_statuses(migration.migrate(source, target))


def _load_extract(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load one extract from the inbox."""
    run = monthly.load_extract(
        args.file,
        Inbox(spark, args.inbox),
        _warehouse(spark, args),
        _build_load_guards(args),
    )
    return _print_runs([run])


def _load_backlog(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load all pending extracts in order of arrival."""
    return _print_runs(
        monthly.load_backlog(
            Inbox(spark, args.inbox),
            _warehouse(spark, args),
            guards=_build_load_guards(args),
        )
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new products and customers from a directory, then load the quarantined lines that reference them."""
    additions = Dataset(spark, args.additions)
    warehouse = _warehouse(spark, args)
    products = additions.product_additions
    customers = additions.customer_additions
    return (
        release.release_quarantine(warehouse, products, customers, args.last_month)
        .groupBy("outcome")
        .count()
    )


def _watch_inbox(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load extracts as they arrive."""
    watch_inbox(
        Inbox(spark, args.inbox),
        _warehouse(spark, args),
        args.interval,
        _build_load_guards(args),
    ).awaitTermination()
    return True


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the data quality checks and log the result."""
    results = checks.check_warehouse(_warehouse(spark, args))
    results.show(truncate=False)
    return results.first().verdict == checks.PASS


def _merge_actuals(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Update the stored actuals at plan grain."""
    actuals.merge_actuals(_warehouse(spark, args))
    return True


def _snapshot_forecast(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Create a new forecast version with actuals up to a cutoff month."""
    forecasts.snapshot_forecast(
        _warehouse(spark, args), args.new_version, args.source, args.cutoff
    )
    return True


def _close_month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the extract, run quality checks, snapshot a new forecast and return the full-year outlook."""
    config = month_end.MonthEndConfig(
        args.month, args.file, args.old_forecast, args.new_forecast
    )
    return month_end.close_month(
        config,
        Inbox(spark, args.inbox),
        _warehouse(spark, args),
        guards=_build_load_guards(args),
    )


def _send_actuals(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export actuals and hierarchies for the planning tool."""
    exchange.export_to_planning(spark, _warehouse(spark, args), args.folder)
    return True


def _receive_plans(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import plan versions from the planning tool."""
    warehouse = _warehouse(spark, args)
    return exchange.import_from_planning(args.folder, warehouse, warehouse)


def _refresh_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the reporting tool's tables and check their relationships."""
    tables = report_model.refresh_report_model(
        spark, _warehouse(spark, args), args.folder
    )
    return report_model.check_relationships(tables)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy new sales lines to the configured SQL database."""
    database = _database(spark)
    publish.publish_sales(_warehouse(spark, args).sales, database)
    return publish.published_months(database).orderBy("month_key")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build one table of the management report."""
    build_report, sort_columns = REPORTS[args.table]
    report = build_report(
        _warehouse(spark, args), pages.Selection(args.year, args.month, args.region)
    )
    return report.orderBy([F.asc_nulls_last(name) for name in sort_columns])


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of source tables."""
    return QUERIES[args.name](spark, args.tables)


def _build_load_guards(args: argparse.Namespace) -> LoadGuards:
    return LoadGuards(args.strict, args.allow_overlap, args.last_month)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, args.warehouse)


def _database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise InputRejectedError(f"{SETTINGS_PREFIX}.url is not set")
    return database


def _print_statuses(statuses: Mapping[str, str]) -> bool:
    for table, status in statuses.items():
        print(status, table, sep="\t")
    return set(statuses.values()) == {OK}


def _print_runs(runs: Sequence[Run]) -> bool:
    for run in runs:
        print(run.status, run.source_file, run.message, sep="\t")
    return all(run.status == OK for run in runs)
