"""Load the billing system's monthly extracts into the warehouse.

Loads are insert-only. A row whose ID already exists is skipped even if its values differ, and late-arriving
rows for closed months are accepted. A rejected file changes only the run log.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.loads.admission import (
    LoadGuards,
    ValidationResult,
    match_existing_ids,
    select_new_lines,
    resolve_file_acceptance,
    get_stored_months,
)
from salesloom.operators.calendar import close_months, is_closed
from salesloom.operators.frames import create_literal_df
from salesloom.operators.joins import prefilter_by_batch_keys
from salesloom.quality.cleaning import validate_sales, write_quarantine
from salesloom.scratch import scratch_folder, staging
from salesloom.sources.archive import Archive
from salesloom.sources.dataset import SOURCE_SCHEMAS
from salesloom.sources.extracts import (
    Extract,
    read_lines_skipping_corrupt_files,
    to_invoice_lines,
)
from salesloom.sources.inbox import Inbox
from salesloom.sources.run_log import FAIL, LOAD_JOB, OK, Run
from salesloom.sources.warehouse import Warehouse

# Larger backlogs are split into batches to keep query plans and the per-ID occurrence arrays small.
FILES_PER_BATCH = 64


def load_extract(
    name: str, inbox: Inbox, warehouse: Warehouse, guards: LoadGuards = LoadGuards()
) -> Run:
    """Load one extract, regardless of previous attempts, and return its run log entry."""
    extracts = inbox.extracts([name])
    if extracts:
        return load_extracts(extracts, warehouse, guards)[0]
    failed_run = Run(
        warehouse.log.next_run_id(),
        LOAD_JOB,
        FAIL,
        "the file is not in the inbox",
        name,
    )
    warehouse.log.append([failed_run])
    return failed_run


def load_backlog(
    inbox: Inbox,
    warehouse: Warehouse,
    names: Collection[str] | None = None,
    guards: LoadGuards = LoadGuards(),
) -> list[Run]:
    """Load all extracts that have no run log entry in arrival order, optionally restricted to ``names``.

    A rejected file is not retried until it is redelivered. Previously attempted files are not opened.
    """
    arrival_rows = [
        {"source_file": arrival.name, "arrived_at": arrival.arrived_at}
        for arrival in inbox.arrivals(names)
    ]
    arrivals_df = create_literal_df(
        warehouse.spark, arrival_rows, "source_file string, arrived_at timestamp"
    )
    pending_df = arrivals_df.join(
        warehouse.log.read(), arrivals_df.columns, "left_anti"
    )
    return load_extracts(
        inbox.extracts({row.source_file for row in pending_df.collect()}),
        warehouse,
        guards,
    )


def replay_archive(archive: Archive, warehouse: Warehouse) -> list[Run]:
    """Reload every archived extract in arrival order.

    Use this to rebuild a warehouse from a backup. Replaying a warehouse's own archive after updating its
    master data releases the quarantined rows whose codes are now known.
    """
    with scratch_folder(warehouse.spark) as folder:
        inbox = Inbox(warehouse.spark, folder)
        inbox.deliver(archive.files, archive.lines)
        return load_extracts(inbox.extracts(), warehouse)


def load_extracts(
    extracts: Sequence[Extract], warehouse: Warehouse, guards: LoadGuards = LoadGuards()
) -> list[Run]:
    """Load extracts in batches, with the same outcome as loading them sequentially in the given order."""
    runs = []
    for start in range(0, len(extracts), FILES_PER_BATCH):
        with prepare_batch(
            extracts[start : start + FILES_PER_BATCH], warehouse, guards
        ) as batch:
            for step in batch.steps:
                step()
            runs += batch.runs
    return runs


@contextmanager
def prepare_batch(
    extracts: Sequence[Extract], warehouse: Warehouse, guards: LoadGuards = LoadGuards()
) -> Iterator["Batch"]:
    """Read, clean and validate extracts without modifying the warehouse yet.

    A corrupt file is rejected without failing the batch. A batch-level error is re-raised and logged without an
    arrival time, so the files remain pending.
    """
    try:
        with staging(warehouse.spark) as stage:
            mapped_extracts = [
                extract.by_position() if guards.strict else extract
                for extract in extracts
            ]
            extracts, raw_lines = read_lines_skipping_corrupt_files(
                warehouse.spark, mapped_extracts, stage
            )
            invoice_lines = to_invoice_lines(raw_lines)
            last_run_ids = _get_last_run_ids(extracts, warehouse)
            validated_df = validate_sales(
                invoice_lines, warehouse, ["file_no"], guards.last_month, stage
            )
            existing_df = prefilter_by_batch_keys(
                warehouse.sales, invoice_lines, "transaction_id"
            )
            matched_df = stage(
                match_existing_ids(
                    validated_df, existing_df, warehouse.calendar, last_run_ids
                )
            )
            stored_months = (
                get_stored_months(warehouse.sales, matched_df, last_run_ids)
                if guards.refuses_overlap
                else ()
            )
            yield Batch(
                warehouse,
                extracts,
                raw_lines,
                matched_df,
                resolve_file_acceptance(matched_df, extracts, guards, stored_months),
            )
    except Exception as error:
        numbered_extracts = enumerate(extracts, start=warehouse.log.next_run_id())
        warehouse.log.append(
            [
                Run(run_id, LOAD_JOB, FAIL, str(error), extract.name)
                for run_id, extract in numbered_extracts
            ]
        )
        raise


class Batch:
    """Validated extracts and the write steps that load them.

    The writes do not share a transaction. Each is idempotent, and they are ordered so that a load interrupted at
    any point can be completed by rerunning it: rejections are logged before a later file's rows could change
    the outcome, and successes only after all other writes finish.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        extracts: Sequence[Extract],
        raw_lines: DataFrame,
        matched_df: DataFrame,
        validation_results: Sequence[ValidationResult],
    ):
        self._warehouse = warehouse
        self._lines = raw_lines
        self._matched = matched_df
        self.runs = _build_run_log_entries(extracts, validation_results, warehouse)
        self._accepted = {
            file_no: extract
            for file_no, extract in enumerate(extracts)
            if self.runs[file_no].status == OK
        }

    @property
    def steps(self) -> list[Callable[[], None]]:
        return [
            self.log_refusals,
            self.append_sales,
            self.store_the_rest,
            self.log_successes,
        ]

    def log_refusals(self) -> None:
        self._warehouse.log.append([run for run in self.runs if run.status == FAIL])

    def append_sales(self) -> None:
        if any(run.rows_loaded for run in self.runs):
            run_id = F.col("file_no") + self.runs[0].run_id
            self._warehouse.fact_sales.append(
                select_new_lines(self._matched, self._accepted).withColumn(
                    "run_id", run_id
                )
            )

    def store_the_rest(self) -> None:
        """Update the quarantine, archive and calendar concurrently, since the writes are independent."""
        if self._accepted:
            run_concurrently(
                self._warehouse.spark,
                self._quarantine,
                self._archive,
                self._close_months,
            )

    def log_successes(self) -> None:
        self._warehouse.log.append([run for run in self.runs if run.status == OK])

    def _quarantine(self) -> None:
        names = [extract.name for extract in self._accepted.values()]
        write_quarantine(self._matched, names, self._warehouse.quarantine)

    def _archive(self) -> None:
        files_df = _build_extract_files_df(self._warehouse, self._accepted.values())
        self._warehouse.archive.store(
            files_df, self._lines.withColumnRenamed("row_no", "line_id")
        )

    def _close_months(self) -> None:
        closed_months = [
            month for run in self.runs for month in run.months_closed or ()
        ]
        if closed_months:
            self._warehouse.dim_calendar.replace(
                close_months(self._warehouse.calendar, max(closed_months))
            )


def _build_run_log_entries(
    extracts: Sequence[Extract],
    validation_results: Sequence[ValidationResult],
    warehouse: Warehouse,
) -> list[Run]:
    """Build one run log entry per file. Each accepted file closes the open months up to its latest valid row."""
    open_months = sorted(
        month
        for (month,) in warehouse.calendar.where(~is_closed())
        .select("month_key")
        .collect()
    )
    first_run_id = warehouse.log.next_run_id()
    runs = []
    for file_no, (extract, result) in enumerate(zip(extracts, validation_results)):
        run = Run(
            first_run_id + file_no,
            LOAD_JOB,
            source_file=extract.name,
            arrived_at=extract.arrived_at,
        )
        if result.refusal:
            runs.append(
                replace(run, status=FAIL, message=result.refusal, gate=result.gate)
            )
            continue
        stats = result.tally
        closed_months = [
            month
            for month in open_months
            if stats.last_month is not None and month <= stats.last_month
        ]
        open_months = open_months[len(closed_months) :]
        runs.append(
            replace(
                run,
                message=f"{stats.rows_new} of {stats.rows_read} lines loaded",
                rows_read=stats.rows_read,
                rows_loaded=stats.rows_new,
                rows_present=stats.rows_present,
                rows_quarantined=stats.rows_rejected,
                read_net_eur=stats.read_net_eur,
                present_net_eur=stats.present_net_eur,
                months_closed=closed_months,
            )
        )
    return runs


def _get_last_run_ids(
    extracts: Sequence[Extract], warehouse: Warehouse
) -> dict[str, int]:
    names = [extract.name for extract in extracts]
    if not warehouse.log.table.is_written():
        return dict.fromkeys(names, 0)
    successful_loads = warehouse.log.successes(LOAD_JOB).where(
        F.col("source_file").isin(names)
    )
    return {
        **dict.fromkeys(names, 0),
        **dict(successful_loads.groupBy("source_file").max("run_id").collect()),
    }


def _build_extract_files_df(
    warehouse: Warehouse, extracts: Iterable[Extract]
) -> DataFrame:
    rows = [
        {"source_file": e.name, "arrived_at": e.arrived_at, "header_text": e.header}
        for e in extracts
    ]
    return create_literal_df(warehouse.spark, rows, SOURCE_SCHEMAS["extract_files"])
