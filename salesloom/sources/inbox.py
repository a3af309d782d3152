"""The landing folder for incoming extracts."""

import re
from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import storage
from salesloom.errors import UnreadableFileError
from salesloom.functions.parsing import parse_header_names
from salesloom.operators.frames import create_literal_df
from salesloom.operators.joins import lookup_join
from salesloom.sources.archive import with_headers
from salesloom.sources.extracts import Extract, HeaderMismatch, header_checks

_EPOCH = datetime.fromtimestamp(0, UTC)
# Spark reads files with matching names as plain text. It may ignore, decompress or fail to open others.
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_ .-]*\.(csv|txt)")
_ESCAPE = "~"


class Arrival(NamedTuple):
    arrived_at: datetime
    name: str
    path: str
    head_path: str | None


def encode_file_name(name: str) -> str:
    """Return the file name for an extract: unchanged if it is safe for Spark, otherwise escaped."""
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    return _ESCAPE + re.sub(
        r"[^A-Za-z0-9_-]+", lambda match: _ESCAPE + match[0].encode().hex(_ESCAPE), name
    )


def decode_file_name(file_name: str) -> str:
    """Reverse ``encode_file_name``. A name that it could not have produced is returned unchanged."""
    decoded_name = unquote(file_name[1:].replace(_ESCAPE, "%"))
    return decoded_name if encode_file_name(decoded_name) == file_name else file_name


def list_arrivals(files_df: DataFrame) -> list[tuple[int, str]]:
    """Return sorted pairs of arrival time in epoch microseconds and file name."""
    return sorted(files_df.select(F.unix_micros("arrived_at"), "source_file").collect())


class Inbox:
    """A landing folder for extracts.

    Extracts must appear atomically: producers write to a name starting with ``_`` or ``.`` and then rename.
    An extract's arrival time is the modification time of the file that contains its header. Loads leave
    the extracts in place.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def arrivals(self, names: Collection[str] | None = None) -> list[Arrival]:
        """List files by arrival time and then name, optionally filtered to ``names``. No file is opened."""
        arrivals = []
        for entry in storage.list_folder(self.spark, self.folder):
            if names is None or decode_file_name(entry.name) in names:
                first_part = self._first_piece(entry)
                arrived_at = _EPOCH + timedelta(
                    milliseconds=(first_part or entry).modified_ms
                )
                arrivals.append(
                    Arrival(
                        arrived_at,
                        decode_file_name(entry.name),
                        entry.path,
                        first_part and first_part.path,
                    )
                )
        return sorted(arrivals)

    def extracts(self, names: Collection[str] | None = None) -> list[Extract]:
        """Return the ``arrivals`` with their parsed header metadata."""
        arrivals = self.arrivals(names)
        headers = [self._read_header(arrival) for arrival in arrivals]
        headers_df = create_literal_df(
            self.spark, [{"header": header} for header, _ in headers], "header string"
        )
        results = (
            headers_df.select(parse_header_names("header").alias("names"))
            .select(header_checks("names"))
            .collect()
        )
        return [
            Extract(
                name=arrival.name,
                path=arrival.path,
                arrived_at=arrival.arrived_at,
                header=header,
                positions=tuple(check.found_position for check in checks),
                misplaced=next(
                    (
                        HeaderMismatch(*check[:3])
                        for check in checks
                        if not check.position_ok
                    ),
                    None,
                ),
                defect=defect,
            )
            for arrival, (header, defect), (checks,) in zip(arrivals, headers, results)
        ]

    def empty_files(self) -> set[str]:
        entries = storage.list_folder(self.spark, self.folder)
        return {
            decode_file_name(entry.name)
            for entry in entries
            if not entry.is_folder and not entry.size
        }

    def deliver(self, files_df: DataFrame, lines_df: DataFrame) -> None:
        """Restore archived extracts to the inbox as CSV, preserving arrival order and escaping unsafe names.

        Lines are range-partitioned, so a large extract is written in parallel as multiple part files.
        """
        arrivals = list_arrivals(files_df)
        file_numbers = [
            {"source_file": name, "file_no": file_no}
            for file_no, (_, name) in enumerate(arrivals)
        ]
        numbered_df = lookup_join(
            with_headers(files_df, lines_df),
            create_literal_df(
                self.spark, file_numbers, "source_file string, file_no int"
            ),
            "source_file",
        )
        sorted_df = numbered_df.repartitionByRange(
            "file_no", "line_id"
        ).sortWithinPartitions("file_no", "line_id")
        text_df = sorted_df.select(
            "file_no", F.coalesce("line_text", F.lit("")).alias("line_text")
        )

        with storage.temporary_folder(
            self.spark, self.folder, "_incoming"
        ) as staging_path:
            text_df.write.partitionBy("file_no").text(f"{staging_path}/text")
            modified_ms = 0
            for file_no, (arrived_us, name) in enumerate(arrivals):
                # Modification times are coarser than timestamps, so keep them at least 1 ms apart to preserve order.
                modified_ms = max(modified_ms + 1, arrived_us // 1000)
                self._hand_over(
                    f"{staging_path}/text/file_no={file_no}", name, modified_ms
                )

    def _hand_over(self, staged_path: str, name: str, modified_ms: int) -> None:
        parts = storage.list_folder(self.spark, staged_path)
        for part in parts:
            storage.set_modified(self.spark, part.path, modified_ms)
        storage.move(
            self.spark,
            parts[0].path if len(parts) == 1 else staged_path,
            f"{self.folder}/{encode_file_name(name)}",
        )

    def _read_header(self, arrival: Arrival) -> tuple[str | None, str | None]:
        """Return ``(header, None)``, or ``(None, error message)`` if the file is unreadable."""
        try:
            return (
                arrival.head_path and storage.first_line(self.spark, arrival.head_path),
                None,
            )
        except UnreadableFileError as error:
            return None, str(error)

    def _first_piece(self, entry: storage.Entry) -> storage.Entry | None:
        parts = (
            storage.list_folder(self.spark, entry.path) if entry.is_folder else [entry]
        )
        return min(parts, key=lambda part: (len(part.name), part.name), default=None)
