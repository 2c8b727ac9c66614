"""Load snapshots or history from a path to a typed store, a raw string table or CSV files."""

import logging
import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.levels import MEASURE_COLUMNS, HISTORY_COLUMNS, SNAPSHOT_KEY
from tierwatch.operators.cleaning import select_securities, typed_history
from tierwatch.operators.snapshots import Snapshots, TextSnapshots
from tierwatch.sinks.stores import history_store, snapshot_store
from tierwatch.sinks.tables import write_table
from tierwatch.sources import files

log = logging.getLogger(__name__)


class UnreadableSnapshotError(ValueError):
    """Raised when the snapshot file for an explicitly requested date cannot be loaded."""


def validate_files(
    files_df: DataFrame,
    quarantine_path: str | None = None,
    prefix: str = files.HISTORY_PREFIX,
) -> DataFrame:
    """Run ``classify_files`` and record rejected files at ``quarantine_path``, or log their counts if it is unset."""
    classified_df = files.classify_files(files_df, prefix)
    rejected_df = files.get_rejected_files(classified_df)
    if quarantine_path:
        write_table(rejected_df, quarantine_path)
    elif reason_counts := dict(rejected_df.groupBy("reason").count().collect()):
        log.warning("skipping files that cannot be loaded: %s", reason_counts)
    return classified_df


def load_history_rows(
    files_df: DataFrame,
    prefix: str = files.HISTORY_PREFIX,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The history files' lines as typed history rows. ``row_id`` is the file's time, its path and the line."""
    classified_df = validate_files(
        files.filter_by_kind(files_df, "history", prefix), quarantine_path, prefix
    )
    history_df = files.parse_history_files(classified_df, prefix)
    return history_df.selectExpr(
        "struct(modified_at, file_path, line_no) AS row_id", *HISTORY_COLUMNS
    )


class SnapshotFiles:
    """Snapshots backed by CSV files and dated by file name. If a date has several, the path that sorts last is used."""

    def __init__(self, spark: SparkSession, pattern: str):
        self._spark = spark
        paths_df = (
            files.snapshot_catalog(files.scan_files(spark, pattern))
            .groupBy("file_date")
            .agg(F.max("file_path"))
        )
        self._paths: dict[date, str] = dict(paths_df.collect())

    def dates(self) -> list[date]:
        """Return all dates with a file, even an unreadable one, so callers never fall back to an older snapshot."""
        return sorted(self._paths)

    def read(
        self, dates: Iterable[date] | None = None, codes: Sequence[str] | None = None
    ) -> DataFrame:
        """Read typed rows, optionally filtered by date and security. Files for other dates are not opened.

        An unreadable file raises ``UnreadableSnapshotError`` if its date is in ``dates``. When ``dates`` is
        omitted, it is skipped with a warning.
        """
        selected_dates = (
            self._paths.keys() if dates is None else self._paths.keys() & set(dates)
        )
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._paths[day])
            for day in selected_dates
        ]
        files_df = files.scan_files(self._spark, *escaped_paths)
        classified_df = (
            validate_files(files_df)
            if dates is None
            else files.classify_files(files_df)
        )
        if dates is not None and (
            rejected_files := files.get_rejected_files(classified_df).collect()
        ):
            raise UnreadableSnapshotError(
                "; ".join(
                    f"{file.file_path} cannot be read ({file.reason})"
                    for file in rejected_files
                )
            )
        return select_securities(
            files.extract_snapshot_rows(classified_df).select(
                "row_id", *SNAPSHOT_KEY, *MEASURE_COLUMNS
            ),
            codes,
        )


def scan_snapshots(spark: SparkSession, pattern: str) -> Snapshots:
    """Open snapshots from a store, a ``*.parquet`` table of raw strings, or a directory or glob of CSV files."""
    store = snapshot_store(spark, pattern)
    if store.dates():
        return store
    return (
        TextSnapshots(spark.read.parquet(pattern))
        if pattern.endswith(".parquet")
        else SnapshotFiles(spark, pattern)
    )


def scan_history(
    spark: SparkSession,
    pattern: str,
    prefix: str = files.HISTORY_PREFIX,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Typed history rows from a store, from ``*.parquet`` of text, or from ``<prefix>_<code>_history.csv`` files.

    With ``codes`` only those securities are read, and the files of others are not opened. Nothing at ``pattern``
    gives no rows.
    """
    store = history_store(spark, pattern)
    if store.dates():
        return store.read(codes=codes).selectExpr("0L AS row_id", *HISTORY_COLUMNS)
    if pattern.endswith(".parquet"):
        return typed_history(spark.read.parquet(pattern), codes)
    return load_history_rows(
        files.scan_files(spark, pattern, codes=codes, prefix=prefix), prefix
    )
