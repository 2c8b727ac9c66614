"""Queries over each desk's folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.levels import MEASURE_COLUMNS, HISTORY_COLUMNS
from tierwatch.operators.history import merge_with_outcomes
from tierwatch.operators.quality import file_drift
from tierwatch.plans.history import load_history, merge_history
from tierwatch.plans.lookups import lookup_in_folders
from tierwatch.sinks.tables import write_table
from tierwatch.sources import files
from tierwatch.sources.stored import load_history_rows, validate_files
from tierwatch.sources.tables import Tables
from tierwatch.storage import materialize, work_folder


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Take stock of the desks' snapshot files by name, without opening them.

    One row per desk and date, with the path that counts, the number of copies and how recent the date is.
    """
    return files.snapshot_catalog(Tables(spark, folder).scan("archive_files"))


def file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each archived file can be loaded.

    Returns one row per file, with its kind, status and encoding. Rejected files are also recorded in a
    quarantine table.
    """
    classified = files.classify_files(Tables(spark, folder).scan("archive_files"))
    file_statuses = materialize(
        classified.select("file_path", "kind", "status", "encoding")
    )
    write_table(
        files.get_rejected_files(file_statuses), work_folder(spark, "quarantine")
    )
    return file_statuses


def scan_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all the desks' snapshot files as one typed table, whatever their encodings and column orders.

    One row per line, with its file and line number. Files that cannot be loaded are counted in a warning.
    """
    snapshot_files = files.filter_by_kind(
        Tables(spark, folder).scan("archive_files"), "snapshot"
    )
    rows = files.parse_snapshot_files(validate_files(snapshot_files))
    return rows.select(
        "file_path", "line_no", "file_date", "stock_id", "level_no", *MEASURE_COLUMNS
    )


def scan_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all the desks' history files as one typed table, whatever their encodings and column orders.

    One row per line that has a date. The code is the one in the file's name. Files that cannot be loaded are
    counted in a warning.
    """
    history_files = files.filter_by_kind(
        Tables(spark, folder).scan("archive_files"), "history"
    )
    return files.parse_history_files(validate_files(history_files)).select(
        "file_path", "line_no", *HISTORY_COLUMNS
    )


def import_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Move the desks' history files into one typed store, and return it.

    Where files overlap, the one changed last wins. ``versions`` counts the lines behind each row.
    """
    store = load_history(
        load_history_rows(Tables(spark, folder).scan("archive_files")),
        work_folder(spark, "import"),
    )
    return store.read().select(*HISTORY_COLUMNS, "versions")


def merge_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Add the desks' history files to a store of the existing history, without touching what no file repeats.

    Returns the whole store. A row that a file gave names it, and has the ``outcome`` inserted, updated or
    unchanged; all others are ``kept``. Files that cannot be loaded go to a quarantine table.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "merge")
    store = load_history(tables.history(), f"{work_dir}/history")
    incoming_rows = load_history_rows(
        tables.scan("archive_files"), quarantine_path=f"{work_dir}/quarantine"
    )
    changes = merge_history(incoming_rows, store, "row_id.file_path")
    merged = merge_with_outcomes(store.read(), changes, "file_path", untouched="kept")
    return merged.select(*HISTORY_COLUMNS, "file_path", "outcome")


def folder_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the trend and history profile of each requested code in each desk's files.

    Each row includes its source file. A code that no desk has in a given source gets one not-found row.
    """
    tables = Tables(spark, folder)
    return lookup_in_folders(
        tables.scan("archive_files"),
        tables.requested_codes(),
        work_folder(spark, "rejected"),
    )


def desk_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the desks' snapshot files that have drifted from the central snapshots.

    One row per file, also one that cannot be loaded: its ``status``, how many of its securities agree, differ or
    are unknown, and the largest error in a 100-lot percent.
    """
    tables = Tables(spark, folder)
    return file_drift(
        materialize(files.sum_tiers_by_file(tables.scan("archive_files"))),
        tables.tier_sums(),
    )
