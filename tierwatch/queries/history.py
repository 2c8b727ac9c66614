"""Queries over fetched pages and the history store they populate."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.levels import HISTORY_COLUMNS
from tierwatch.operators import history as merge
from tierwatch.operators import worklists
from tierwatch.operators.movers import watchlist
from tierwatch.plans import history as jobs
from tierwatch.plans.concurrency import run_concurrently
from tierwatch.plans.reports import publish_change_report, watchlist_codes
from tierwatch.sinks.tables import write_table
from tierwatch.sources import pages
from tierwatch.sources.tables import Tables
from tierwatch.storage import materialize, work_folder


def _missing_dates(tables: Tables, incremental: bool = True) -> DataFrame:
    calendar = pages.collect_offered_dates(tables.pages())
    return worklists.missing_dates(
        tables.requested_codes(), calendar, tables.keys("history_rows"), incremental
    )


def _prepare_store_and_calendar(
    tables: Tables, work_dir: str, *extra_steps: Callable[[], object]
) -> list:
    """Load the history store, collect the available dates and run ``extra_steps`` concurrently; return the results."""
    steps = lambda: jobs.load_history(
        tables.history(), f"{work_dir}/history"
    ), lambda: pages.collect_offered_dates(tables.pages())
    return run_concurrently(tables.spark, *steps, *extra_steps)


def _load_fetch_attempts(tables: Tables) -> DataFrame:
    return worklists.fetch_attempts(
        pages.parse_page_rows(tables.pages(), keep_empty=True)
    )


def extract_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the holdings table from each fetched page.

    Returns one typed row per page and table row, including totals. Pages without a usable table are written to
    a separate table.
    """
    rows = materialize(
        pages.parse_page_rows(Tables(spark, folder).pages(), keep_empty=True)
    )
    write_table(pages.get_empty_pages(rows), work_folder(spark, "empty-pages"))
    return pages.extract_table_rows(rows)


def extract_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the available dates from the date selector on the fetched pages.

    Returns one row per date, with the number of pages that list it.
    """
    return pages.extract_calendar(Tables(spark, folder).pages())


def missing_dates(
    spark: SparkSession, folder: str, incremental: bool = True
) -> DataFrame:
    """Find the available dates that are missing from each requested security's history.

    ``has_page`` flags dates whose page has already been fetched. If ``incremental`` is false, all available
    dates are returned.
    """
    tables = Tables(spark, folder)
    return worklists.mark_fetched(_missing_dates(tables, incremental), tables.pages())


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Find the securities and dates for which every fetch attempt returned an empty or truncated page.

    Each row has the attempt count, the maximum number of levels in any attempt, and the last page for debugging.
    """
    return worklists.refetch_list(_load_fetch_attempts(Tables(spark, folder)))


def fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Build a prioritized fetch queue of the missing dates that have no complete page yet.

    Fetching is slow, so ``queue_no`` puts explicitly requested dates first, then orders by fewest failed
    attempts, then by most recent date.
    """
    tables = Tables(spark, folder)
    return worklists.fetch_queue(
        _missing_dates(tables), _load_fetch_attempts(tables), tables.requests()
    )


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate appended history into a typed store, keeping the latest version of each row.

    Returns the store: one row per security, date and label, with its ``versions`` count. Rows without a code
    or date are written to a quarantine table.
    """
    rows = Tables(spark, folder).scan("history_rows")
    work_dir = work_folder(spark, "compact")
    store = jobs.compact_history_rows(
        rows, f"{work_dir}/history", f"{work_dir}/quarantine"
    )
    return store.read().select(*HISTORY_COLUMNS, "versions")


def refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the requested securities' missing dates into a store of the existing history.

    Existing rows are never updated. Returns the full store, with ``origin`` distinguishing existing rows from
    those loaded from pages. Missing dates that no page covers are written to a separate table.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "refresh")
    store, calendar = _prepare_store_and_calendar(tables, work_dir)
    result = jobs.refresh_history(
        tables.requested_codes(), tables.pages(), store, calendar=calendar
    )
    write_table(result.unfilled, f"{work_dir}/unfilled")
    return store.read().select(*HISTORY_COLUMNS, "origin")


def reload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reload all available dates for the requested securities from fetched pages to pick up corrections.

    Returns the full store, with each row's ``outcome``: inserted, updated or unchanged.
    """
    tables = Tables(spark, folder)
    store, calendar = _prepare_store_and_calendar(tables, work_folder(spark, "reload"))
    result = jobs.refresh_history(
        tables.requested_codes(),
        tables.pages(),
        store,
        incremental=False,
        calendar=calendar,
    )
    return merge.merge_with_outcomes(store.read(), result.changes).select(
        *HISTORY_COLUMNS, "outcome"
    )


def refresh_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the change report, then backfill the history of its top ten securities from fetched pages.

    Returns those securities' stored rows, with their rank and each row's ``origin``.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "watchlist")
    store, calendar, report = _prepare_store_and_calendar(
        tables,
        work_dir,
        lambda: publish_change_report(
            tables.snapshots(), tables.securities(), f"{work_dir}/report"
        ),
    )
    codes = watchlist_codes(report)
    jobs.refresh_history(codes, tables.pages(), store, calendar=calendar)
    ranks = watchlist(report).selectExpr("stock_id", "int(rank_no) AS rank_no")
    return (
        store.read(codes=codes)
        .join(F.broadcast(ranks), "stock_id")
        .select(*HISTORY_COLUMNS, "rank_no", "origin")
    )


def fill_history_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill gaps in the history store from valid snapshots to avoid fetching their pages.

    Snapshots with a missing level, a zero total or inconsistent values are skipped. Returns the inserted rows,
    with labels and sequence numbers in the page format; the store records their origin.
    """
    tables = Tables(spark, folder)
    store = jobs.load_history(tables.history(), work_folder(spark, "fill"))
    inserted_rows = jobs.fill_from_snapshots(
        tables.snapshots().read(), tables.scan("holding_levels"), store
    )
    return inserted_rows.select(*HISTORY_COLUMNS)


def export_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each security's deduplicated history to a spreadsheet-compatible CSV file.

    Returns one row of control totals (counts and sums) per security, computed by reading the files back, so
    that recipients can verify the export.
    """
    history = Tables(spark, folder).history()
    return jobs.export_history(
        merge.compact_history(history),
        work_folder(spark, "export"),
        max_rows=history.count(),
    )
