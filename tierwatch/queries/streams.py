"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.levels import HISTORY_COLUMNS
from tierwatch.operators.movers import REPORT_COLUMNS
from tierwatch.plans.history import load_history
from tierwatch.plans.reports import scan_report
from tierwatch.plans.snapshots import load_snapshots
from tierwatch.sources.feed import Feed
from tierwatch.sources.tables import Tables
from tierwatch.storage import work_folder
from tierwatch.streaming import desks, fetching, history, snapshots
from tierwatch.streaming.runner import StreamRun


def stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of fetched pages into a store of the existing history, and return the store.

    The most recently fetched page takes precedence, regardless of arrival order. ``page_id`` identifies that
    page, and is null for existing rows that no page replaced.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "stream")
    store = load_history(tables.history(), f"{work_dir}/history")
    pages = tables.stream("result_pages")
    history.stream_history(
        pages, store, f"{work_dir}/empty_pages", StreamRun(work_dir)
    ).awaitTermination()
    return store.read().select(*HISTORY_COLUMNS, "page_id")


def stream_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a stream of feed lines to a store of the existing snapshots, republishing the change report.

    Returns the latest report, with the two dates it compares.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "stream")
    store = load_snapshots(tables.snapshots().read(), f"{work_dir}/snapshots")
    feed = Feed(tables.scan("feed_downloads"), tables.stream("feed_lines"))
    snapshots.stream_change_report(
        feed,
        store,
        tables.securities(),
        f"{work_dir}/report",
        f"{work_dir}/quarantine",
        StreamRun(work_dir),
    ).awaitTermination()
    return scan_report(spark, f"{work_dir}/report").selectExpr(
        "curr_date", "prev_date", *REPORT_COLUMNS
    )


def stream_desk_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Update each desk's change report from a stream of its files, and return the current report status.

    One row per desk. While either of a desk's two latest snapshots is unreadable, the row identifies that file
    and the last valid report and watchlist are retained and marked ``held``.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "stream")
    files = tables.stream("archive_files")
    table = desks.get_desk_status_table(spark, f"{work_dir}/standing")
    desks.stream_desk_reports(
        files, tables.securities(), table, f"{work_dir}/reports", StreamRun(work_dir)
    ).awaitTermination()
    return table.read()


def stream_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor a stream of snapshot rows for weekly changes of at least two percentage points in the 100-lot share.

    Returns the active alerts after all rows are processed. Alerts invalidated by late-arriving rows are updated
    or retracted.
    """
    work_dir = work_folder(spark, "stream")
    alerts = snapshots.get_alert_table(spark, f"{work_dir}/alerts")
    rows = Tables(spark, folder).stream("snapshot_rows")
    snapshots.stream_change_alerts(rows, alerts, StreamRun(work_dir)).awaitTermination()
    return alerts.read()


def stream_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest history profile of each security from a stream of scraped rows.

    Returns one row per security. Backfilled rows never overwrite a profile with a later date.
    """
    work_dir = work_folder(spark, "stream")
    rows = Tables(spark, folder).stream("history_rows")
    table = history.get_latest_profile_table(spark, f"{work_dir}/latest")
    history.stream_latest_profile(rows, table, StreamRun(work_dir)).awaitTermination()
    return table.read()


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fetches in the page stream that returned no data, per UTC hour.

    Consecutive failures usually mean that the source is down or has changed its layout.
    """
    work_dir = work_folder(spark, "stream")
    pages = Tables(spark, folder).stream("result_pages")
    table = fetching.get_health_table(spark, f"{work_dir}/health")
    fetching.stream_fetch_health(pages, table, StreamRun(work_dir)).awaitTermination()
    return table.read()


def stream_page_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Track data freshness for each security from the page stream.

    Returns one row per security: the latest requested date, the latest date that returned data, and whether the
    last fetch failed.
    """
    work_dir = work_folder(spark, "stream")
    pages = Tables(spark, folder).stream("result_pages")
    table = fetching.get_freshness_table(spark, f"{work_dir}/freshness")
    fetching.stream_page_freshness(pages, table, StreamRun(work_dir)).awaitTermination()
    return table.read()


def stream_request_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each request's fulfilment latency from the request and page streams.

    Returns one row per request. ``page_id`` and ``wait_seconds`` are null if no page with data arrived within
    24 hours.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "stream")
    table = fetching.get_fulfilment_table(spark, f"{work_dir}/fulfilment")
    requests = tables.stream("watch_requests")
    pages = tables.stream("result_pages")
    fetching.stream_request_fulfilment(
        requests, pages, table, StreamRun(work_dir)
    ).awaitTermination()
    return table.read().select("request_id", "page_id", "wait_seconds")
