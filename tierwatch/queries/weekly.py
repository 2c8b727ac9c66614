"""The weekly job."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.plans.concurrency import run_concurrently
from tierwatch.plans.history import load_history
from tierwatch.plans.snapshots import load_snapshots
from tierwatch.plans.weekly import run_week
from tierwatch.sources.tables import Tables
from tierwatch.storage import work_folder


def weekly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly pipeline: ingest the feed, update both stores and profile the top ten movers.

    Returns one row per watchlist security and profile date, with its rank and change in the new report. A
    security without history gets one row with null profile columns.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "week")
    stores = run_concurrently(
        spark,
        lambda: load_snapshots(tables.snapshots().read(), f"{work_dir}/snapshots"),
        lambda: load_history(tables.history(), f"{work_dir}/history"),
    )
    return run_week(
        tables.feed(), tables.pages(), tables.securities(), *stores, f"{work_dir}/run"
    ).drop("status")
