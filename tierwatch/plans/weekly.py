"""End-to-end weekly pipeline: ingest the feed, publish the report, refresh the watchlist and profile it."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierwatch import storage
from tierwatch.plans.history import refresh_watchlist
from tierwatch.plans.profiles import profile_watchlist
from tierwatch.plans.reports import publish_change_report
from tierwatch.plans.snapshots import ingest_feed
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.tables import write_table
from tierwatch.sources.feed import Feed

log = logging.getLogger(__name__)


def run_week(
    feed: Feed,
    pages: DataFrame,
    securities: DataFrame | None,
    snapshots: DatePartitionedTable,
    history: DatePartitionedTable,
    run_folder: str,
) -> DataFrame:
    """Update both stores and return the watchlist's profiles.

    Each stage reads the previous stage's output. ``run_folder`` is specific to one week, and receives
    ``quarantine``, ``report``, ``unfilled`` and ``profiles``. Rerunning with the same folder skips the
    completed stages and retries the interrupted one, without losing or duplicating rows.
    """
    spark = snapshots.spark
    report_path = f"{run_folder}/report"
    profiles_path = f"{run_folder}/profiles"
    stages: dict[str, Callable[[], object]] = {
        "ingest": lambda: ingest_feed(feed, snapshots, f"{run_folder}/quarantine"),
        "report": lambda: publish_change_report(snapshots, securities, report_path),
        "refresh": lambda: write_table(
            refresh_watchlist(report_path, pages, history).unfilled,
            f"{run_folder}/unfilled",
        ),
        "profile": lambda: write_table(
            profile_watchlist(spark, report_path, history.read), profiles_path
        ),
    }
    for stage_name, run_stage in stages.items():
        marker_path = f"{run_folder}/_finished/{stage_name}"
        if storage.exists(spark, marker_path):
            log.info("stage %s has already finished", stage_name)
        else:
            run_stage()
            storage.touch(spark, marker_path)
    return spark.read.parquet(profiles_path)
