"""Streaming jobs for feed lines and snapshot rows. The cost of a batch scales with the dates it affects."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwatch.functions.dates import is_in_dates
from tierwatch.operators.calendar import distinct_dates
from tierwatch.operators.concentration import (
    SUMS_SCHEMA,
    Market,
    merge_tier_sums,
    text_tier_sums,
)
from tierwatch.operators.ingest import ACCEPTED_SCHEMA, feed_snapshots
from tierwatch.operators.signals import change_alerts
from tierwatch.plans.reports import publish_change_report
from tierwatch.plans.snapshots import sifted_feed
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.stores import snapshot_store
from tierwatch.sources.feed import Feed
from tierwatch.streaming.runner import StreamRun

ALERT_SCHEMA = (
    "stock_id string, data_date date, prev_date date, "
    "pct_prev double, pct_curr double, pct_change double, direction string"
)


def stream_change_report(
    feed: Feed,
    store: DatePartitionedTable,
    securities: DataFrame | None,
    report_path: str,
    quarantine_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Update the snapshot store and republish the change report as ``feed.lines`` arrive.

    A download may span batches or arrive out of order, so accepted lines are stored by date and each affected
    date's snapshot is rebuilt from all of its lines. Pre-existing snapshots are backed up, and restored if the
    date's latest download turns out to contain only bonds and adjustments.

    ``feed.downloads`` is static, so it must already contain the header of every download this run will process.
    """
    lines_table = DatePartitionedTable(
        store.spark, f"{run.folder}/lines", ACCEPTED_SCHEMA
    )
    backup_store = snapshot_store(store.spark, f"{run.folder}/displaced")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with sifted_feed(
            Feed(feed.downloads, batch), f"{quarantine_path}/batch_id={batch_id}"
        ) as accepted:
            batch_dates = set(distinct_dates(accepted))
            if restated_dates := batch_dates.intersection(store.dates()).difference(
                lines_table.dates()
            ):
                backup_store.replace(store.read(restated_dates))
            lines_table.replace_batch(accepted, batch_id)
        if empty_dates := store.replace_dates(
            feed_snapshots(lines_table.read(batch_dates)), batch_dates
        ):
            store.replace(backup_store.read(empty_dates))
        publish_change_report(store, securities, report_path)

    return run.start(feed.lines, process_batch)


def get_alert_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table for ``stream_change_alerts``."""
    return DatePartitionedTable(spark, path, ALERT_SCHEMA)


def stream_change_alerts(
    snapshot_rows: DataFrame,
    alerts: DatePartitionedTable,
    run: StreamRun,
    threshold: float = 2,
) -> StreamingQuery:
    """Update ``alerts`` with weekly changes of at least ``threshold`` percentage points.

    Raw snapshot rows may arrive in any order. Each batch stores partial tier sums that are merged across batches.
    Alerts are then recomputed for each affected date and the next snapshot date, which corrects or retracts any
    that late rows invalidate.
    """
    sums_table = DatePartitionedTable(alerts.spark, f"{run.folder}/sums", SUMS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sums_table.replace_batch(text_tier_sums(batch), batch_id)
        batch_dates = sums_table.dates_of_batch(batch_id)
        calendar = sums_table.dates()
        prev_by_date = {
            curr: prev
            for prev, curr in pairwise(calendar)
            if batch_dates & {prev, curr}
        }
        market = Market(
            merge_tier_sums(sums_table.read({*prev_by_date, *prev_by_date.values()})),
            calendar,
        )
        alerts.replace_dates(
            change_alerts(market, threshold).where(is_in_dates(prev_by_date)),
            prev_by_date,
        )

    return run.start(snapshot_rows, process_batch)
