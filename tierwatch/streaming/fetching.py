"""Streaming jobs that monitor fetch health, page freshness and timely fulfilment of user requests."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwatch.functions.cells import clean_text
from tierwatch.functions.dates import is_in_dates, to_utc_date
from tierwatch.operators.monitoring import (
    fetch_health,
    page_freshness,
    request_fulfilment,
)
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.partitioned import BucketedTable
from tierwatch.sources.pages import PAGE_COLUMNS, page_yields
from tierwatch.streaming.runner import StreamRun

_PAGE_ROW_COUNT_SCHEMA = (
    "day date, page_id bigint, stock_id string, fetched_at timestamp, row_count int"
)
HEALTH_SCHEMA = "fetch_day date, fetch_hour int, page_count bigint, failed_pages bigint, rows_extracted bigint, securities bigint"
_FRESHNESS_SCHEMA = "stock_id string, newest_asked date, newest_received date, last_fetch_failed boolean"

_REQUEST_COLUMNS = ["day", "request_id", "requested_at", "stock_id", "wanted_date"]
_REQUEST_SCHEMA = "day date, request_id bigint, requested_at timestamp, stock_id string, wanted_date date"
_EVENT_SCHEMA = (
    f"{_REQUEST_SCHEMA}, page_id bigint, data_date date, fetched_at timestamp"
)
FULFILMENT_SCHEMA = f"{_REQUEST_SCHEMA}, page_id bigint, wait_seconds bigint"


def get_health_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table for ``stream_fetch_health``."""
    return DatePartitionedTable(
        spark, path, HEALTH_SCHEMA, sort_by="fetch_hour", date_column="fetch_day"
    )


def stream_fetch_health(
    pages: DataFrame, table: DatePartitionedTable, run: StreamRun
) -> StreamingQuery:
    """Update ``table`` with ``fetch_health`` metrics as pages arrive.

    Exact distinct counts need every page ID, however old. Spark's state store would hold them on the executors
    indefinitely, so they go in a table partitioned by day, and each batch recomputes only the days it contains.
    """
    row_counts = DatePartitionedTable(
        table.spark, f"{run.folder}/pages", _PAGE_ROW_COUNT_SCHEMA, date_column="day"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        row_counts.replace_batch(batch, batch_id)
        table.replace(
            fetch_health(row_counts.read(row_counts.dates_of_batch(batch_id)))
        )

    return run.start(
        page_yields(pages).withColumn("day", to_utc_date("fetched_at")), process_batch
    )


def get_freshness_table(
    spark: SparkSession, path: str, buckets: int = BucketedTable.buckets
) -> BucketedTable:
    """Return the output table for ``stream_page_freshness``."""
    return BucketedTable(spark, path, _FRESHNESS_SCHEMA, buckets)


def stream_page_freshness(
    pages: DataFrame, table: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert ``page_freshness`` into ``table`` as pages arrive, rewriting only the affected buckets.

    Max aggregations tolerate duplicate and late pages, so Spark's state store is enough: one row per security.
    """
    return run.start(
        page_freshness(page_yields(pages)),
        lambda updates, _: table.upsert(updates),
        mode="update",
    )


def get_fulfilment_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table for ``stream_request_fulfilment``, partitioned by UTC request date."""
    return DatePartitionedTable(spark, path, FULFILMENT_SCHEMA, date_column="day")


def _expand_days(days: Iterable[date], offset_days: int) -> set[date]:
    """Return the given days together with each one shifted by ``offset_days``."""
    return {day + timedelta(days=offset) for day in days for offset in (0, offset_days)}


def stream_request_fulfilment(
    requests: DataFrame, pages: DataFrame, table: DatePartitionedTable, run: StreamRun
) -> StreamingQuery:
    """Match each request to the first non-empty page fetched for it within a day. Unmatched requests get nulls.

    A stream-stream outer join requires a watermark, which would drop late rows. Instead, both streams are stored
    by UTC day, and each batch rejoins only the requests from the days it contains and the day before each.
    """
    events = DatePartitionedTable(
        table.spark, f"{run.folder}/events", _EVENT_SCHEMA, date_column="day"
    )
    request_events = requests.withColumns(
        {"stock_id": clean_text("stock_id"), "day": to_utc_date("requested_at")}
    )
    page_events = (
        page_yields(pages)
        .where("row_count > 0")
        .select(*PAGE_COLUMNS, to_utc_date("fetched_at").alias("day"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events.replace_batch(batch, batch_id)
        days = _expand_days(events.dates_of_batch(batch_id), -1)
        stored_events = events.read(_expand_days(days, +1))
        affected_requests = stored_events.where(
            F.col("request_id").isNotNull() & is_in_dates(days, "day")
        ).select(*_REQUEST_COLUMNS)
        table.replace(
            request_fulfilment(
                affected_requests.distinct(), stored_events.dropna(subset="page_id")
            )
        )

    return run.start(
        request_events.unionByName(page_events, allowMissingColumns=True), process_batch
    )
