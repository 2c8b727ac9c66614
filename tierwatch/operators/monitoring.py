"""Fetcher health metrics, computed from fetched pages and their ``row_count``. Input may contain duplicate pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_utc_wall_clock,
    to_utc_date,
)
from tierwatch.levels import SERIES_KEY
from tierwatch.operators.ordered import asof_join

SERVICE_HOURS = 24


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count pages, empty pages, extracted rows and distinct securities per UTC hour."""
    distinct_pages = pages.select(
        "page_id", "stock_id", "fetched_at", "row_count"
    ).distinct()
    hour_keys = to_utc_date("fetched_at").alias("fetch_day"), F.hour(
        to_utc_wall_clock("fetched_at")
    ).alias("fetch_hour")
    return distinct_pages.groupBy(*hour_keys).agg(
        F.count("*").alias("page_count"),
        F.count_if(F.col("row_count") == 0).alias("failed_pages"),
        F.sum("row_count").alias("rows_extracted"),
        F.count_distinct("stock_id").alias("securities"),
    )


def page_freshness(pages: DataFrame) -> DataFrame:
    """Return each security's latest requested date, latest date with data, and whether its last fetch failed."""
    has_data = F.col("row_count") > 0
    return (
        pages.dropna(subset="stock_id")
        .groupBy("stock_id")
        .agg(
            F.max("data_date").alias("newest_asked"),
            F.max(F.when(has_data, F.col("data_date"))).alias("newest_received"),
            F.max_by(~has_data, F.struct("fetched_at", "page_id")).alias(
                "last_fetch_failed"
            ),
        )
    )


def request_fulfilment(
    requests: DataFrame, pages: DataFrame, sla_hours: int = SERVICE_HOURS
) -> DataFrame:
    """Match each request to the first page fetched for it within ``sla_hours``, adding ``page_id`` and ``wait_seconds``.

    Uses a forward as-of join (on negated timestamps) in one-minute blocks, to avoid a many-to-many join
    between a popular security's requests and pages.
    """
    request_events = requests.selectExpr(
        "*", "wanted_date AS data_date", "-unix_micros(requested_at) AS countdown"
    )
    fetch_events = pages.selectExpr(
        *SERIES_KEY, "-unix_micros(fetched_at) AS countdown", "page_id", "fetched_at"
    )
    joined_df = asof_join(
        request_events,
        fetch_events,
        by=SERIES_KEY,
        on="countdown",
        block=60 * MICROS_PER_SECOND,
    )
    wait_micros = F.expr("unix_micros(fetched_at) - unix_micros(requested_at)")
    within_sla = wait_micros <= sla_hours * MICROS_PER_HOUR
    return joined_df.select(
        *requests.columns,
        F.when(within_sla, F.col("page_id")).alias("page_id"),
        F.when(within_sla, F.floor(wait_micros / MICROS_PER_SECOND)).alias(
            "wait_seconds"
        ),
    )
