"""Build fetch worklists that avoid redundant requests. Each page covers one security and date and takes seconds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.cells import parse_columns
from tierwatch.functions.dates import date_array
from tierwatch.functions.labels import is_summary
from tierwatch.levels import BUCKET_LEVELS, SERIES_KEY
from tierwatch.operators.cleaning import Codes, code_table, select_securities
from tierwatch.operators.history import stored_dates
from tierwatch.operators.ranking import number_rows


def missing_dates(
    codes: Codes, calendar: Sequence[date], history: DataFrame, incremental: bool = True
) -> DataFrame:
    """Return the (code, calendar date) pairs missing from history, or all pairs if ``incremental`` is false."""
    pairs = code_table(history.sparkSession, codes).withColumn(
        "data_date", F.explode(date_array(calendar))
    )
    if not incremental:
        return pairs
    return pairs.join(
        select_securities(stored_dates(history), codes), SERIES_KEY, "left_anti"
    )


def mark_fetched(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``has_page``: whether any page, valid or not, has been fetched for the security and date."""
    fetched = stored_dates(parse_columns(pages, "stock_id")).withColumn(
        "has_page", F.lit(True)
    )
    return pairs.join(fetched, SERIES_KEY, "left").fillna({"has_page": False})


def fetch_attempts(page_rows: DataFrame) -> DataFrame:
    """Return the attempt count, maximum levels on a single page and latest page ID per security and date.

    ``page_rows`` must include the pages that yielded no data.
    """
    bucket_label = F.when(~is_summary("level_label"), F.col("level_label"))
    pages = page_rows.groupBy(*SERIES_KEY, "page_id", "fetched_at").agg(
        F.count_distinct(bucket_label).alias("buckets")
    )
    return (
        pages.dropna(subset="stock_id")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("buckets").cast("int").alias("best_buckets"),
            F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("last_page_id"),
        )
    )


def refetch_list(attempts: DataFrame) -> DataFrame:
    """Return the rows of ``fetch_attempts`` for which no single page had all levels."""
    return attempts.where(F.col("best_buckets") < len(BUCKET_LEVELS))


def fetch_queue(
    missing: DataFrame, attempts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``missing`` pairs that have no complete page yet, numbered by fetch priority.

    Pairs are ordered by most requests for that exact date, then fewest failed attempts, then latest date.
    """
    request_counts = requests.groupBy(
        "stock_id", F.col("wanted_date").alias("data_date")
    ).agg(F.count("*").alias("requests"))
    enriched = (
        missing.join(attempts, SERIES_KEY, "left")
        .join(request_counts, SERIES_KEY, "left")
        .fillna(0)
    )
    pending = refetch_list(enriched).select(*SERIES_KEY, "requests", "attempts")
    return number_rows(
        pending,
        [F.desc("requests"), "attempts", F.desc("data_date"), "stock_id"],
        name="queue_no",
    )
