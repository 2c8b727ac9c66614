"""Extract holding tables and available dates from fetched web pages, each covering one security and date.

Pages have the columns ``page_id, stock_id, data_date, fetched_at, html`` and may be delivered more than once.
Deduplication runs after extraction, so that only narrow rows are shuffled and not the HTML.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.cells import parse_date, parse_columns
from tierwatch.functions.evaluation import pushdown_barrier
from tierwatch.functions.headers import PAGE_HEADERS
from tierwatch.functions.html import (
    extract_element_by_id,
    elements,
    extract_option_values,
    split_on_closing_tag,
    strip_comments_and_scripts,
    visible_text,
)
from tierwatch.levels import HISTORY_COLUMNS
from tierwatch.operators.calendar import distinct_dates

PAGE_COLUMNS = ["page_id", "stock_id", "data_date", "fetched_at"]

# The holding table is the first table with at least this many rows; the search form above it is a smaller table.
MIN_TABLE_ROWS = 11
DATE_SELECTOR_ID = "scaDate"


def _extract_holding_tables(pages_df: DataFrame, min_rows: int) -> DataFrame:
    """Extract each page's holding table as its column ``layout`` and the ``cells`` of its data rows.

    A row with fewer cells than headers is null. The whole array is null if the code or a required column is missing.
    """
    tables = F.transform(
        split_on_closing_tag(strip_comments_and_scripts(F.col("html")), "table"),
        lambda table: split_on_closing_tag(table, "tr"),
    )
    holding_table = F.get(F.filter(tables, lambda rows: F.size(rows) >= min_rows), 0)
    tables_df = (
        parse_columns(pages_df, "stock_id")
        .withColumn("rows", holding_table)
        .withColumn(
            "headers", F.transform(elements(F.get("rows", 0), "th"), visible_text)
        )
        .withColumn("layout", PAGE_HEADERS.positions("headers"))
    )
    body_rows = F.transform(
        F.slice("rows", 2, F.size("rows")), lambda row: elements(row, "td")
    )
    complete_rows = F.transform(
        body_rows, lambda cells: F.when(F.size(cells) >= F.size("headers"), cells)
    )
    is_valid_page = PAGE_HEADERS.complete("layout") & F.col("stock_id").isNotNull()
    return tables_df.select(
        *PAGE_COLUMNS,
        "layout",
        pushdown_barrier(F.when(is_valid_page, complete_rows)).alias("cells"),
    )


def parse_page_rows(
    pages_df: DataFrame, min_rows: int = MIN_TABLE_ROWS, keep_empty: bool = False
) -> DataFrame:
    """Parse each page's holding table into typed rows, without deduplicating pages.

    ``row_no`` is the 1-based position below the header, counting incomplete rows that were dropped. With
    ``keep_empty``, a page with no valid rows emits one row whose ``row_no`` and parsed fields are null.
    """
    numbered_rows = F.transform(
        "cells",
        lambda cells, index: F.struct(
            (index + 1).alias("row_no"), F.transform(cells, visible_text).alias("text")
        ),
    )
    valid_rows = F.filter(numbered_rows, lambda row: row["text"].isNotNull())
    exploded_df = _extract_holding_tables(pages_df, min_rows).select(
        "*", F.inline_outer(valid_rows) if keep_empty else F.inline(valid_rows)
    )
    cells = (
        F.get("text", F.col(f"layout.{column}")).alias(column)
        for column in PAGE_HEADERS.patterns
    )
    return parse_columns(
        exploded_df.select(*PAGE_COLUMNS, "row_no", *cells), *PAGE_HEADERS.patterns
    )


def extract_table_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the table rows from ``parse_page_rows`` output, deduplicating redelivered pages."""
    return (
        parsed_df.where("row_no IS NOT NULL")
        .select("page_id", "row_no", *HISTORY_COLUMNS)
        .distinct()
    )


def get_empty_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages with no valid rows, given the output of ``parse_page_rows`` with ``keep_empty``."""
    return parsed_df.where("row_no IS NULL").select(*PAGE_COLUMNS).distinct()


def page_yields(pages_df: DataFrame) -> DataFrame:
    """Count the valid table rows of each delivered page as ``row_count``. Supports streaming DataFrames."""
    row_count = F.coalesce(F.array_size(F.array_compact("cells")), F.lit(0))
    return _extract_holding_tables(pages_df, MIN_TABLE_ROWS).select(
        *PAGE_COLUMNS, row_count.alias("row_count")
    )


def _extract_date_selector() -> Column:
    return extract_element_by_id(
        strip_comments_and_scripts(F.col("html")), "select", DATE_SELECTOR_ID
    ).alias("selector")


def _explode_selector_dates(selectors_df: DataFrame) -> DataFrame:
    """Explode each selector into one row per date. Most pages share a selector, so callers deduplicate first."""
    options_df = selectors_df.select(
        "*", F.explode(extract_option_values(F.col("selector"))).alias("option")
    )
    option_text_df = options_df.withColumn("option", visible_text(F.col("option")))
    return option_text_df.select(
        *selectors_df.columns,
        pushdown_barrier(parse_date("option")).alias("offered_date"),
    ).dropna()


def extract_calendar(pages_df: DataFrame) -> DataFrame:
    """Return ``offered_date, page_count``: each date in the date selectors and the number of pages listing it."""
    selectors_df = pages_df.groupBy(_extract_date_selector()).agg(
        F.count_distinct("page_id").alias("pages")
    )
    dates_df = (
        _explode_selector_dates(
            selectors_df.withColumn("digest", F.sha2("selector", 256))
        )
        .drop("selector")
        .distinct()
    )
    return dates_df.groupBy("offered_date").agg(F.sum("pages").alias("page_count"))


def collect_offered_dates(pages_df: DataFrame) -> list[date]:
    """Collect the distinct selector dates in ascending order. Cheaper than ``extract_calendar``, which counts pages."""
    return distinct_dates(
        _explode_selector_dates(pages_df.select(_extract_date_selector()).distinct()),
        "offered_date",
    )
