"""Read the market-wide feed. Each download is one CSV file, parsed using its own header."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.functions.cells import WHITESPACE, parse_columns
from tierwatch.functions.csv import split_fields, strip_bom
from tierwatch.functions.evaluation import pushdown_barrier
from tierwatch.functions.headers import FEED_HEADERS
from tierwatch.levels import MEASURE_COLUMNS, SERIES_KEY
from tierwatch.operators.joins import broadcast_if_small
from tierwatch.operators.ranking import number_rows
from tierwatch.sources.lines import scan_lines
from tierwatch.storage import materialize

LINE_COLUMNS = ["download_id", "line_id", "line_text"]


class Feed(NamedTuple):
    """Raw feed data: ``downloads`` (``download_id, header_line``) and ``lines`` (``download_id, line_id, line_text``).

    Higher IDs indicate later downloads and lines.
    """

    downloads: DataFrame
    lines: DataFrame


def scan_feed(spark: SparkSession, path: str) -> Feed:
    """Read landed feed files, assigning each a ``download_id`` in order of modification time, then path."""
    lines_df = materialize(scan_lines(spark, path))
    headers_df = lines_df.where("line_id = 0").selectExpr(
        "file_path", "modified_at", "line_text AS header_line"
    )
    downloads_df = number_rows(
        headers_df, order=["modified_at", "file_path"], name="download_id"
    )
    download_ids_df = broadcast_if_small(
        downloads_df.select("file_path", "download_id")
    )
    return Feed(
        downloads_df,
        lines_df.where("line_id > 0")
        .join(download_ids_df, "file_path")
        .select(*LINE_COLUMNS),
    )


def _parse_header_layouts(downloads_df: DataFrame) -> DataFrame:
    """Return the column count and positions for each download whose header has all required columns."""
    trim_pattern = f"^{WHITESPACE}+|{WHITESPACE}+$"
    headers = F.transform(
        split_fields(strip_bom("header_line")),
        lambda header: F.regexp_replace(header, trim_pattern, ""),
    )
    return (
        downloads_df.select("download_id", headers.alias("headers"))
        .select(
            "download_id",
            F.size("headers").alias("width"),
            pushdown_barrier(FEED_HEADERS.positions("headers")),
        )
        .toDF("download_id", "width", "layout")
        .where(FEED_HEADERS.complete("layout"))
    )


def parse_feed(feed: Feed) -> DataFrame:
    """Parse every line into typed columns and add a rejection ``reason``, which is null for valid lines.

    * ``bad_header``: the download is unknown or is missing a required column.
    * ``bad_shape``: the line is null, or its field count differs from the header's.
    * ``no_key``: the line has no security code or no parseable date.
    """
    layouts_df = broadcast_if_small(_parse_header_layouts(feed.downloads))
    fields_df = feed.lines.join(layouts_df, "download_id", "left").withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    raw_df = fields_df.select(
        *LINE_COLUMNS,
        *(
            F.get("fields", F.col(f"layout.{column}")).alias(column)
            for column in FEED_HEADERS.patterns
        ),
        F.when(F.col("width").isNull(), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape")
        .alias("flaw"),
    )
    missing_key_reason = F.when(
        F.col("stock_id").isNull() | F.col("data_date").isNull(), "no_key"
    )
    validated_df = parse_columns(raw_df, *SERIES_KEY).select(
        "*", pushdown_barrier(F.coalesce("flaw", missing_key_reason)).alias("reason")
    )
    return parse_columns(validated_df, "level_no", *MEASURE_COLUMNS).drop("flaw")
