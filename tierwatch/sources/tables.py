"""Readers for the raw input tables, stored as Parquet files or directories under one root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierwatch.levels import SERIES_KEY
from tierwatch.operators.cleaning import Codes, drop_missing_keys, typed_history
from tierwatch.operators.concentration import Market, text_tier_sums
from tierwatch.operators.distribution import distributions
from tierwatch.operators.snapshots import Snapshots, TextSnapshots
from tierwatch.sources.feed import Feed
from tierwatch.sources.files import FILES_SCHEMA
from tierwatch.sources.securities import (
    clean_requests,
    get_distinct_stock_ids,
    get_latest_names,
)

SCHEMAS = {
    "holding_levels": "level_no int, min_shares bigint, max_shares bigint",
    "feed_downloads": "download_id bigint, fetched_at timestamp, header_line string",
    "feed_lines": "line_id bigint, download_id bigint, line_text string",
    "snapshot_rows": (
        "row_id bigint, stock_id string, data_date string, level_no string, holders string, shares string, pct string"
    ),
    "history_rows": (
        "row_id bigint, stock_id string, data_date string, seq_no string, level_label string, "
        "holders string, shares string, pct string"
    ),
    "result_pages": "page_id bigint, stock_id string, data_date date, fetched_at timestamp, html string",
    "archive_files": FILES_SCHEMA,
    "security_list": "line_id bigint, stock_id string, stock_name string",
    "watch_requests": "request_id bigint, requested_at timestamp, stock_id string, wanted_date date",
}


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``SCHEMAS``, each stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def scan(self, name: str) -> DataFrame:
        """Read the raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. The braces make the path a glob, so it can match a file or a directory."""
        return stream_table(self.spark, name, f"{self.folder}/{{{name}.parquet}}")

    def keys(self, name: str) -> DataFrame:
        """Return a text table's parsed (security, date) keys, one row per distinct pair of raw values."""
        return drop_missing_keys(self.scan(name).select(*SERIES_KEY).distinct())

    def snapshots(self) -> Snapshots:
        """Return the stored snapshots."""
        return TextSnapshots(self.scan("snapshot_rows"))

    def tier_sums(self) -> DataFrame:
        """Aggregate the snapshots to one row of tier sums per security and date."""
        return text_tier_sums(self.scan("snapshot_rows"))

    def market(self) -> Market:
        """Return a ``Market`` covering all stored weeks, for week-over-week analysis."""
        return Market.of(self.tier_sums())

    def distributions(self) -> DataFrame:
        """Aggregate the snapshots to one row of counts by level per security and date."""
        return distributions(self.snapshots().read())

    def history(self, codes: Codes | None = None) -> DataFrame:
        """Parse the history rows. Uses the files' schema, so a missing column raises instead of reading as null."""
        return typed_history(self.spark.read.parquet(self._path("history_rows")), codes)

    def feed(self) -> Feed:
        """Return the downloads and lines of the market-wide feed."""
        return Feed(self.scan("feed_downloads"), self.scan("feed_lines"))

    def pages(self) -> DataFrame:
        """Return the fetched pages."""
        return self.scan("result_pages")

    def securities(self) -> DataFrame:
        """Return the listed securities with their latest names."""
        return get_latest_names(self.scan("security_list"))

    def requests(self) -> DataFrame:
        """Return the deduplicated user requests."""
        return clean_requests(self.scan("watch_requests"))

    def requested_codes(self) -> DataFrame:
        """Return the distinct stock IDs that users have requested."""
        return get_distinct_stock_ids(self.scan("watch_requests"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
