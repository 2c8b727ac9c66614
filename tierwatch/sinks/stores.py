"""The typed snapshot and history stores that the jobs maintain. Files are sorted by code for row group skipping."""

from pyspark.sql import SparkSession

from tierwatch.sinks.dated import DatePartitionedTable

# ``row_id`` orders the rows within a date and is the tiebreaker for duplicate totals. ``download_id`` identifies
# the source feed download, and is null for rows loaded from other sources.
SNAPSHOT_SCHEMA = (
    "row_id bigint, stock_id string, data_date date, level_no int, "
    "holders bigint, shares bigint, pct decimal(7,2), download_id bigint"
)

# The last three columns track a row's source page, so that a stale page never overwrites a newer one.
# In a compacted row they are null, and ``versions`` is the number of appended rows merged into it.
# ``origin`` is ``stored`` for loaded rows, ``page`` for fetched rows and ``snapshot`` for backfilled rows.
HISTORY_SCHEMA = (
    "stock_id string, data_date date, level_label string, seq_no int, "
    "holders bigint, shares bigint, pct decimal(7,2), "
    "origin string, versions bigint, fetched_at timestamp, page_id bigint, row_no int"
)


def snapshot_store(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of weekly market-wide snapshots."""
    return DatePartitionedTable(spark, path, SNAPSHOT_SCHEMA)


def history_store(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the history table, which has one row per security, date and level label."""
    return DatePartitionedTable(spark, path, HISTORY_SCHEMA)
