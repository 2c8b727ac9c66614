"""Load the snapshot store and update it from the feed."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import is_in_dates
from tierwatch.levels import TOP_LEVEL
from tierwatch.operators.calendar import distinct_dates
from tierwatch.operators.ingest import accepted_lines, feed_snapshots, rejected_lines
from tierwatch.plans.concurrency import run_concurrently
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.stores import snapshot_store
from tierwatch.sinks.tables import write_table
from tierwatch.sources.feed import Feed, parse_feed
from tierwatch.storage import get_checkpoint_folder, staging_folder


def load_snapshots(snapshots: DataFrame, store_path: str) -> DatePartitionedTable:
    """Write typed snapshot rows as is, overwriting their date partitions."""
    store = snapshot_store(snapshots.sparkSession, store_path)
    store.replace(snapshots.withColumn("download_id", F.lit(None).cast("bigint")))
    return store


@contextmanager
def sifted_feed(feed: Feed, quarantine_path: str) -> Iterator[DataFrame]:
    """Parse the feed once, quarantine the rejected lines with their reasons, and yield the accepted lines.

    The parsed lines are staged as Parquet, so each later step reads only the columns that it needs.
    """
    spark = feed.lines.sparkSession
    parsed = parse_feed(feed).withColumn(
        "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
    )
    with staging_folder(spark, get_checkpoint_folder(spark)) as staging_path:
        parsed.write.parquet(staging_path)
        parsed = spark.read.schema(parsed.schema).parquet(staging_path)
        write_table(rejected_lines(parsed).hint("rebalance"), quarantine_path)
        yield accepted_lines(parsed)


def ingest_feed(
    feed: Feed, store: DatePartitionedTable, quarantine_path: str
) -> list[date]:
    """Overwrite the partition for each date in the feed, including late-arriving ones, and return those dates."""
    with sifted_feed(feed, quarantine_path) as accepted:
        snapshots = feed_snapshots(accepted)
        _, written_dates = run_concurrently(
            store.spark,
            lambda: store.replace(snapshots, max_rows=accepted.count()),
            lambda: distinct_dates(snapshots),
        )
    return written_dates


def describe_dates(
    store: DatePartitionedTable,
    existing_dates: Iterable[date],
    written_dates: Iterable[date],
) -> DataFrame:
    """Return control totals per stored date, with the last ingest's outcome: ``replaced``, ``added`` or ``kept``."""
    outcome = (
        F.when(~is_in_dates(written_dates), "kept")
        .when(is_in_dates(existing_dates), "replaced")
        .otherwise("added")
    )
    return (
        store.read()
        .groupBy("data_date")
        .agg(
            outcome.alias("outcome"),
            F.count("*").alias("row_count"),
            F.count_distinct("stock_id").alias("securities"),
            *(
                F.expr(
                    f"zeroifnull(sum(IF(level_no BETWEEN 1 AND {TOP_LEVEL}, {measure}, 0))) AS bucket_{measure}"
                )
                for measure in ("holders", "shares")
            ),
        )
    )
