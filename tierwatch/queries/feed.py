"""Queries on the market-wide feed and the snapshot store that it populates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.levels import MEASURE_COLUMNS, SNAPSHOT_KEY
from tierwatch.operators import ingest
from tierwatch.plans.snapshots import describe_dates, ingest_feed, load_snapshots
from tierwatch.sinks.stores import snapshot_store
from tierwatch.sources.feed import parse_feed
from tierwatch.sources.tables import Tables
from tierwatch.storage import materialize, work_folder


def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed feed into a new snapshot store, and return the store's rows.

    Returns one row per security, date and level. Only the latest download of each date is used, excluding bonds
    and adjustment rows. Invalid lines go to a quarantine table.
    """
    work_dir = work_folder(spark, "ingest")
    store = snapshot_store(spark, f"{work_dir}/snapshots")
    ingest_feed(Tables(spark, folder).feed(), store, f"{work_dir}/quarantine")
    return store.read().select(
        *SNAPSHOT_KEY, *MEASURE_COLUMNS, F.year("data_date").alias("data_year")
    )


def replace_snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to a store that already holds the earlier snapshots, and return control totals per date.

    A restated week's partition is fully overwritten, which removes any security that the source withdrew.
    ``outcome`` indicates whether a date was replaced, added or kept.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "replace")
    store = load_snapshots(tables.snapshots().read(), f"{work_dir}/snapshots")
    existing_dates = store.dates()
    return describe_dates(
        store,
        existing_dates,
        ingest_feed(tables.feed(), store, f"{work_dir}/quarantine"),
    )


def feed_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's lines by download and ingest outcome.

    The counts reconcile with the total line count, which shows that no line is silently dropped.
    """
    return ingest.feed_line_audit(parse_feed(Tables(spark, folder).feed()))


def feed_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two latest downloads of each week that was downloaded more than once.

    Returns one row per security and level that was added, removed or changed, with the old and new values.
    """
    return ingest.feed_restatements(
        materialize(ingest.accepted_lines(parse_feed(Tables(spark, folder).feed())))
    )
