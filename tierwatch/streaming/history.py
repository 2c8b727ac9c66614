"""Streaming jobs for fetched pages and scraped history rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwatch.levels import TIERS
from tierwatch.operators import profile
from tierwatch.operators.cleaning import typed_history
from tierwatch.operators.history import dedupe_page_rows
from tierwatch.operators.joins import salted_join
from tierwatch.plans.history import apply_changes, pending_changes
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.partitioned import BucketedTable
from tierwatch.sinks.tables import write_table
from tierwatch.sources.pages import get_empty_pages, parse_page_rows
from tierwatch.storage import materialize
from tierwatch.streaming.runner import StreamRun

_OBSERVATION_SCHEMA = "stock_id string, data_date date, level_label string, holders bigint, pct decimal(7,2), lower_bound bigint"
_PROFILE_SCHEMA = (
    "stock_id string, data_date date, pct_100 double, pct_400 double, pct_1000 double, "
    "holder_pct_100 double, holder_pct_400 double, holder_pct_1000 double, total_holders bigint"
)


def stream_history(
    pages: DataFrame, store: DatePartitionedTable, empty_pages_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert rows parsed from incoming pages into the history store, and record the pages with no rows."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_rows = materialize(parse_page_rows(batch, keep_empty=True))
        write_table(
            get_empty_pages(parsed_rows), f"{empty_pages_path}/batch_id={batch_id}"
        )
        incoming = materialize(dedupe_page_rows(parsed_rows.dropna(subset="row_no")))
        store.finish_rewrite()
        # Rewrite unchanged rows too, so an older page that arrives late cannot overwrite them.
        apply_changes(
            store,
            pending_changes(store, incoming),
            rewrite_for=("updated", "unchanged"),
        )

    return run.start(pages, process_batch)


def _drop_stale_observations(observations: DataFrame) -> DataFrame:
    """Drop observations before each security's latest profile date. This is safe because that date never decreases."""
    tier_rows = observations.where(profile.in_tier(min(TIERS)))
    latest_dates = tier_rows.groupBy("stock_id").agg(F.max("data_date").alias("newest"))
    joined = salted_join(observations, latest_dates, ["stock_id"], "left")
    return joined.where("newest IS NULL OR data_date >= newest").drop("newest")


def get_latest_profile_table(
    spark: SparkSession, path: str, buckets: int = BucketedTable.buckets
) -> BucketedTable:
    """Return the output table for ``stream_latest_profile``."""
    return BucketedTable(spark, path, _PROFILE_SCHEMA, buckets)


def stream_latest_profile(
    history_rows: DataFrame, table: BucketedTable, run: StreamRun
) -> StreamingQuery:
    """Update ``table`` with each security's latest profile as raw history rows arrive.

    Duplicates are removed however far apart they arrive, yet the state holds only about one date per security
    rather than every row seen. Each batch reads and writes only the buckets of its securities, and state updates
    are idempotent.
    """
    state = BucketedTable(
        table.spark, f"{run.folder}/state", _OBSERVATION_SCHEMA, table.buckets
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        observations = materialize(profile.dedupe_observations(typed_history(batch)))
        batch_buckets = state.buckets_of(observations)
        state.finish_rewrite()
        state.rewrite(
            _drop_stale_observations(
                observations.unionByName(state.read(batch_buckets))
            ).distinct()
        )
        table.replace(
            profile.as_doubles(
                profile.repair_profile(
                    profile.reported_concentration(state.read(batch_buckets))
                )
            )
        )

    return run.start(history_rows, process_batch)
