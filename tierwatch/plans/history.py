"""Load the history store, refresh it from fetched pages, and export it."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.cells import parse_columns
from tierwatch.functions.dates import date_key, is_in_dates
from tierwatch.levels import SERIES_KEY
from tierwatch.operators import history as merge
from tierwatch.operators.calendar import distinct_dates
from tierwatch.operators.cleaning import Codes, get_rows_missing_keys, typed_history
from tierwatch.operators.joins import KeyBloomFilter, broadcast_or_repartition
from tierwatch.operators.movers import WATCHLIST_SIZE
from tierwatch.operators.sizing import repartition_by_hash
from tierwatch.operators.worklists import missing_dates
from tierwatch.plans.concurrency import run_concurrently
from tierwatch.plans.reports import scan_report, watchlist_codes
from tierwatch.sinks.csv import read_csv, write_csv_per
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.stores import history_store
from tierwatch.sinks.tables import write_table
from tierwatch.sources.pages import collect_offered_dates, parse_page_rows
from tierwatch.storage import materialize

# Export schema for history files: column name -> (published header, data type).
EXPORT_COLUMNS = {
    "data_date": ("date", "string"),
    "seq_no": ("序", "int"),
    "level_label": ("持股/單位數分級", "string"),
    "holders": ("人數", "bigint"),
    "shares": ("股數/單位數", "bigint"),
    "pct": ("占集保庫存數比例 (%)", "decimal(7,2)"),
    "stock_id": ("stock_id", "string"),
}


class RefreshResult(NamedTuple):
    """The page rows a refresh accepted, with their ``outcome``, and the requested dates that no page covered."""

    changes: DataFrame
    unfilled: DataFrame


def merge_history(
    history: DataFrame, store: DatePartitionedTable, *passthrough_cols: str
) -> DataFrame:
    """Upsert the latest typed history row per key, and return the accepted rows with their ``outcome``.

    All other stored rows are preserved, as are rows sourced from a page. Repeating the merge writes nothing.
    """
    store.finish_rewrite()
    changes = pending_changes(
        store, materialize(merge.compact_history(history, *passthrough_cols))
    )
    apply_changes(store, changes)
    return changes


def load_history(history: DataFrame, store_path: str) -> DatePartitionedTable:
    """Upsert into the store at ``store_path`` with ``merge_history``. An empty store is written directly."""
    store = history_store(history.sparkSession, store_path)
    store.finish_rewrite()
    if store.dates():
        merge_history(history, store)
    else:
        store.replace(merge.compact_history(history), max_rows=history.count())
    return store


def compact_history_rows(
    raw_rows: DataFrame, store_path: str, quarantine_path: str
) -> DatePartitionedTable:
    """Parse appended raw rows and load them with ``load_history``. Rows missing a code or date are quarantined."""
    store, _ = run_concurrently(
        raw_rows.sparkSession,
        lambda: load_history(typed_history(raw_rows), store_path),
        lambda: write_table(
            get_rows_missing_keys(raw_rows).hint("rebalance"), quarantine_path
        ),
    )
    return store


def pending_changes(store: DatePartitionedTable, incoming: DataFrame) -> DataFrame:
    """Compute ``history_changes`` for materialized ``incoming`` rows, against matching securities and dates only."""
    existing = store.read(distinct_dates(incoming))
    incoming_keys = broadcast_or_repartition(
        merge.stored_dates(incoming), existing, *SERIES_KEY
    )
    return materialize(
        merge.history_changes(
            existing.join(incoming_keys, SERIES_KEY, "left_semi"), incoming
        )
    )


def apply_changes(
    store: DatePartitionedTable,
    changes: DataFrame,
    rewrite_for: Sequence[str] = ("updated",),
) -> None:
    """Write ``pending_changes``. A date partition with an outcome in ``rewrite_for`` is rewritten with all its changes.

    Other partitions only have their inserted rows appended as a new file.
    """
    outcomes = changes.select("data_date", "outcome").distinct().collect()
    rewrite_dates = {day for day, outcome in outcomes if outcome in rewrite_for}
    append_dates = {
        day for day, outcome in outcomes if outcome == "inserted"
    } - rewrite_dates
    if rewrite_dates:
        store.rewrite(
            merge.upsert_history(
                store.read(rewrite_dates), changes.where(is_in_dates(rewrite_dates))
            )
        )
    if append_dates:
        store.append(
            changes.where(is_in_dates(append_dates) & (F.col("outcome") == "inserted"))
        )


def refresh_history(
    codes: Codes,
    pages: DataFrame,
    store: DatePartitionedTable,
    incremental: bool = True,
    calendar: Sequence[date] | None = None,
) -> RefreshResult:
    """Load the available dates that the store is missing for ``codes``, using the pages fetched so far.

    If ``incremental`` is false, all available dates are reloaded and corrected values overwrite stored ones.
    A Bloom filter drops irrelevant pages at scan time, so no HTML is ever shuffled. Pass the available dates
    as ``calendar``, if known, to save a pass over the pages.
    """
    store.finish_rewrite()
    calendar = collect_offered_dates(pages) if calendar is None else calendar
    target_keys = materialize(
        missing_dates(codes, calendar, store.read(calendar), incremental)
    )
    candidate_pages = KeyBloomFilter(target_keys.select(*SERIES_KEY)).possible(
        parse_columns(pages, "stock_id"), *SERIES_KEY
    )
    page_rows = materialize(parse_page_rows(candidate_pages))
    # Force a sort-merge join: Spark estimates the pair count from the codes alone and would broadcast millions of rows.
    partitioned_keys = repartition_by_hash(
        target_keys, page_rows.count() + target_keys.count(), *SERIES_KEY
    ).hint("merge")
    incoming = materialize(
        merge.dedupe_page_rows(page_rows).join(partitioned_keys, SERIES_KEY)
    )
    if incremental:
        changes = incoming.withColumn("outcome", F.lit("inserted"))
        store.append(changes)
    else:
        changes = pending_changes(store, incoming)
        apply_changes(store, changes)
    return RefreshResult(
        changes,
        unfilled=target_keys.join(
            merge.stored_dates(incoming), SERIES_KEY, "left_anti"
        ),
    )


def refresh_watchlist(
    report_path: str,
    pages: DataFrame,
    store: DatePartitionedTable,
    size: int = WATCHLIST_SIZE,
) -> RefreshResult:
    """Run ``refresh_history`` for the top securities of the published change report."""
    return refresh_history(
        watchlist_codes(scan_report(store.spark, report_path), size), pages, store
    )


def fill_from_snapshots(
    snapshots: DataFrame, holding_levels: DataFrame, store: DatePartitionedTable
) -> DataFrame:
    """Backfill missing dates from valid snapshots to avoid fetching them, and return the new rows."""
    store.finish_rewrite()
    new_rows = materialize(
        merge.history_from_snapshots(snapshots, store.read(), holding_levels)
    )
    store.append(new_rows)
    return new_rows


def export_history(
    history: DataFrame, folder: str, max_rows: int | None = None
) -> DataFrame:
    """Write merged history as one CSV file per security, and return a manifest built by reading the files back.

    ``max_rows`` is an upper bound on the row count. It is only used to size tasks, and avoids a ``count()``.
    """
    max_rows = history.count() if max_rows is None else max_rows
    headers = {column: header for column, (header, _) in EXPORT_COLUMNS.items()}
    formatted = (
        history.withColumn("data_date", date_key("data_date"))
        .select(*headers)
        .withColumnsRenamed(headers)
    )
    write_csv_per(
        formatted,
        folder,
        "stock_id",
        [headers["data_date"], headers["seq_no"]],
        max_rows=max_rows,
    )

    schema = ", ".join(
        f"`{header}` {data_type}" for header, data_type in EXPORT_COLUMNS.values()
    )
    exported = parse_columns(
        read_csv(history.sparkSession, folder, schema).toDF(*headers), "data_date"
    )
    return exported.groupBy("stock_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("data_date").alias("date_count"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
        F.count_distinct("level_label").alias("label_count"),
        F.zeroifnull(F.sum("holders")).alias("holders_sum"),
        F.zeroifnull(F.sum("shares")).alias("shares_sum"),
    )
