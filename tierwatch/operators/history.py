"""Deduplicate and upsert history to one row per security, date and label, and report its revisions and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.labels import TOTAL_LABEL, format_bucket_label
from tierwatch.levels import (
    BUCKET_LEVELS,
    MEASURE_COLUMNS,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    SERIES_KEY,
    SNAPSHOT_KEY,
    STORED_LEVELS,
    TOTAL_LEVEL,
)
from tierwatch.operators.calendar import distinct_dates, with_calendar
from tierwatch.operators.cleaning import (
    keep_latest_per_key,
    select_levels,
    typed_history,
)
from tierwatch.operators.joins import broadcast_or_repartition
from tierwatch.operators.ordered import compute_block_boundaries, changed_rows
from tierwatch.operators.quality import (
    is_valid_distribution,
    compute_level_stats,
    explode_levels,
)
from tierwatch.operators.sizing import repartition_by_hash, aggregate_per_key
from tierwatch.storage import materialize

# Among page rows with the same key, the greatest by these columns takes precedence, regardless of arrival order.
PRECEDENCE = ["fetched_at", "page_id", "row_no"]


def as_store_rows(df: DataFrame, origin: str, *extra_columns: str) -> DataFrame:
    """Project history rows that already have ``versions`` to the store schema, with null page metadata."""
    null_page_columns = [
        "timestamp(NULL) AS fetched_at",
        "bigint(NULL) AS page_id",
        "int(NULL) AS row_no",
    ]
    return df.selectExpr(
        *HISTORY_COLUMNS,
        f"'{origin}' AS origin",
        "versions",
        *null_page_columns,
        *extra_columns,
    )


def compact_history(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Compact appended history into store rows, keeping the latest row per key and a count of its ``versions``."""
    version_count = F.count("*").alias("versions")
    latest_df = aggregate_per_key(
        history,
        SERIES_KEY,
        lambda df: keep_latest_per_key(df, HISTORY_KEY, ["row_id"], version_count),
    )
    return as_store_rows(latest_df, "stored", *extra_columns)


def dedupe_page_rows(page_rows: DataFrame) -> DataFrame:
    """Deduplicate materialized page rows into store rows, keeping the highest-precedence row per key."""
    latest_df = aggregate_per_key(
        page_rows,
        SERIES_KEY,
        lambda df: keep_latest_per_key(df, HISTORY_KEY, PRECEDENCE),
    )
    return latest_df.selectExpr(
        *HISTORY_COLUMNS, "'page' AS origin", "bigint(NULL) AS versions", *PRECEDENCE
    )


def _null_safe_key_columns(prefix: str = "") -> list[Column]:
    """Return the history key as non-null expressions that can serve as both join and partition keys."""
    defaults = {"stock_id": "''", "data_date": "DATE '1970-01-01'", "level_label": "''"}
    coalesced_keys = [
        F.expr(f"coalesce({prefix}{column}, {default})")
        for column, default in defaults.items()
    ]
    return [*coalesced_keys, *(F.isnull(prefix + column) for column in defaults)]


def _join_on_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the history key with null-safe equality, so null labels match each other."""
    key_aliases = {column: f"_{column}" for column in HISTORY_KEY}
    join_conditions = [
        left_key == right_key
        for left_key, right_key in zip(
            _null_safe_key_columns(), _null_safe_key_columns("_")
        )
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def history_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, with an ``outcome`` of inserted, updated or unchanged.

    A page row supersedes any compacted row or lower-precedence page row, so re-merging pages yields no changes.
    A compacted row only supersedes another compacted row.
    """
    values = f"struct({', '.join(['seq_no', *MEASURE_COLUMNS])})"
    precedence = f"struct({', '.join(PRECEDENCE)})"
    existing_df = stored.selectExpr(
        *HISTORY_KEY, f"{values} AS old_values", f"{precedence} AS old_precedence"
    )
    should_upsert = f"old_precedence.page_id IS NULL OR {precedence} > old_precedence"
    upserts = _join_on_key(
        incoming,
        repartition_by_hash(
            existing_df, 2 * incoming.count(), *_null_safe_key_columns()
        ),
        "left",
    ).where(should_upsert)
    return upserts.selectExpr(
        *incoming.columns,
        f"""CASE WHEN old_values IS NULL THEN 'inserted'
                 WHEN old_values <=> {values} THEN 'unchanged' ELSE 'updated' END AS outcome""",
    )


def upsert_history(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the stored rows by history key."""
    unmatched_df = _join_on_key(
        stored,
        broadcast_or_repartition(
            changes.select(*HISTORY_KEY), stored, *_null_safe_key_columns()
        ),
        "left_anti",
    )
    return unmatched_df.unionByName(changes.selectExpr(*stored.columns))


def merge_with_outcomes(
    stored: DataFrame,
    changes: DataFrame,
    *extra_columns: str,
    untouched: str = "unchanged",
) -> DataFrame:
    """Add the merge ``outcome`` to each row of an already merged store. Rows not in ``changes`` get ``untouched``."""
    outcomes = broadcast_or_repartition(
        changes.select(*HISTORY_KEY, "outcome", *extra_columns),
        stored,
        *_null_safe_key_columns(),
    )
    return _join_on_key(stored, outcomes, "left").fillna({"outcome": untouched})


def stored_dates(history: DataFrame) -> DataFrame:
    """Return the distinct security and date pairs in ``history``."""
    return history.select(*SERIES_KEY).distinct()


def history_from_snapshots(
    snapshots: DataFrame, history: DataFrame, holding_levels: DataFrame
) -> DataFrame:
    """Build store rows from valid snapshots to backfill the security and date pairs missing from history.

    Uses the first stored row of each level. See ``quality.is_valid_distribution`` for the validation rules.
    """
    with_age_df = select_levels(snapshots, STORED_LEVELS).withColumn(
        "age", -F.col("row_id")
    )
    level_stats = aggregate_per_key(
        with_age_df,
        SERIES_KEY,
        lambda df: compute_level_stats(
            keep_latest_per_key(df, SNAPSHOT_KEY, ["age"]), holding_levels
        ),
    )
    backfill_df = explode_levels(
        level_stats.where(is_valid_distribution()).join(
            stored_dates(history), SERIES_KEY, "left_anti"
        )
    )
    label = F.when(F.col("level_no") == TOTAL_LEVEL, TOTAL_LABEL).otherwise(
        format_bucket_label("min_shares", "max_shares")
    )
    labelled_df = (
        backfill_df.join(
            F.broadcast(select_levels(holding_levels, BUCKET_LEVELS)),
            "level_no",
            "left",
        )
        .withColumns(
            {
                "level_label": label,
                "seq_no": F.least("level_no", F.lit(len(STORED_LEVELS))),
            }
        )
        .withColumn(
            "levels", F.count("level_label").over(Window.partitionBy(*SERIES_KEY))
        )
        .where(F.col("levels") == len(STORED_LEVELS))
    )
    return as_store_rows(
        labelled_df.withColumn("versions", F.lit(1).cast("bigint")), "snapshot"
    )


def history_revisions(raw_history: DataFrame) -> DataFrame:
    """Parse appended history and return each row that changed a measure for its key, with the old and new values."""
    boundaries = compute_block_boundaries(raw_history, "row_id")
    return changed_rows(
        typed_history(raw_history), HISTORY_KEY, "row_id", MEASURE_COLUMNS, boundaries
    ).selectExpr(
        "row_id",
        "previous.row_id AS prev_row_id",
        *HISTORY_KEY,
        *(
            column
            for name in MEASURE_COLUMNS
            for column in (f"previous.{name} AS old_{name}", f"{name} AS new_{name}")
        ),
    )


def history_coverage(history: DataFrame) -> DataFrame:
    """Find each security's contiguous date ranges and the gaps between them, using all history dates as the calendar."""
    security_dates = materialize(stored_dates(history))
    numbered_df = with_calendar(security_dates, distinct_dates(security_dates))
    # Gaps and islands: the running count of missed calendar dates is constant within a range and grows with each gap.
    missed_count = F.col("date_no") - F.row_number().over(
        Window.partitionBy("stock_id").orderBy("data_date")
    )
    date_ranges = (
        numbered_df.withColumn("missed", missed_count)
        .groupBy("stock_id", "missed")
        .agg(
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("last_date"),
            F.count("*").cast("int").alias("date_count"),
        )
    )
    gap = F.col("missed") - F.lag("missed").over(
        Window.partitionBy("stock_id").orderBy("missed")
    )
    return date_ranges.withColumn("gap_before", gap).drop("missed")
