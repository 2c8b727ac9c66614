"""Repair invalid snapshots and histories split across codes, using only data confirmed by another source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.labels import is_total
from tierwatch.levels import (
    MEASURE_COLUMNS,
    HISTORY_KEY,
    SERIES_KEY,
    SNAPSHOT_KEY,
    TOTAL_LEVEL,
)
from tierwatch.operators.cleaning import keep_latest_per_key
from tierwatch.operators.history import as_store_rows, compact_history, stored_dates
from tierwatch.operators.joins import KeyBloomFilter, broadcast_or_repartition
from tierwatch.operators.quality import (
    failed_checks,
    classify_labels,
    is_valid_distribution,
    compute_level_stats,
)
from tierwatch.operators.sizing import aggregate_per_key
from tierwatch.storage import materialize

QUARANTINED = "quarantined"
# An invalid distribution is replaced by the valid copy that sorts highest on these columns.
_PRECEDENCE = ["trust", "modified_at", "file_path"]
_SOURCE = ["origin", *_PRECEDENCE]


def _level_stats_by_source(
    df: DataFrame, holding_levels_df: DataFrame, *source_cols: str
) -> DataFrame:
    """Run ``compute_level_stats`` per distribution and source after dropping exact duplicates."""
    measures_df = df.select(*SNAPSHOT_KEY, *MEASURE_COLUMNS, *source_cols)
    keys = [*SERIES_KEY, *source_cols]
    return aggregate_per_key(
        measures_df,
        SERIES_KEY,
        lambda subset_df: compute_level_stats(
            subset_df.distinct(), holding_levels_df, keys
        ),
    )


def _find_fallback_rows(
    invalid_df: DataFrame,
    history_df: DataFrame,
    file_rows_df: DataFrame,
    holding_levels_df: DataFrame,
) -> DataFrame:
    """Return history and file rows for the invalid distributions. May include Bloom filter false positives."""
    bloom_filter = KeyBloomFilter(invalid_df.select(*SERIES_KEY))
    labelled_df = classify_labels(
        compact_history(bloom_filter.possible(history_df, *SERIES_KEY)),
        holding_levels_df,
    )
    history_fallback_df = labelled_df.selectExpr(
        *SNAPSHOT_KEY, *MEASURE_COLUMNS, "'history' AS origin", "1 AS trust"
    )
    file_fallback_df = bloom_filter.possible(file_rows_df, *SERIES_KEY).selectExpr(
        *SNAPSHOT_KEY,
        *MEASURE_COLUMNS,
        "'file' AS origin",
        "0 AS trust",
        "modified_at",
        "file_path",
    )
    return materialize(
        file_fallback_df.unionByName(history_fallback_df, allowMissingColumns=True)
    )


def select_best_copies(
    snapshots_df: DataFrame,
    history_df: DataFrame,
    file_rows_df: DataFrame,
    holding_levels_df: DataFrame,
) -> DataFrame:
    """Select the highest-priority valid distribution and its ``origin`` for each security and date in the snapshots.

    Precedence is the stored snapshot, then history, then the desks' files, newest first. Copies are never merged.
    Measures are per-level arrays, null when the origin is ``quarantined``. ``reasons`` lists the stored snapshot's
    validation failures. Fallback rows are shuffled only for invalid snapshots, and the result is cheap to reuse.
    """
    distribution = F.struct("origin", "holders", "shares", "percents")
    snapshot_stats_df = _level_stats_by_source(
        snapshots_df, holding_levels_df
    ).withColumn("origin", F.lit("snapshot"))
    failures = F.array_join(F.map_keys(failed_checks()), ",")
    checks_df = snapshot_stats_df.select(
        *SERIES_KEY,
        F.when(is_valid_distribution(), distribution).alias("best"),
        failures.alias("faults"),
    )
    validation_df = materialize(
        stored_dates(snapshots_df).join(checks_df, SERIES_KEY, "left")
    )
    reasons_sql = "CASE WHEN faults IS NULL THEN 'missing_level' WHEN faults = '' THEN 'no_shares' ELSE faults END"
    invalid_df = materialize(
        validation_df.where("best IS NULL").selectExpr(
            *SERIES_KEY, f"{reasons_sql} AS reasons"
        )
    )

    fallback_stats_df = _level_stats_by_source(
        _find_fallback_rows(invalid_df, history_df, file_rows_df, holding_levels_df),
        holding_levels_df,
        *_SOURCE,
    )
    best_fallback_df = fallback_stats_df.groupBy(*SERIES_KEY).agg(
        F.max_by(
            distribution, F.when(is_valid_distribution(), F.struct(*_PRECEDENCE))
        ).alias("best")
    )
    repaired_df = materialize(invalid_df.join(best_fallback_df, SERIES_KEY, "left"))
    combined_df = validation_df.where("best IS NOT NULL").unionByName(
        repaired_df, allowMissingColumns=True
    )
    return combined_df.select(*SERIES_KEY, "best.*", "reasons").fillna(
        {"origin": QUARANTINED}
    )


def find_code_candidates(history_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Match history codes missing from the snapshots to each ``candidate`` that differs only by extra leading zeros.

    A candidate is confirmed if the totals match on more than half of the dates where both are positive. The
    ``decision`` is ``moved`` for a sole confirmed candidate, ``ambiguous`` for one of several, and ``rejected``
    for an unconfirmed one.
    """
    first_total = F.min_by(
        "shares", F.when(F.col("level_no") == TOTAL_LEVEL, F.col("row_id"))
    ).alias("published")
    last_total = F.max_by(
        "shares", F.when(is_total("level_label"), F.col("row_id"))
    ).alias("scraped")
    snapshot_totals_df = snapshots_df.groupBy(
        F.col("stock_id").alias("candidate"), "data_date"
    ).agg(first_total)
    history_totals_df = history_df.groupBy(*SERIES_KEY).agg(last_total)
    snapshot_codes_df = snapshot_totals_df.selectExpr(
        "candidate", "trim(LEADING '0' FROM candidate) AS digits"
    ).distinct()
    history_codes_df = history_totals_df.selectExpr(
        "stock_id", "trim(LEADING '0' FROM stock_id) AS digits"
    ).distinct()
    pairs_df = (
        history_codes_df.join(
            snapshot_codes_df.selectExpr("candidate AS stock_id"),
            "stock_id",
            "left_anti",
        )
        .join(snapshot_codes_df, "digits")
        .where("length(candidate) > length(stock_id)")
    )
    joined_df = pairs_df.join(history_totals_df, "stock_id").join(
        snapshot_totals_df, ["candidate", "data_date"], "left"
    )
    counts_df = joined_df.groupBy("stock_id", "candidate").agg(
        F.expr("count_if(scraped > 0 AND published > 0) AS compared_dates"),
        F.expr("count_if(scraped > 0 AND published = scraped) AS agreeing_dates"),
    )
    is_confirmed = F.expr("2 * agreeing_dates > compared_dates")
    is_unique = F.count_if(is_confirmed).over(Window.partitionBy("stock_id")) == 1
    return counts_df.withColumn(
        "decision",
        F.when(~is_confirmed, "rejected")
        .when(is_unique, "moved")
        .otherwise("ambiguous"),
    )


def remap_codes(compacted_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return store rows with ``moved`` codes remapped and the original code in ``moved_from``.

    On a key collision, the latest row is kept.
    """
    mapping_df = candidates_df.where("decision = 'moved'").selectExpr(
        "stock_id", "candidate", "stock_id AS moved_from"
    )
    mapping_df = broadcast_or_repartition(mapping_df, compacted_df, "stock_id")
    remapped_df = compacted_df.join(mapping_df, "stock_id", "left").withColumn(
        "stock_id", F.coalesce("candidate", "stock_id")
    )
    version_count = F.sum("own_versions").alias("versions")
    renamed_df = remapped_df.withColumnRenamed("versions", "own_versions")
    merged_df = aggregate_per_key(
        renamed_df,
        SERIES_KEY,
        lambda df: keep_latest_per_key(df, HISTORY_KEY, ["row_id"], version_count),
    )
    return as_store_rows(merged_df, "stored", "moved_from")
