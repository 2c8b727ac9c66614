"""Data quality reports on stored records that the analyses would silently skip or misinterpret.

``holding_levels_df`` has one row per level, so it is broadcast after filtering to levels 1 to 15.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.cells import PARSERS, clean_text, parse_columns
from tierwatch.functions.evaluation import isolate_codegen, drop_null
from tierwatch.functions.labels import bucket_lower_bound, is_adjustment, is_total
from tierwatch.levels import (
    ADJUSTMENT_LEVEL,
    BUCKET_LEVELS,
    MEASURE_COLUMNS,
    SERIES_KEY,
    SNAPSHOT_KEY,
    STORED_LEVELS,
    TIERS,
    TOTAL_LEVEL,
)
from tierwatch.operators.cleaning import select_levels
from tierwatch.operators.concentration import market_concentration
from tierwatch.operators.joins import salted_join
from tierwatch.operators.sizing import aggregate_per_key

_TOTAL = "element_at(shares, -1)"


def _unparseable_value(column: str) -> Column:
    return F.when(
        isolate_codegen(PARSERS[column](column)).isNull(), F.coalesce(column, F.lit(""))
    )


def cell_parse_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count parseable, blank and malformed values per string column, and report the most common malformed one."""
    unparsed_df = df.select(*(_unparseable_value(name).alias(name) for name in columns))
    raw_counts_df = (
        unparsed_df.unpivot([], list(columns), "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    # Null if the value parses, an empty string if it is blank, and otherwise its trimmed text.
    invalid_value = F.when(
        F.col("cell").isNotNull(), F.coalesce(clean_text("cell"), F.lit(""))
    )
    counts_df = raw_counts_df.groupBy("column_name", invalid_value.alias("flaw")).agg(
        F.sum("count").alias("count")
    )
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return (
        counts_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(IF(flaw IS NULL, count, 0)), 0) AS readable_cells"),
            F.expr("sum(IF(flaw = '', count, 0)) AS blank_cells"),
            F.expr("sum(IF(flaw <> '', count, 0)) AS garbage_cells"),
            F.expr(
                "min_by(flaw, IF(flaw <> '', struct(-count, flaw), NULL)) AS top_garbage"
            ),
        )
    )


def classify_labels(df: DataFrame, holding_levels_df: DataFrame) -> DataFrame:
    """Derive ``lower_bound``, ``kind`` and ``level_no`` from each row's trimmed ``level_label``."""
    levels_df = (
        select_levels(holding_levels_df, BUCKET_LEVELS)
        .groupBy("min_shares")
        .min("level_no")
    )
    lookup_df = F.broadcast(levels_df.toDF("lower_bound", "bucket"))
    joined_df = df.withColumn("lower_bound", bucket_lower_bound("level_label")).join(
        lookup_df, "lower_bound", "left"
    )
    kind = (
        F.when(is_total("level_label"), "total")
        .when(is_adjustment("level_label"), "adjustment")
        .when(F.col("bucket").isNotNull(), "bucket")
        .otherwise("unknown")
    )
    level = F.expr(
        f"decode(kind, 'total', {TOTAL_LEVEL}, 'adjustment', {ADJUSTMENT_LEVEL}, bucket)"
    )
    return (
        joined_df.withColumn("kind", kind).withColumn("level_no", level).drop("bucket")
    )


def bucket_labels(raw_history_df: DataFrame, holding_levels_df: DataFrame) -> DataFrame:
    """Classify and count every label in the raw history. Labels are pre-aggregated before parsing."""
    raw_counts_df = raw_history_df.groupBy("level_label").count()
    labels_df = (
        parse_columns(raw_counts_df, "level_label")
        .groupBy("level_label")
        .agg(F.sum("count").alias("row_count"))
    )
    return classify_labels(labels_df, holding_levels_df).select(
        "level_label", "kind", "lower_bound", "level_no", "row_count"
    )


def compute_level_stats(
    snapshots_df: DataFrame,
    holding_levels_df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Aggregate each distribution into one fixed-width row of the statistics needed for validation."""
    bounds_df = F.broadcast(select_levels(holding_levels_df, BUCKET_LEVELS))
    joined_df = select_levels(snapshots_df, STORED_LEVELS).join(
        bounds_df, "level_no", "left"
    )
    # Doubles are safe here: a product large enough to lose precision exceeds any share count.
    holders_sql = "double(holders)"

    def build_level_array(template: str) -> str:
        return f"array({', '.join(template.format(level=f'level_no = {level}') for level in STORED_LEVELS)})"

    return joined_df.groupBy(*keys).agg(
        F.expr(build_level_array("count_if({level})")).alias("copies"),
        F.expr(build_level_array("max(IF({level}, holders, NULL))")).alias("holders"),
        F.expr(build_level_array("max(IF({level}, shares, NULL))")).alias("shares"),
        F.expr(build_level_array("max(IF({level}, pct, NULL))")).alias("percents"),
        F.expr(
            """bit_count(bit_or(
            IF(holders IS NULL OR shares IS NULL OR pct IS NULL, shiftleft(1, level_no), 0))) AS unreadable"""
        ),
        F.expr(
            f"count_if(shares < {holders_sql} * min_shares OR shares > {holders_sql} * max_shares) AS out_of_bounds"
        ),
        F.expr(
            f"try_sum(IF(level_no = {TOTAL_LEVEL}, holders, -holders)) AS holders_gap"
        ),
        F.expr(f"try_sum(IF(level_no = {TOTAL_LEVEL}, shares, -shares)) AS shares_gap"),
    )


def failed_checks() -> Column:
    """Map each failed check to the size of its discrepancy, for a ``compute_level_stats`` row.

    A distribution must contain each level exactly once, with no null measures. If it does, its levels must also
    sum to the total, match their published percentages, and have share counts consistent with their holder counts.
    """
    # Truncating to two decimals reduces a percentage's magnitude by less than 0.01. Scale by the total to stay exact.
    error_sql = f"(held * 100 - pct * {_TOTAL}) * IF(held < 0, -100, 100)"
    pct_mismatches_sql = f"zip_with(shares, percents, (held, pct) -> {error_sql} < 0 OR {error_sql} >= {_TOTAL})"
    return F.expr(f"""map_filter(
        IF(array_min(copies) <> 1 OR array_max(copies) <> 1 OR unreadable > 0,
           map('missing_level', size(filter(copies, n -> n = 0)),
               'repeated_level', size(filter(copies, n -> n > 1)),
               'unreadable', unreadable),
           map('holders_sum', holders_gap,
               'shares_sum', shares_gap,
               'pct', IF({_TOTAL} > 0, size(array_remove({pct_mismatches_sql}, false)), 0),
               'bounds', out_of_bounds)),
        (name, amount) -> (amount <> 0) IS TRUE)""")


def is_valid_distribution() -> Column:
    """Check whether a ``compute_level_stats`` row has a positive total and passes validation.

    ``shares_sum`` failures are allowed because adjustments cause that check to fail.
    """
    return F.expr(f"({_TOTAL} > 0) IS TRUE") & F.forall(
        F.map_keys(failed_checks()), lambda name: name == "shares_sum"
    )


def explode_levels(stats_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each valid ``compute_level_stats`` row into its sixteen level rows."""
    level_structs = F.arrays_zip(
        F.lit(list(STORED_LEVELS)), "holders", "shares", "percents"
    )
    return stats_df.select(
        *SERIES_KEY,
        F.inline(level_structs).alias("level_no", *MEASURE_COLUMNS),
        *passthrough_cols,
    )


def snapshot_reconciliation(
    snapshots_df: DataFrame, holding_levels_df: DataFrame
) -> DataFrame:
    """Return one row per distribution and failed check, with the discrepancy in ``amount``."""
    stats_df = compute_level_stats(snapshots_df, holding_levels_df)
    return stats_df.select(
        *SERIES_KEY, F.explode(failed_checks()).alias("check_name", "amount")
    )


def source_disagreements(
    snapshots_df: DataFrame, history_df: DataFrame, holding_levels_df: DataFrame
) -> DataFrame:
    """Find levels that differ between snapshots and history, for securities and dates present in both.

    The first stored snapshot row is compared with the latest history row.
    """
    count_cols = ["holders", "shares"]
    snapshot_counts_df = snapshots_df.selectExpr(
        *SNAPSHOT_KEY, *count_cols, "row_id AS snapshot_id"
    )
    history_counts_df = classify_labels(history_df, holding_levels_df).selectExpr(
        *SNAPSHOT_KEY, *count_cols, "row_id AS history_id"
    )
    combined_df = snapshot_counts_df.unionByName(
        history_counts_df, allowMissingColumns=True
    )
    return aggregate_per_key(
        combined_df,
        SERIES_KEY,
        lambda df: _find_mismatched_levels(
            select_levels(df, STORED_LEVELS), count_cols
        ),
    )


def _find_mismatched_levels(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Compare ``count_cols`` between rows with a ``snapshot_id`` and rows with a ``history_id``."""
    levels_df = df.groupBy(*SNAPSHOT_KEY).agg(
        F.expr("count(snapshot_id) > 0 AS in_snapshot"),
        F.expr("count(history_id) > 0 AS in_history"),
        *(
            F.min_by(name, "snapshot_id").alias(f"snapshot_{name}")
            for name in count_cols
        ),
        *(F.max_by(name, "history_id").alias(f"history_{name}") for name in count_cols),
    )
    distribution_window = Window.partitionBy(*SERIES_KEY)
    in_both = F.bool_or("in_snapshot").over(distribution_window) & F.bool_or(
        "in_history"
    ).over(distribution_window)
    mismatch_type = F.expr("""
        CASE WHEN NOT in_history THEN 'only_snapshot'
             WHEN NOT in_snapshot THEN 'only_history'
             WHEN NOT (snapshot_holders <=> history_holders AND snapshot_shares <=> history_shares)
             THEN 'differs' END""")
    return levels_df.select(
        *SNAPSHOT_KEY,
        F.when(in_both, mismatch_type).alias("finding"),
        *(
            f"{source}_{name}"
            for name in count_cols
            for source in ("snapshot", "history")
        ),
    ).dropna(subset="finding")


def file_drift(file_sums_df: DataFrame, central_sums_df: DataFrame) -> DataFrame:
    """Return each snapshot file's ``status`` and how many of its securities match the central snapshots.

    A security matches if its tier shares and total are equal; the rest count as differing or unknown.
    ``largest_gap`` is the maximum absolute difference in 100-lot percentage, which indicates how inaccurate a
    report built from the file could be. ``file_sums_df`` is the materialized output of ``sum_tiers_by_file``.
    """
    keys = ["file_path", *SERIES_KEY]
    measures = F.struct(
        *(f"shares_{lots}" for lots in TIERS), "total_shares", "pct_100"
    )
    copies_df = market_concentration(
        file_sums_df.dropna(subset="stock_id"), keys=keys
    ).select(*keys, measures.alias("copy"))
    central_df = market_concentration(central_sums_df).select(
        *SERIES_KEY, measures.alias("central")
    )
    drift_df = (
        salted_join(copies_df, central_df, SERIES_KEY, "left")
        .groupBy("file_path")
        .agg(
            F.expr("count_if(copy = central) AS agreeing"),
            F.expr("count_if(copy <> central) AS differing"),
            F.expr("count_if(central IS NULL) AS unknown"),
            F.expr("max(abs(copy.pct_100 - central.pct_100)) AS largest_gap"),
        )
    )
    files_df = file_sums_df.where("stock_id IS NULL").selectExpr(
        "file_path", "data_date AS file_date", "status"
    )
    return files_df.join(drift_df, "file_path", "left").fillna(
        0, ["agreeing", "differing", "unknown"]
    )


def listing_gaps(
    raw_securities_df: DataFrame, raw_snapshots_df: DataFrame, raw_history_df: DataFrame
) -> DataFrame:
    """Find codes missing from at least one of the three raw tables.

    For a code missing from the snapshots, ``padded_match`` is the shortest snapshot code that differs only by
    extra leading zeros. A match suggests that a spreadsheet parsed the code as a number.
    """
    tables = {
        "in_list": raw_securities_df,
        "in_snapshots": raw_snapshots_df,
        "in_history": raw_history_df,
    }
    tagged_dfs = (
        df.select("stock_id", F.lit(flag).alias("flag")) for flag, df in tables.items()
    )
    raw_codes_df = reduce(DataFrame.unionByName, tagged_dfs).distinct()
    codes_df = drop_null(parse_columns(raw_codes_df, "stock_id"), ["stock_id"])
    coverage_df = codes_df.groupBy("stock_id").agg(
        *(F.bool_or(F.col("flag") == flag).alias(flag) for flag in tables)
    )
    code_window = Window.partitionBy(F.expr("trim(LEADING '0' FROM stock_id)")).orderBy(
        F.length("stock_id").desc()
    )
    padded_match = F.last(
        F.when(F.col("in_snapshots"), F.col("stock_id")), ignorenulls=True
    ).over(code_window)
    annotated_df = coverage_df.withColumn(
        "padded_match", F.when(~F.col("in_snapshots"), padded_match)
    )
    return annotated_df.where(f"NOT ({' AND '.join(tables)})")
