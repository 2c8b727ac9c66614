"""Filter and deduplicate parsed feed lines, and audit the lines that are dropped.

Each date has lines for the whole market, so per-date values are aggregated first and broadcast-joined back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.levels import ADJUSTMENT_LEVEL, MEASURE_COLUMNS, SERIES_KEY, SNAPSHOT_KEY
from tierwatch.operators.cleaning import (
    drop_adjustment_level,
    drop_bonds,
    is_bond,
    keep_latest_per_key,
)
from tierwatch.operators.ranking import top_n_per_group
from tierwatch.operators.sizing import aggregate_per_key

ACCEPTED_SCHEMA = (
    "download_id bigint, line_id bigint, stock_id string, data_date date, level_no int, "
    "holders bigint, shares bigint, pct decimal(7,2)"
)


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of lines that are well formed and have a valid header, a code and a date."""
    return parsed_df.where("reason IS NULL").select(
        "download_id", "line_id", *SNAPSHOT_KEY, *MEASURE_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line with its rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(
        "download_id", "line_id", "line_text", "reason"
    )


def feed_snapshots(accepted_df: DataFrame) -> DataFrame:
    """Build snapshot rows from each date's latest download, excluding bonds and adjustments.

    A later download fully replaces an earlier one. Within a download, the last line for each key is kept.
    """
    latest_downloads = accepted_df.groupBy("data_date").agg(
        F.max("download_id").alias("download_id")
    )
    latest_lines = accepted_df.join(
        F.broadcast(latest_downloads), ["data_date", "download_id"], "left_semi"
    )
    filtered_df = drop_adjustment_level(drop_bonds(latest_lines)).withColumnRenamed(
        "line_id", "row_id"
    )
    return aggregate_per_key(
        filtered_df,
        SERIES_KEY,
        lambda df: keep_latest_per_key(df, SNAPSHOT_KEY, ["row_id"]),
    )


def feed_line_audit(parsed_df: DataFrame) -> DataFrame:
    """Count lines by download and outcome (kept, or the drop reason) as ``download_id, outcome, line_count``.

    Lines are pre-aggregated to counts per download and date, which is enough to identify superseded lines.
    """
    filter_outcome = (
        F.when(is_bond(), "bond")
        .when(F.col("level_no") == ADJUSTMENT_LEVEL, "adjustment")
        .otherwise("kept")
    )
    lines = parsed_df.select(
        "download_id",
        F.coalesce("reason", filter_outcome).alias("outcome"),
        F.when(F.col("reason").isNull(), F.col("data_date")).alias("data_date"),
        F.struct("stock_id", "level_no").alias("key"),
    )
    counts = lines.groupBy("download_id", "data_date", "outcome").agg(
        F.count("*").alias("lines"), F.count_distinct("key").alias("keys")
    )
    outcomes = counts.withColumn(
        "last_id", F.max("download_id").over(Window.partitionBy("data_date"))
    ).selectExpr(
        "download_id",
        """explode(CASE WHEN data_date IS NOT NULL AND download_id < last_id THEN map('superseded', lines)
                        WHEN outcome = 'kept' THEN map('kept', keys, 'repeat', lines - keys)
                        ELSE map(outcome, lines) END) AS (outcome, lines)""",
    )
    return (
        outcomes.where("lines > 0")
        .groupBy("download_id", "outcome")
        .agg(F.sum("lines").alias("line_count"))
    )


def feed_restatements(accepted_df: DataFrame) -> DataFrame:
    """Return the lines that were added, removed or changed between the last two downloads of each date."""
    downloads = accepted_df.select("data_date", "download_id").distinct()
    last_two_downloads = (
        top_n_per_group(downloads, 2, [F.desc("download_id")], by=["data_date"])
        .groupBy("data_date")
        .agg(F.min("download_id").alias("old_id"), F.max("download_id").alias("new_id"))
        .where("old_id < new_id")
    )
    lines = drop_adjustment_level(drop_bonds(accepted_df)).dropna(subset="level_no")
    lines_to_compare = lines.join(F.broadcast(last_two_downloads), "data_date").where(
        "download_id >= old_id"
    )
    comparison_df = lines_to_compare.groupBy(*SNAPSHOT_KEY).agg(
        *(
            F.expr(
                f"max_by({column}, IF(download_id = {version}_id, line_id, NULL)) AS {version}_{column}"
            )
            for version in ("old", "new")
            for column in ("line_id", *MEASURE_COLUMNS)
        )
    )
    has_changed = " OR ".join(
        f"old_{measure} IS DISTINCT FROM new_{measure}" for measure in MEASURE_COLUMNS
    )
    return comparison_df.selectExpr(
        "data_date",
        "stock_id",
        "level_no",
        f"""CASE WHEN old_line_id IS NULL THEN 'added'
                 WHEN new_line_id IS NULL THEN 'removed'
                 WHEN {has_changed} THEN 'changed' END AS finding""",
        *(
            f"{version}_{measure}"
            for measure in MEASURE_COLUMNS
            for version in ("old", "new")
        ),
    ).dropna(subset="finding")
