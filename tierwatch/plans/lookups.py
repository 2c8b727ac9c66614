"""Look up securities directly in the desks' folders, without loading a store first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.levels import SERIES_KEY
from tierwatch.operators import profile
from tierwatch.operators.cleaning import Codes, code_table
from tierwatch.operators.concentration import trend_concentration
from tierwatch.operators.joins import KeyBloomFilter, salted_join
from tierwatch.sinks.tables import write_table
from tierwatch.sources import files
from tierwatch.storage import materialize

_ORDER = ["stock_id", "source", "desk", "data_date"]


def _prefilter_files(all_files: DataFrame, selected_files: DataFrame) -> DataFrame:
    return KeyBloomFilter(selected_files.select("file_path")).possible(
        all_files, "file_path"
    )


def _load_trends(
    all_files: DataFrame, requested_codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The wanted securities' trend in each desk's snapshot files, and the ``status`` of those files."""
    selected_files = materialize(
        files.snapshot_catalog(all_files).select("file_path", "desk")
    )
    tier_sums = materialize(
        files.sum_tiers_by_file(
            _prefilter_files(all_files, selected_files), requested_codes
        )
    )
    candidate_trends = trend_concentration(
        tier_sums.dropna(subset="stock_id"), keys=["file_path", *SERIES_KEY]
    )
    trends = salted_join(
        salted_join(candidate_trends, requested_codes, ["stock_id"]),
        selected_files,
        ["file_path"],
    )
    return trends, tier_sums.where("stock_id IS NULL").join(
        selected_files, "file_path"
    ).select("file_path", "status")


def _load_profiles(
    all_files: DataFrame, requested_codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requested securities' profiles from each desk's history files, and the ``status`` of those files."""
    grouped_files = all_files.groupBy(
        files.file_desk(), files.file_code().alias("stock_id")
    )
    selected_files = materialize(
        salted_join(
            grouped_files.agg(F.max("file_path").alias("file_path")),
            requested_codes,
            ["stock_id"],
        )
    )
    classified = files.classify_files(_prefilter_files(all_files, selected_files))
    # Each file is a separate series, so use its path as the series key instead of the code.
    by_file = profile.history_profile(
        files.parse_history_files(classified).withColumn("stock_id", F.col("file_path"))
    )
    status = profile.signal_status(
        F.sum("pct_100").over(Window.partitionBy("file_path"))
    )
    profiles = (
        by_file.withColumnRenamed("stock_id", "file_path")
        .join(selected_files, "file_path")
        .withColumn("status", status)
    )
    return profile.as_doubles(profiles), classified.join(
        selected_files, "file_path"
    ).select("file_path", "status")


def lookup_in_folders(
    all_files: DataFrame, codes: Codes, rejected_path: str
) -> DataFrame:
    """Return each desk's series for ``codes`` in date order: trends from ``snapshots`` and profiles from ``history``.

    If a source has no data for a code in any desk, the code gets one row with the status ``no_data``. Files that
    cannot be loaded are listed at ``rejected_path``, with no fallback to another copy.
    """
    requested_codes = materialize(code_table(all_files.sparkSession, codes))
    (trends, snapshot_files), (profiles, history_files) = _load_trends(
        all_files, requested_codes
    ), _load_profiles(all_files, requested_codes)
    write_table(
        snapshot_files.union(history_files).where("status <> 'ok'").hint("rebalance"),
        rejected_path,
    )
    trends = trends.selectExpr("*", "'snapshots' AS source", "'ok' AS status")
    series = materialize(
        profiles.withColumn("source", F.lit("history")).unionByName(
            trends, allowMissingColumns=True
        )
    )
    expected = requested_codes.selectExpr(
        "stock_id",
        "explode(array('snapshots', 'history')) AS source",
        "'no_data' AS status",
    )
    unmatched = expected.join(
        series.select("stock_id", "source").distinct(),
        ["stock_id", "source"],
        "left_anti",
    )
    results = series.unionByName(unmatched, allowMissingColumns=True)
    return results.select(
        *_ORDER, "file_path", *profile.PROFILE_MEASURES, "status"
    ).orderBy(*_ORDER)
