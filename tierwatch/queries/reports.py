"""The change report and the rankings built on it."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.operators import movers
from tierwatch.plans.reports import (
    backfill_change_reports,
    publish_change_report,
    publish_desk_reports,
)
from tierwatch.sources.tables import Tables
from tierwatch.storage import work_folder


def change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a ranking of listed securities by their latest weekly gain in 100-lot share, and read it back.

    Returns one row per security on the latest date, with each tier's current and previous percentages and their
    difference. Securities missing from the previous week have no difference and rank last.
    """
    tables = Tables(spark, folder)
    report = publish_change_report(
        tables.snapshots(), tables.securities(), work_folder(spark, "report")
    )
    return report.selectExpr(*movers.REPORT_COLUMNS)


def folder_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one change report per desk, from the two newest snapshot files in its folder.

    Desks that lack two readable files are listed apart and get no report.
    """
    tables = Tables(spark, folder)
    return publish_desk_reports(
        tables.scan("archive_files"), tables.securities(), work_folder(spark, "desks")
    )


def top_movers(
    spark: SparkSession, folder: str, min_level: int = 12, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` securities ranked by gain in a custom tier of ``min_level`` and above.

    Defaults to the ten largest gains in the 400-lot tier.
    """
    tables = Tables(spark, folder)
    return movers.top_movers(tables.snapshots(), tables.securities(), min_level, top_n)


def top_gainers_display(spark: SparkSession, folder: str) -> DataFrame:
    """Format the top rows of the change report for display.

    Returns twenty rows, with the 100-lot percentages and their difference as strings such as ``7.50%``.
    """
    tables = Tables(spark, folder)
    return movers.top_gainers(tables.snapshots(), tables.securities())


def change_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the change report for every stored week, partitioned by date, and return all reports.

    This rebuilds the reports in a single run after historical snapshots are corrected.
    """
    tables = Tables(spark, folder)
    return backfill_change_reports(
        tables.market(), tables.securities(), work_folder(spark, "backfill")
    ).read()


def weekly_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest increases and ten largest decreases per week and tier.

    ``is_new`` flags entries that were not on the same leaderboard the previous week.
    """
    tables = Tables(spark, folder)
    return movers.weekly_leaderboards(tables.market(), tables.securities())


def watchlist_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the watchlist by tracking each week's top ten over the next four dates.

    Returns two rows per date, one for the watchlist and one for all other securities, with the number that rose
    further and the mean and median subsequent change.
    """
    tables = Tables(spark, folder)
    return movers.watchlist_follow_through(tables.market(), tables.securities())


def multi_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rank listed securities by their change over a month, a quarter and half a year.

    This captures gradual accumulation that never tops the weekly report. Returns one row per horizon and security.
    """
    tables = Tables(spark, folder)
    return movers.multi_week_change(tables.snapshots(), tables.securities())


def suspect_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Find report rows that should not be interpreted as buying or selling.

    ``reason`` indicates a missing or non-positive total, tiers that exceed the total, or a total that changed by
    at least one percent, such as after a share issuance.
    """
    tables = Tables(spark, folder)
    return movers.suspect_moves(tables.market(), tables.securities())
