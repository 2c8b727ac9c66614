"""Analyses of scraped per-security history."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.operators import lookups, profile, series
from tierwatch.operators.concentration import trend_concentration
from tierwatch.plans.profiles import (
    profile_history,
    profile_requested,
    profile_watchlist,
    write_profiles,
)
from tierwatch.plans.reports import publish_change_report
from tierwatch.sinks.tables import write_table
from tierwatch.sources.tables import Tables
from tierwatch.storage import work_folder


def _load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.history_profile(Tables(spark, folder).history())


def _load_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trend_concentration(Tables(spark, folder).tier_sums())


def history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scraped rows into a time series of large-holder concentration per security.

    Returns one row per security and date: each tier's percentage of shares and of holders, and the total holder
    count. Input rows are deduplicated. Sums over 100 caused by conflicting rows are capped, with a warning.
    """
    return profile_history(Tables(spark, folder).history())


def requested_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history profile of each requested code.

    A code without history gets one placeholder row with ``status`` set to ``no_data``. The status is
    ``all_zero`` if large holders own no shares on any date.
    """
    tables = Tables(spark, folder)
    return profile_requested(spark, tables.requested_codes(), tables.history)


def watchlist_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the change report, then write the history profile of each of its top ten securities to a file.

    Returns the profiles with rank, name and ``status``, to show whether a weekly gain continues a longer trend.
    """
    tables = Tables(spark, folder)
    work_dir = work_folder(spark, "profiles")
    publish_change_report(tables.snapshots(), tables.securities(), f"{work_dir}/report")
    profiles = write_profiles(
        profile_watchlist(spark, f"{work_dir}/report", tables.history),
        f"{work_dir}/series",
    )
    return profiles.drop("report_date", "diff_100")


def lookup_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each request in the history profile by security and exact date.

    Returns one row per request, adding the share of holders with 400 to 999 lots. ``found`` is false if there is
    no profile for that date.
    """
    return lookups.lookup_dates(
        Tables(spark, folder).requests(), _load_profile(spark, folder)
    )


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend and history chart series in long format for plotting.

    The trend chart has the three tiers from snapshots. The history chart has two tiers and the number of
    holders.
    """
    return series.chart_series(_load_trend(spark, folder), _load_profile(spark, folder))


def series_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the axis limits and date range for each security's history chart.

    The limits are padded by two percentage points below the 400-lot line and above the 100-lot line.
    """
    return series.series_range(_load_profile(spark, folder))


def unified_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write one table of tier percentages covering every date in either snapshots or history.

    Snapshots are exact, so they take precedence when both sources have a date. ``gap_100`` is the difference
    between the two sources; a value over 0.06 indicates bad data.
    """
    unified = series.unified_series(
        _load_trend(spark, folder), _load_profile(spark, folder)
    )
    return write_table(unified, work_folder(spark, "series"))


def monthly_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each security's 100-lot share into OHLC bars by calendar month.

    Returns the first, last, high, low and mean values, the closing holder count and the month-over-month change.
    """
    return series.monthly_concentration(_load_profile(spark, folder))


def rolling_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the dates on which a security's 100-lot share breaks out of its trailing 91-day range.

    Returns every profile row with the rolling range and mean. A breakout requires at least eight earlier rows
    in the window.
    """
    return series.rolling_breakouts(_load_profile(spark, folder))


def holder_divergence_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen for divergence between the 400-lot share and the holder count.

    A row is ``concentrating`` if, over about a month, the 400-lot share rose by a percentage point while the
    holder count fell, and ``dispersing`` for the opposite.
    """
    return series.holder_divergence(_load_profile(spark, folder))


def smoothed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Add an exponentially weighted moving average of the 100-lot share, with a half-life of four weeks.

    Weights decay by calendar day, so missing weeks do not distort the average. ``surprise`` is each value's
    deviation from the previous average.
    """
    return series.smoothed_trend(_load_profile(spark, folder))
