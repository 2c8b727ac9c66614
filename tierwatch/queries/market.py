"""Analyses of the weekly snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwatch.levels import TIERS
from tierwatch.operators import (
    calendar,
    concentration,
    distribution,
    lookups,
    market,
    signals,
)
from tierwatch.operators.concentration import Tiers, trend_concentration
from tierwatch.plans.profiles import trend_requested
from tierwatch.sources.tables import Tables


def concentration_trend(
    spark: SparkSession,
    folder: str,
    codes: Sequence[str] | None = None,
    tiers: Tiers = TIERS,
) -> DataFrame:
    """Compute each tier's percentage of shares per security across all snapshots.

    Rows are ordered by date. ``codes`` filters the securities, and ``tiers`` maps each tier name to its minimum
    level. Falls back to the sum of the levels when the total row is missing.
    """
    return trend_requested(Tables(spark, folder).snapshots(), codes, tiers)


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inputs to the change report: shares per tier, total shares and their ratios.

    One row per security and date. Unlike the trend, the percentage is 0 when the published total is missing or
    invalid.
    """
    return concentration.market_concentration(Tables(spark, folder).tier_sums())


def latest_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest trend row for each security.

    ``days_behind`` is its lag behind the latest market date, which identifies securities that are no longer
    published.
    """
    return concentration.latest_concentration(Tables(spark, folder).market())


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored snapshot dates to help detect missing or incomplete weeks.

    Returns one row per date, with the previous date, the gap in days and the number of securities.
    """
    return calendar.snapshot_calendar(Tables(spark, folder).keys("snapshot_rows"))


def lookup_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Join each request to its security's trend as of the requested date.

    Returns the latest trend row on or before that date, with its age. The date defaults to the day the request
    was made.
    """
    tables = Tables(spark, folder)
    return lookups.lookup_asof(
        tables.requests(), trend_concentration(tables.tier_sums())
    )


def accumulation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of at least three consecutive weeks in which the 100-lot share moved in the same direction.

    Returns one row per streak, with its length and total change. ``is_open`` flags ongoing streaks.
    """
    return signals.accumulation_streaks(Tables(spark, folder).market())


def unusual_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers in each security's weekly changes.

    ``score`` is measured in median absolute deviations, so a small change in a stable security can be an outlier
    while a large change in a volatile one is not. Returns rows whose score exceeds 5 in magnitude.
    """
    return signals.unusual_moves(Tables(spark, folder).market())


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether large holders were mostly buying or selling across listed securities.

    Returns one row per date: advancers, decliners, the median change and the cumulative advance-decline line.
    """
    tables = Tables(spark, folder)
    return market.market_breadth(tables.market(), tables.securities())


def concentration_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank listed securities by their 1000-lot share on each date.

    Returns the rank, the percentile and the rank improvement since the previous date.
    """
    tables = Tables(spark, folder)
    return market.concentration_ranks(tables.market(), tables.securities())


def approx_concentration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven approximate percentiles of each tier's share across all securities, per date.

    They provide a baseline for concentration on that date. Each is an observed value, with a rank error of at
    most 0.05 percent.
    """
    return market.concentration_quantiles(
        trend_concentration(Tables(spark, folder).tier_sums())
    )


def market_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate securities into a market-wide distribution by date and level.

    Returns rows for listed, unlisted and all securities, with each group's total as level 17.
    """
    tables = Tables(spark, folder)
    return market.market_level_rollup(tables.distributions(), tables.securities())


def ownership_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each security's holders into four size bands that, unlike the tiers, sum to the total.

    Each band has its holder and share counts, their percentages and the mean holding.
    """
    return distribution.ownership_bands(Tables(spark, folder).distributions())


def ownership_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each distribution's Gini coefficient, a threshold-independent measure of concentration.

    Also returns the effective number of holders (the number of equal holders with the same concentration) and
    the level of the median holder.
    """
    return distribution.ownership_gini(Tables(spark, folder).distributions())


def holder_tail_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the power-law tail exponent of holder counts for holdings above 50 lots.

    ``r_squared`` measures goodness of fit. Distributions with fewer than three points are excluded.
    """
    tables = Tables(spark, folder)
    scale = distribution.size_scale(tables.scan("holding_levels"))
    return distribution.holder_tail_fit(tables.distributions(), scale)


def distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each distribution with the previous week's, level by level.

    ``moved_pct`` is the percentage of shares that changed level, including moves within a tier. Also returns
    the levels with the largest gain and loss.
    """
    tables = Tables(spark, folder)
    return distribution.distribution_shift(
        distribution.compute_shape_vectors(tables.distributions()),
        tables.snapshots().dates(),
    )
