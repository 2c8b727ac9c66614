"""Build profiles from stored history for all securities, the requested ones, or the watchlist."""

import logging
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tierwatch.levels import TIERS
from tierwatch.operators import profile
from tierwatch.operators.cleaning import Codes, code_table
from tierwatch.operators.concentration import Tiers, concentration_trend, sort_series
from tierwatch.operators.movers import WATCHLIST_SIZE, watchlist
from tierwatch.operators.snapshots import Snapshots
from tierwatch.plans.reports import resolve_codes, scan_report, watchlist_codes
from tierwatch.sinks.csv import write_csv_per
from tierwatch.storage import materialize

log = logging.getLogger(__name__)


class HistoryReader(Protocol):
    """Reads typed history for selected securities, avoiding a full scan."""

    def __call__(self, *, codes: Codes) -> DataFrame:
        """Return the rows for these securities. The result may also include others."""


def profile_history(history: DataFrame) -> DataFrame:
    """Return every security's profile in date order, logging a warning if any percentage was capped."""
    reported = materialize(
        profile.reported_concentration(profile.dedupe_observations(history))
    )
    if capped_count := reported.where(profile.is_over_100()).count():
        log.warning(
            "percents add up to more than 100 on %d security-dates, and are capped at 100",
            capped_count,
        )
    return sort_series(profile.as_doubles(profile.repair_profile(reported)))


def profile_watchlist(
    spark: SparkSession,
    report_path: str,
    read_history: HistoryReader,
    size: int = WATCHLIST_SIZE,
) -> DataFrame:
    """Return the profiles of the report's top securities, with their rank, name and change."""
    report = scan_report(spark, report_path)
    top_securities = watchlist(report, size).selectExpr(
        "stock_id",
        "curr_date AS report_date",
        "int(rank_no) AS rank_no",
        "stock_name",
        "diff_100",
    )
    return profile.profile_securities(
        read_history(codes=watchlist_codes(report, size)), top_securities
    )


def profile_requested(
    spark: SparkSession,
    codes: Codes | None,
    read_history: HistoryReader,
    report_path: str | None = None,
) -> DataFrame:
    """Return the profiles of the given codes, or of the watchlist if the only code is ``all`` (case-insensitive).

    Raises ``ValueError`` with a usage message if there are no codes.
    """
    resolved_codes = (
        codes
        if isinstance(codes, DataFrame)
        else resolve_codes(spark, codes, report_path)
    )
    return profile.profile_securities(
        read_history(codes=resolved_codes), code_table(spark, resolved_codes)
    )


def trend_requested(
    snapshots: Snapshots, codes: Sequence[str] | None = None, tiers: Tiers = TIERS
) -> DataFrame:
    """Return the trend for ``codes`` (default: all) in date order, logging a warning for codes that have none."""
    trend = concentration_trend(snapshots.read(codes=codes), tiers=tiers)
    if codes is None:
        return trend
    trend = materialize(trend)
    if missing_codes := set(codes) - {
        row.stock_id for row in trend.select("stock_id").distinct().collect()
    }:
        log.warning("no usable snapshots for %s", ", ".join(sorted(missing_codes)))
    return trend


def write_profiles(profiles: DataFrame, folder: str) -> DataFrame:
    """Write one CSV file per security, and return the rows written."""
    materialized = materialize(profiles)
    write_csv_per(materialized, folder, "stock_id", ["data_date"])
    return materialized
