"""Compute the percentage of each security owned by large holders, from typed snapshot rows.

``tier_sums`` aggregates the rows in one shuffle. Two rules then convert the sums to percentages. They differ
when there is no usable total: the trend falls back to the sum of the levels, while the report shows 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.cells import parse_columns
from tierwatch.functions.percents import percent, point_change, round_change
from tierwatch.levels import (
    BUCKET_LEVELS,
    SERIES_KEY,
    TIER_PERCENTS,
    TIERS,
    TOP_LEVEL,
    TOTAL_LEVEL,
)
from tierwatch.operators.calendar import (
    distinct_dates,
    value_on_previous_date,
    with_calendar,
)
from tierwatch.operators.cleaning import (
    Codes,
    drop_missing_keys,
    keep_latest_per_key,
    select_securities,
)
from tierwatch.operators.snapshots import Snapshots
from tierwatch.storage import materialize

Tiers = Mapping[int | str, int]

_SUM_TYPE = "decimal(38,0)"
SUMS_SCHEMA = (
    f"stock_id string, data_date date, shares_100 {_SUM_TYPE}, shares_400 {_SUM_TYPE}, shares_1000 {_SUM_TYPE}, "
    f"bucket_shares {_SUM_TYPE}, total_row_id bigint, published_total bigint, present boolean"
)
# A count has at most 50 bits. Its high and low halves can be summed as integers over 2^38 rows, far faster than decimals.
_HALF_BITS = 25


def _sum_shares_where(condition: str) -> Column:
    halves = (f"shares >> {_HALF_BITS}", f"shares & {2**_HALF_BITS - 1}")
    high_sum, low_sum = (f"sum(IF({condition}, {half}, NULL))" for half in halves)
    return F.expr(
        f"coalesce(CAST({high_sum} AS {_SUM_TYPE}) * {2**_HALF_BITS} + {low_sum}, 0)"
    )


def tier_shares(tiers: Tiers) -> list[Column]:
    """Build the ``shares_<tier>`` aggregates: shares at or above each tier's lowest level, or 0 if there are none."""
    if not set(tiers.values()) <= set(BUCKET_LEVELS):
        raise ValueError(
            f"a tier must start at a level from 1 to {TOP_LEVEL}, got {dict(tiers)}"
        )
    return [
        _sum_shares_where(f"level_no >= {level} AND level_no <= {TOP_LEVEL}").alias(
            f"shares_{tier}"
        )
        for tier, level in tiers.items()
    ]


def total_shares(fallback: bool) -> Column:
    """Return the total shares for a row of ``tier_sums``.

    With ``fallback``, a missing total row is replaced by the sum of the levels, and an unparseable total is
    null. Without it, a missing total is null and an unparseable one is 0.
    """
    if fallback:
        return F.expr("IF(total_row_id IS NULL, bucket_shares, published_total)")
    return F.expr("IF(total_row_id IS NULL, NULL, coalesce(published_total, 0))")


def tier_sums(
    snapshots: DataFrame, tiers: Tiers = TIERS, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate tier shares and the total per security and date. Rows are not deduplicated.

    If there are multiple total rows, the first stored is the ``published_total``. A security is ``present``
    if it has a total row or a row in one of the standard tiers.
    """
    total_row_id = f"IF(level_no = {TOTAL_LEVEL}, row_id, NULL)"
    in_standard_tier = f"level_no >= {min(TIERS.values())} AND level_no <= {TOP_LEVEL}"
    return snapshots.groupBy(*keys).agg(
        *tier_shares(tiers),
        _sum_shares_where(f"level_no <= {TOP_LEVEL}").alias("bucket_shares"),
        F.expr(f"min({total_row_id}) AS total_row_id"),
        F.expr(f"min_by(shares, {total_row_id}) AS published_total"),
        F.expr(f"bool_or({in_standard_tier} OR level_no = {TOTAL_LEVEL}) AS present"),
    )


def merge_tier_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial ``tier_sums`` from multiple batches into one row per security and date."""
    additive_columns = [*(f"shares_{lots}" for lots in TIERS), "bucket_shares"]
    return partial_sums.groupBy(*SERIES_KEY).agg(
        *(F.sum(column).alias(column) for column in additive_columns),
        F.min("total_row_id").alias("total_row_id"),
        F.min_by("published_total", "total_row_id").alias("published_total"),
        F.bool_or("present").alias("present"),
    )


def text_tier_sums(raw_snapshots: DataFrame) -> DataFrame:
    """Compute ``tier_sums`` from raw rows. Pre-aggregates by raw key, so each key is parsed once instead of 16 times."""
    return merge_tier_sums(
        drop_missing_keys(tier_sums(parse_columns(raw_snapshots, "level_no", "shares")))
    )


def market_concentration(
    sums: DataFrame, tiers: Tiers = TIERS, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute tier shares, total and percentages for the change report. Percentages are 0 without a usable published total.

    A tier's shares are null if they overflow ``bigint``; its percentage is still computed.
    """
    total = total_shares(fallback=False)
    return sums.where("present").select(
        *keys,
        *(
            F.col(f"shares_{tier}").try_cast("bigint").alias(f"shares_{tier}")
            for tier in tiers
        ),
        total.alias("total_shares"),
        *(
            percent(f"shares_{tier}", total, default=0.0).alias(f"pct_{tier}")
            for tier in tiers
        ),
    )


def trend_concentration(
    sums: DataFrame, tiers: Tiers = TIERS, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute tier percentages for the trend. Rows with a zero total are dropped; an unparseable total yields nulls."""
    total = total_shares(fallback=True)
    return sums.where(~total.eqNullSafe(0)).select(
        *keys,
        *(percent(f"shares_{tier}", total).alias(f"pct_{tier}") for tier in tiers),
    )


def sort_series(series: DataFrame) -> DataFrame:
    """Sort by security, then by date."""
    return series.orderBy(*SERIES_KEY)


def concentration_trend(
    snapshots: DataFrame, codes: Codes | None = None, tiers: Tiers = TIERS
) -> DataFrame:
    """Return the concentration trend for the given securities (all by default), sorted by security and date."""
    return sort_series(
        trend_concentration(
            tier_sums(select_securities(snapshots, codes), tiers), tiers
        )
    )


@dataclass(frozen=True)
class Market:
    """Tier sums and the market calendar: the snapshot-derived inputs for week-over-week analyses."""

    sums: DataFrame
    dates: list[date]

    @classmethod
    def of(cls, sums: DataFrame) -> "Market":
        """Build a market from all weeks in ``sums``, materializing them once for reuse across analyses."""
        sums = materialize(sums)
        return cls(sums, distinct_dates(sums))

    @classmethod
    def latest(
        cls, snapshots: Snapshots, num_dates: int = 2, tiers: Tiers = TIERS
    ) -> "Market":
        """Build a market from the latest ``num_dates`` market-wide dates, or all dates if there are fewer."""
        dates = snapshots.dates()[-num_dates:]
        return cls(tier_sums(snapshots.read(dates), tiers), dates)

    def trend(self) -> DataFrame:
        """Return ``trend_concentration`` with ``date_no`` and ``prev_date`` added."""
        return with_calendar(trend_concentration(self.sums), self.dates)

    def changes(self) -> DataFrame:
        """Compute the ``change`` in the 100-lot trend since the previous market date, where both values are non-null."""
        pct_pairs = self.trend().select(
            *SERIES_KEY,
            "date_no",
            "prev_date",
            value_on_previous_date("pct_100").alias("pct_prev"),
            F.col("pct_100").alias("pct_curr"),
        )
        return pct_pairs.dropna().withColumn(
            "change", round_change(point_change("pct"))
        )


def latest_concentration(market: Market) -> DataFrame:
    """Return each security's latest trend row and the number of days it lags the latest market date."""
    latest_date = F.lit(max(market.dates, default=None)).cast("date")
    return keep_latest_per_key(
        trend_concentration(market.sums), ["stock_id"], ["data_date"]
    ).select(
        *SERIES_KEY,
        *TIER_PERCENTS,
        F.datediff(latest_date, "data_date").alias("days_behind"),
    )
