"""Change reports and related rankings of large-holder concentration changes between two dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.dates import is_in_dates
from tierwatch.functions.percents import format_percent, point_change, round_change
from tierwatch.levels import SERIES_KEY, TIER_PERCENTS, TIERS
from tierwatch.operators.calendar import value_on_previous_date, with_calendar
from tierwatch.operators.cleaning import select_securities
from tierwatch.operators.concentration import (
    Market,
    Tiers,
    market_concentration,
    tier_sums,
    trend_concentration,
)
from tierwatch.operators.joins import salted_join
from tierwatch.operators.ranking import (
    aggregate_with_median,
    number_rows,
    top_n_per_group,
)
from tierwatch.operators.snapshots import Snapshots

DIFFS = [f"diff_{lots}" for lots in TIERS]
REPORT_MEASURES = [
    *(f"{name}_{period}" for period in ("curr", "prev") for name in TIER_PERCENTS),
    *DIFFS,
]
REPORT_COLUMNS = ["stock_id", "stock_name", "rank_no", *REPORT_MEASURES]

WATCHLIST_SIZE = 10


def join_periods(
    series_df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pair each measure with its value on ``prev_date``, as ``<measure>_curr`` and ``<measure>_prev``.

    New securities have null previous values. Rows without a ``prev_date`` are dropped.
    """
    return series_df.select(
        *by,
        *SERIES_KEY,
        "prev_date",
        *(F.expr(f"{measure} AS {measure}_curr") for measure in measures),
        *(
            value_on_previous_date(measure, [*by, "stock_id"]).alias(f"{measure}_prev")
            for measure in measures
        ),
    ).dropna(subset="prev_date")


def attach_names(
    df: DataFrame, securities_df: DataFrame | None, hot_codes: bool = False
) -> DataFrame:
    """Filter to the listed securities and add ``stock_name``. Without a list, keep all rows with null names.

    The list grows with the market, so Spark decides from its size whether to broadcast it. Set ``hot_codes``
    to salt the join against skew when a code can have more rows than there are dates.
    """
    if securities_df is None:
        return df.withColumn("stock_name", F.lit(None).cast("string"))
    names_df = securities_df.select("stock_id", "stock_name")
    return (
        salted_join(df, names_df, ["stock_id"])
        if hot_codes
        else df.join(names_df, "stock_id")
    )


def compare_periods(
    concentration_df: DataFrame, tiers: Tiers = TIERS, by: Sequence[str] = ()
) -> DataFrame:
    """Return both periods' values and each ``diff_<tier>`` for ``market_concentration`` rows with a ``prev_date``."""
    measures = [
        "total_shares",
        *(f"{prefix}_{tier}" for prefix in ("shares", "pct") for tier in tiers),
    ]
    diffs = {f"diff_{tier}": point_change(f"pct_{tier}") for tier in tiers}
    return join_periods(concentration_df, measures, by).withColumns(diffs)


def period_changes(
    market: Market, securities_df: DataFrame | None, tiers: Tiers = TIERS
) -> DataFrame:
    """Return unranked report rows for every market date except the earliest."""
    concentration_df = with_calendar(
        market_concentration(market.sums, tiers), market.dates
    )
    return attach_names(compare_periods(concentration_df, tiers), securities_df)


def _change_sort_order(diff_col: str) -> list[Column | str]:
    return [F.desc_nulls_last(diff_col), "stock_id"]


def rank_by_change(
    changes_df: DataFrame, by: Sequence[str], few_groups: bool
) -> DataFrame:
    """Add ``rank_no`` within each ``by`` group: largest 100-lot gain first, nulls last, ties broken by ``stock_id``."""
    return number_rows(
        changes_df, _change_sort_order("diff_100"), by, few_groups=few_groups
    )


def top_n(changes_df: DataFrame, count: int, diff_col: str = "diff_100") -> DataFrame:
    """Return the top ``count`` rows per date without shuffling the remaining rows."""
    return top_n_per_group(
        changes_df, count, _change_sort_order(diff_col), by=["data_date"]
    )


def change_reports(market: Market, securities_df: DataFrame | None) -> DataFrame:
    """Build the ranked report for every market date except the earliest, sorted by date and rank."""
    date_cols = ["data_date", "prev_date"]
    changes_df = period_changes(market, securities_df).selectExpr(
        *date_cols, "stock_id", "stock_name", *REPORT_MEASURES
    )
    return rank_by_change(changes_df, ["data_date"], few_groups=True).selectExpr(
        *date_cols, *REPORT_COLUMNS
    )


def watchlist(report_df: DataFrame, size: int = WATCHLIST_SIZE) -> DataFrame:
    """Filter a ranked report to its top ``size`` ranks."""
    return report_df.where(F.col("rank_no") <= size)


def format_for_display(report_df: DataFrame, tier: int = 100) -> DataFrame:
    """Format one tier of a ranked report as display strings, sorted by rank."""
    display_cols = {
        "prev_text": f"pct_{tier}_prev",
        "curr_text": f"pct_{tier}_curr",
        "diff_text": f"diff_{tier}",
    }
    formatted_df = report_df.withColumn(
        "texts", F.transform(F.array(*display_cols.values()), format_percent)
    )
    return formatted_df.selectExpr(
        "rank_no",
        "stock_id",
        "stock_name",
        *(f"texts[{index}] AS {name}" for index, name in enumerate(display_cols)),
    ).orderBy("rank_no")


def top_gainers(
    snapshots: Snapshots, securities_df: DataFrame | None, count: int = 20
) -> DataFrame:
    """Return the top ``count`` rows of the latest change report, formatted for display."""
    return format_for_display(
        top_n(period_changes(Market.latest(snapshots), securities_df), count)
    ).limit(count)


def top_movers(
    snapshots: Snapshots,
    securities_df: DataFrame | None,
    min_level: int = 12,
    count: int = 10,
) -> DataFrame:
    """Return the securities whose holders at or above ``min_level`` gained most since the previous snapshot."""
    tiers = {"chosen": min_level}
    changes_df = period_changes(
        Market.latest(snapshots, tiers=tiers), securities_df, tiers
    )
    top_df = top_n(changes_df, count, "diff_chosen").selectExpr(
        "rank_no",
        "stock_id",
        "stock_name",
        "pct_chosen_prev AS pct_prev",
        "pct_chosen_curr AS pct_curr",
        "diff_chosen AS diff",
    )
    return top_df.orderBy("rank_no").limit(count)


def _base_date(dates: Sequence[date], weeks: int) -> date | None:
    return max(
        (day for day in dates if dates[-1] - day >= timedelta(weeks=weeks)),
        default=None,
    )


def multi_week_change(
    snapshots: Snapshots,
    securities_df: DataFrame | None,
    horizons: Sequence[int] = (4, 13, 26),
) -> DataFrame:
    """Rank securities by the change in their trend over each horizon, given in weeks.

    Each horizon's base date is the latest stored date at least that many weeks before the most recent one.
    Horizons without a base date are skipped. Only the base dates and the most recent date are aggregated.
    """
    dates = snapshots.dates()
    base_dates = {weeks: _base_date(dates, weeks) for weeks in horizons}
    trend_df = trend_concentration(
        tier_sums(snapshots.read({*dates[-1:], *filter(None, base_dates.values())}))
    )

    entries = F.collect_list(F.struct("data_date", F.struct(*TIER_PERCENTS))).over(
        Window.partitionBy("stock_id")
    )
    latest_df = trend_df.withColumn("by_date", F.map_from_entries(entries)).where(
        is_in_dates(dates[-1:])
    )
    horizon_map = F.create_map(
        *(
            col
            for weeks, day in base_dates.items()
            for col in (F.lit(weeks), F.lit(day).cast("date"))
        )
    )
    horizons_df = select_securities(latest_df, securities_df).select(
        "*", F.explode(horizon_map).alias("weeks", "base_date")
    )
    changes_df = horizons_df.dropna(subset="base_date").select(
        "weeks",
        "stock_id",
        "base_date",
        *(
            round_change(F.expr(f"pct_{lots} - by_date[base_date].pct_{lots}")).alias(
                f"diff_{lots}"
            )
            for lots in TIERS
        ),
    )
    return rank_by_change(changes_df, ["weeks"], few_groups=True)


def suspect_moves(
    market: Market, securities_df: DataFrame | None, capital_change_pct: int = 1
) -> DataFrame:
    """Return report rows whose change comes from an invalid total or a capital change rather than from buying."""
    reason = F.expr(f"""
        CASE WHEN (total_shares_prev > 0 AND total_shares_curr > 0) IS NOT TRUE THEN 'bad_total'
             WHEN shares_100_prev > total_shares_prev OR shares_100_curr > total_shares_curr THEN 'over_100'
             WHEN abs(total_shares_curr - total_shares_prev) * 100 >= total_shares_prev * {capital_change_pct}
             THEN 'capital_change' END""")
    changes_df = period_changes(market, securities_df).select(
        *SERIES_KEY,
        "diff_100",
        F.col("total_shares_prev").alias("total_prev"),
        F.col("total_shares_curr").alias("total_curr"),
        reason.alias("reason"),
    )
    ranked_df = rank_by_change(
        changes_df.dropna(subset="diff_100"), ["data_date"], few_groups=True
    ).dropna(subset="reason")
    return ranked_df.select(
        *SERIES_KEY, "rank_no", "diff_100", "total_prev", "total_curr", "reason"
    )


def weekly_leaderboards(
    market: Market, securities_df: DataFrame | None, size: int = 10
) -> DataFrame:
    """Rank each week's largest gains and losses per tier. ``is_new`` flags entries absent the previous week."""
    diff_map = F.create_map(
        *(col for lots in TIERS for col in (F.lit(lots), round_change(f"diff_{lots}")))
    )
    changes_df = (
        period_changes(market, securities_df)
        .select(*SERIES_KEY, "prev_date", F.explode(diff_map).alias("tier", "diff"))
        .where("diff <> 0")
        .withColumn("side", F.expr("IF(diff > 0, 'gain', 'loss')"))
    )
    ranked_df = top_n_per_group(
        changes_df,
        size,
        [F.abs("diff").desc(), "stock_id"],
        by=["data_date", "tier", "side"],
    )
    is_new = value_on_previous_date("rank_no", by=["tier", "side", "stock_id"]).isNull()
    return ranked_df.select(
        "data_date",
        "tier",
        "side",
        "rank_no",
        "stock_id",
        "diff",
        is_new.alias("is_new"),
    )


def watchlist_follow_through(
    market: Market,
    securities_df: DataFrame | None,
    size: int = WATCHLIST_SIZE,
    forward_periods: int = 4,
) -> DataFrame:
    """Backtest the watchlist by comparing the forward 100-lot change of each week's top ranks with the rest."""
    report_df = period_changes(market, securities_df).select(*SERIES_KEY, "diff_100")
    watchlist_df = top_n(report_df, size).select(
        *SERIES_KEY, F.lit("watchlist").alias("cohort")
    )
    forward_window = (
        Window.partitionBy("stock_id")
        .orderBy("date_no")
        .rangeBetween(forward_periods, forward_periods)
    )
    forward_change = round_change(
        F.first("pct_100").over(forward_window) - F.col("pct_100")
    )
    changes_df = (
        market.trend().select(*SERIES_KEY, forward_change.alias("move")).dropna()
    )
    cohorts_df = (
        changes_df.join(report_df, SERIES_KEY, "left_semi")
        .join(watchlist_df, SERIES_KEY, "left")
        .selectExpr(*SERIES_KEY, "coalesce(cohort, 'other') AS cohort", "move")
    )
    return aggregate_with_median(
        cohorts_df,
        ["data_date", "cohort"],
        "move",
        "median_move",
        F.count("*").alias("securities"),
        F.count_if(F.col("move") > 0).alias("risers"),
        F.avg("move").alias("mean_move"),
    )
