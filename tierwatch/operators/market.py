"""Cross-sectional statistics over all securities for each date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.percents import percent, round_change
from tierwatch.levels import SERIES_KEY, TIER_PERCENTS, TIERS, TOP_LEVEL, TOTAL_LEVEL
from tierwatch.operators.calendar import value_on_previous_date
from tierwatch.operators.cleaning import select_securities
from tierwatch.operators.concentration import Market
from tierwatch.operators.joins import salted_join
from tierwatch.operators.ranking import aggregate_with_median, number_rows

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def market_breadth(market: Market, securities: DataFrame | None) -> DataFrame:
    """Count securities whose large-holder share rose or fell per date, and compute the advance-decline line."""
    daily_stats = aggregate_with_median(
        select_securities(market.changes(), securities).select(*SERIES_KEY, "change"),
        ["data_date"],
        "change",
        "median_change",
        F.expr("count_if(change > 0) AS risers"),
        F.expr("count_if(change < 0) AS fallers"),
        F.expr("count_if(change = 0) AS unchanged"),
    )
    collected_stats = daily_stats.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("days")
    )
    return collected_stats.select(
        "days", F.posexplode("days").alias("index", "day")
    ).selectExpr(
        "day.*",
        "aggregate(slice(days, 1, index + 1), 0L, (line, d) -> line + d.risers - d.fallers) AS breadth_line",
    )


def concentration_ranks(market: Market, securities: DataFrame | None) -> DataFrame:
    """Compute each security's weekly rank, percentile and rank gain by 1000-lot share. Ties get the same rank."""
    trend = select_securities(market.trend().dropna(subset="pct_1000"), securities)
    rounded_df = trend.select(
        *SERIES_KEY, "prev_date", round_change("pct_1000").alias("pct_1000")
    )
    numbered_df = number_rows(
        rounded_df,
        [F.desc("pct_1000"), "stock_id"],
        ["data_date"],
        name="place",
        size="securities",
    )
    ranks = numbered_df.groupBy("data_date", "pct_1000").agg(
        F.min("place").alias("rank_no")
    )
    return salted_join(numbered_df, ranks, ["data_date", "pct_1000"]).select(
        "data_date",
        "stock_id",
        "pct_1000",
        "rank_no",
        percent(F.expr("securities - rank_no + 1"), "securities").alias("percentile"),
        (value_on_previous_date("rank_no") - F.col("rank_no")).alias("places_gained"),
    )


def concentration_quantiles(
    trend: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Approximate each tier's percentiles per date, using mergeable sketches with a rank error of 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        trend.dropna(subset=TIER_PERCENTS)
        .groupBy("data_date")
        .agg(
            F.count("*").alias("value_count"),
            *(
                F.percentile_approx(name, fractions, accuracy).alias(name)
                for name in TIER_PERCENTS
            ),
        )
    )
    stack_rows = [
        f"{lots}, {percentile}, pct_{lots}[{index}]"
        for lots in TIERS
        for index, percentile in enumerate(percentiles)
    ]
    return quantiles.selectExpr(
        "data_date",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (tier, percentile, estimate)",
        "value_count",
    )


def market_level_rollup(distributions: DataFrame, securities: DataFrame) -> DataFrame:
    """Roll up holders and shares per date and level for ``listed``, ``unlisted`` and ``all`` securities.

    The total level is the sum of the other levels, not of the published totals. Each security has one row per
    level here, so the row count equals the distinct security count.
    """
    listed_df = securities.select("stock_id", F.lit("listed").alias("segment"))
    segmented_df = distributions.join(listed_df, "stock_id", "left").selectExpr(
        "data_date",
        "coalesce(segment, 'unlisted') AS segment",
        "array_append(holders, total_holders) AS holders",
        "array_append(shares, total_shares) AS shares",
        "array_append(stored, true) AS stored",
    )
    segment_totals = (
        segmented_df.select(
            "*", F.posexplode_outer("stored").alias("index", "is_stored")
        )
        .where("is_stored")
        .groupBy(
            "data_date",
            "segment",
            F.expr(f"IF(index < {TOP_LEVEL}, index + 1, {TOTAL_LEVEL}) AS level_no"),
        )
        .agg(
            F.expr("sum(holders[index]) AS holders"),
            F.expr("sum(shares[index]) AS shares"),
            F.expr("count_if(holders[index] > 0) AS securities"),
        )
    )
    rollup_df = (
        segment_totals.withColumn(
            "segment", F.explode(F.array("segment", F.lit("all")))
        )
        .groupBy("data_date", "segment", "level_no")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("holders", "shares", "securities")
            )
        )
    )
    total = F.max(F.when(F.col("level_no") == TOTAL_LEVEL, F.col("shares")))
    return rollup_df.withColumn(
        "share_pct",
        percent("shares", total.over(Window.partitionBy("data_date", "segment"))),
    )
