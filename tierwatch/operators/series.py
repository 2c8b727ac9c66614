"""Time series views for each security. Inputs have one row per security and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierwatch.functions.percents import round_change
from tierwatch.levels import SERIES_KEY, TIER_PERCENTS
from tierwatch.operators.profile import as_doubles


def _trailing_days_window(max_days: int, min_days: int) -> WindowSpec:
    """Return a per-security window over rows ``min_days`` to ``max_days`` days earlier. Requires a ``day`` column."""
    return (
        Window.partitionBy("stock_id").orderBy("day").rangeBetween(-max_days, -min_days)
    )


def _with_day(profile_df: DataFrame) -> DataFrame:
    return profile_df.withColumn("day", F.unix_date("data_date"))


def _unpivot_series(df: DataFrame, chart: str, series_cols: Sequence[str]) -> DataFrame:
    wide_df = df.selectExpr(
        f"'{chart}' AS chart",
        *SERIES_KEY,
        *(f"double({name}) AS {name}" for name in series_cols),
    )
    return wide_df.unpivot(
        ["chart", *SERIES_KEY], list(series_cols), "series", "series_value"
    )


def chart_series(trend_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Return the trend and history chart series in long format, excluding all-zero histories."""
    nonzero_df = profile_df.withColumn(
        "summed", F.sum("pct_100").over(Window.partitionBy("stock_id"))
    ).where("summed <> 0")
    history_df = _unpivot_series(
        nonzero_df, "history", ["pct_100", "pct_400", "total_holders"]
    )
    return _unpivot_series(trend_df, "trend", TIER_PERCENTS).unionByName(history_df)


def series_range(profile_df: DataFrame, padding: float = 2) -> DataFrame:
    """Compute axis limits for each security's 100-lot and 400-lot history, with a margin of ``padding`` points."""
    return as_doubles(
        profile_df.groupBy("stock_id").agg(
            (F.min("pct_400") - padding).alias("range_low"),
            (F.max("pct_100") + padding).alias("range_high"),
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("last_date"),
        )
    )


def unified_series(trend_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Merge the snapshot and history series, preferring snapshots. Each row's percentages come from one source."""
    snapshots_df = trend_df.dropna(subset=TIER_PERCENTS).select(
        *SERIES_KEY, F.struct(*TIER_PERCENTS).alias("snapshot")
    )
    history_df = as_doubles(profile_df).select(
        *SERIES_KEY, F.struct(*TIER_PERCENTS).alias("history")
    )
    found_in = F.expr(
        "CASE WHEN history IS NULL THEN 'snapshot' WHEN snapshot IS NULL THEN 'history' ELSE 'both' END"
    )
    return snapshots_df.join(history_df, SERIES_KEY, "full").select(
        *SERIES_KEY,
        found_in.alias("found_in"),
        *(
            F.coalesce("snapshot", "history")[name].alias(name)
            for name in TIER_PERCENTS
        ),
        round_change(F.expr("snapshot.pct_100 - history.pct_100")).alias("gap_100"),
    )


def monthly_concentration(profile_df: DataFrame) -> DataFrame:
    """Compute each month's first, last, high, low and mean 100-lot percentage, and the month-over-month change."""
    monthly_df = profile_df.groupBy(
        "stock_id", F.trunc("data_date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("date_count"),
        F.min_by("pct_100", "data_date").alias("first_pct"),
        F.max_by("pct_100", "data_date").alias("last_pct"),
        F.max("pct_100").alias("high_pct"),
        F.min("pct_100").alias("low_pct"),
        (F.sum("pct_100").cast("double") / F.count("*")).alias("mean_pct"),
        F.max_by("total_holders", "data_date").alias("last_holders"),
    )
    month_window = Window.partitionBy("stock_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    change = F.when(
        is_consecutive, F.col("last_pct") - F.lag("last_pct").over(month_window)
    )
    return as_doubles(monthly_df.withColumn("month_change", change))


def rolling_breakouts(
    profile_df: DataFrame, lookback_days: int = 91, min_periods: int = 8
) -> DataFrame:
    """Flag new 100-lot highs and lows against the prior ``lookback_days``, given at least ``min_periods`` rows."""
    prior_window = _trailing_days_window(lookback_days, 1)
    prior_count = F.count("*").over(prior_window)
    rolling_df = _with_day(profile_df).select(
        *SERIES_KEY,
        "pct_100",
        prior_count.cast("int").alias("prior_count"),
        F.try_divide(
            F.sum("pct_100").over(prior_window).cast("double"), prior_count
        ).alias("prior_mean"),
        F.max("pct_100").over(prior_window).alias("prior_high"),
        F.min("pct_100").over(prior_window).alias("prior_low"),
    )
    direction = F.expr(
        "CASE WHEN pct_100 > prior_high THEN 'high' WHEN pct_100 < prior_low THEN 'low' END"
    )
    return as_doubles(
        rolling_df.withColumn(
            "breakout", F.when(F.col("prior_count") >= min_periods, direction)
        )
    )


def holder_divergence(
    profile_df: DataFrame, min_days: int = 28, max_days: int = 42, min_change: float = 1
) -> DataFrame:
    """Find dates on which the 400-lot percentage and the holder count have moved in opposite directions.

    The baseline is the security's latest date ``min_days`` to ``max_days`` days earlier. The percentage must
    have changed by at least ``min_change`` points.
    """
    baseline = F.last(F.struct("data_date", "pct_400", "total_holders")).over(
        _trailing_days_window(max_days, min_days)
    )
    changes_df = (
        _with_day(profile_df)
        .withColumn("base", baseline)
        .selectExpr(
            *SERIES_KEY,
            "base.data_date AS base_date",
            "pct_400 - base.pct_400 AS pct_400_change",
            "total_holders - base.total_holders AS holder_change",
        )
    )
    signal = F.expr(
        f"""
        CASE WHEN pct_400_change >= {min_change} AND holder_change < 0 THEN 'concentrating'
             WHEN pct_400_change <= {-min_change} AND holder_change > 0 THEN 'dispersing' END"""
    )
    return as_doubles(changes_df.withColumn("signal", signal).dropna(subset="signal"))


def smoothed_trend(profile_df: DataFrame, half_life_days: float = 28) -> DataFrame:
    """Compute an exponential moving average of the 100-lot percentage, decayed by the days between rows.

    ``surprise`` is the value minus the previous average. The recurrence is computed as a fold over each
    security's dates because its closed form overflows on long date ranges.
    """
    points = F.sort_array(
        F.collect_list(
            F.struct("data_date", F.col("pct_100").cast("double").alias("pct_100"))
        )
    )
    prev_sql = "try_element_at(done, -1)"
    decay_sql = f"pow(0.5d, datediff(point.data_date, {prev_sql}.data_date) / double({half_life_days}))"
    smoothed_points = F.expr(f"""
        aggregate(
            points,
            CAST(array() AS ARRAY<STRUCT<data_date: DATE, pct_100: DOUBLE, smoothed: DOUBLE, surprise: DOUBLE>>),
            (done, point) -> array_append(done, named_struct(
                'data_date', point.data_date,
                'pct_100', point.pct_100,
                'smoothed', point.pct_100 + coalesce({decay_sql} * ({prev_sql}.smoothed - point.pct_100), 0),
                'surprise', point.pct_100 - {prev_sql}.smoothed)))""")
    series_df = profile_df.groupBy("stock_id").agg(points.alias("points"))
    return series_df.select("stock_id", F.inline(smoothed_points)).withColumn(
        "surprise", round_change("surprise")
    )
