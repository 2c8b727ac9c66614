"""Build the history profile from scraped rows: seven measures per security and date.

History sums the published percentages, which are truncated to two decimals, so it is slightly below the
snapshots' exact ratios. The sums keep a decimal type until ``as_doubles`` so that comparisons are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.evaluation import pushdown_barrier
from tierwatch.functions.labels import bucket_lower_bound
from tierwatch.functions.percents import cap_percent, enforce_tier_monotonicity, percent
from tierwatch.levels import SERIES_KEY, TIER_PERCENTS, TIERS, tier_min_shares
from tierwatch.operators.cleaning import drop_summary_rows, select_securities

PROFILE_MEASURES = [
    *TIER_PERCENTS,
    *(f"holder_pct_{lots}" for lots in TIERS),
    "total_holders",
]


def as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )


def in_tier(lots: int) -> Column:
    """Check whether an observation's bucket belongs to the tier."""
    return F.col("lower_bound") >= tier_min_shares(lots)


def dedupe_observations(history_df: DataFrame) -> DataFrame:
    """Deduplicate bucket rows and add ``lower_bound``. Null measures become 0; conflicting rows are all kept."""
    labelled_df = history_df.withColumn(
        "level_label", pushdown_barrier(F.col("level_label"))
    )
    buckets_df = drop_summary_rows(labelled_df).selectExpr(
        *SERIES_KEY,
        "level_label",
        "coalesce(holders, 0) AS holders",
        "coalesce(pct, 0.00) AS pct",
    )
    return buckets_df.distinct().withColumn(
        "lower_bound", bucket_lower_bound("level_label")
    )


def reported_concentration(observations_df: DataFrame) -> DataFrame:
    """Sum each tier's percentages and holders, plus ``total_holders``, per security and date, without repairs.

    Empty tiers are null, and dates with no rows in the widest tier are dropped.
    """
    sums_df = observations_df.groupBy(*SERIES_KEY).agg(
        *(
            F.sum(F.when(in_tier(lots), F.col(measure))).alias(f"{measure}_{lots}")
            for measure in ("pct", "holders")
            for lots in TIERS
        ),
        F.sum("holders").alias("total_holders"),
    )
    return sums_df.dropna(subset=TIER_PERCENTS[0])


def holder_share(lots: int) -> Column:
    """Return the tier's holders as a percentage of all holders, or 0 if either count is zero or null."""
    return percent(f"holders_{lots}", "total_holders", default=0.0).alias(
        f"holder_pct_{lots}"
    )


def repair_profile(reported_df: DataFrame) -> DataFrame:
    """Compute the seven measures. Conflicting rows can inflate sums, so tiers are capped and made monotonic."""
    repaired_pcts = enforce_tier_monotonicity(
        [cap_percent(F.col(name)) for name in TIER_PERCENTS]
    )
    return reported_df.select(
        *SERIES_KEY,
        *(value.alias(name) for name, value in zip(TIER_PERCENTS, repaired_pcts)),
        *(holder_share(lots) for lots in TIERS),
        "total_holders",
    )


def history_profile(history_df: DataFrame) -> DataFrame:
    """Build the profile from typed history rows."""
    return repair_profile(reported_concentration(dedupe_observations(history_df)))


def is_over_100() -> Column:
    """Check whether any tier in a ``reported_concentration`` row exceeds 100% and will be capped."""
    return F.greatest(*TIER_PERCENTS) > 100


def flag_over_100(reported_df: DataFrame) -> DataFrame:
    """Flag the tiers that ever exceed 100% for each security, and count the affected dates."""
    return reported_df.groupBy("stock_id").agg(
        *(F.expr(f"count_if(pct_{lots} > 100) > 0 AS over_{lots}") for lots in TIERS),
        F.count_if(is_over_100()).alias("dates_over"),
        F.count("*").alias("date_count"),
    )


def signal_status(pct_sum: Column) -> Column:
    """Classify a series as ``no_data``, ``all_zero`` or ``ok`` from the sum of its 100-lot percentages."""
    return (
        F.when(pct_sum.isNull(), "no_data")
        .when(pct_sum == 0, "all_zero")
        .otherwise("ok")
    )


def flag_no_signal(profile_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return each code's number of profile dates and a ``status`` of ``no_data``, ``all_zero`` or ``ok``."""
    totals_df = profile_df.groupBy("stock_id").agg(
        F.count("*").alias("dates"), F.sum("pct_100").alias("summed")
    )
    return codes_df.join(totals_df, "stock_id", "left").select(
        "stock_id",
        F.zeroifnull("dates").alias("date_count"),
        signal_status(F.col("summed")).alias("status"),
    )


def profile_securities(history_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return the profile of the requested securities, with their other columns and the ``flag_no_signal`` status.

    A security without history keeps one row, so every requested security appears in the output.
    """
    profile_df = select_securities(history_profile(history_df), requested_df)
    status = signal_status(F.sum("pct_100").over(Window.partitionBy("stock_id")))
    joined_df = requested_df.join(profile_df, "stock_id", "left")
    passthrough_cols = requested_df.drop("stock_id").columns
    return as_doubles(
        joined_df.select(
            *SERIES_KEY, *passthrough_cols, *PROFILE_MEASURES, status.alias("status")
        )
    )
