"""Exact-date and as-of lookups for user requests by security and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import to_utc_date
from tierwatch.functions.percents import band_percent
from tierwatch.levels import TIER_PERCENTS
from tierwatch.operators.joins import salted_join
from tierwatch.operators.ordered import asof_join
from tierwatch.operators.profile import PROFILE_MEASURES, as_doubles


def lookup_dates(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Look up the profile and the 400 to 999 lot band on the exact ``wanted_date``. ``found`` is false if unmatched."""
    profile_lookup = profile.withColumnRenamed("data_date", "wanted_date")
    return as_doubles(
        salted_join(
            requests, profile_lookup, ["stock_id", "wanted_date"], "left"
        ).select(
            "request_id",
            "stock_id",
            "wanted_date",
            F.col("pct_100").isNotNull().alias("found"),
            *PROFILE_MEASURES,
            band_percent(400, 1000).alias("pct_400_to_999"),
        )
    )


def lookup_asof(requests: DataFrame, trend: DataFrame) -> DataFrame:
    """Look up the latest non-null trend row on or before ``wanted_date``, which defaults to the request's UTC date."""
    dated_requests = requests.withColumn(
        "asof_date", F.coalesce("wanted_date", to_utc_date("requested_at"))
    )
    non_null_trend = trend.dropna(subset=TIER_PERCENTS).withColumn(
        "asof_date", F.col("data_date")
    )
    return asof_join(
        dated_requests, non_null_trend, by=["stock_id"], on="asof_date"
    ).select(
        "request_id",
        "stock_id",
        "asof_date",
        "data_date",
        F.datediff("asof_date", "data_date").alias("age_days"),
        *TIER_PERCENTS,
    )
