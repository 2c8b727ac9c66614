"""Detect alerts, streaks and outliers in each security's weekly changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.percents import round_change
from tierwatch.levels import SERIES_KEY
from tierwatch.operators.concentration import Market


def _direction() -> Column:
    return F.expr("IF(change > 0, 'up', 'down') AS direction")


def change_alerts(market: Market, threshold: float = 2) -> DataFrame:
    """Return the weekly changes of at least ``threshold`` percentage points in either direction."""
    large_changes = market.changes().where(F.abs("change") >= threshold)
    return large_changes.select(
        *SERIES_KEY,
        "prev_date",
        "pct_prev",
        "pct_curr",
        F.col("change").alias("pct_change"),
        _direction()
    )


def accumulation_streaks(market: Market, min_changes: int = 3) -> DataFrame:
    """Find maximal streaks of changes in the same direction on consecutive market dates.

    ``is_open`` is true if the streak extends to the latest date.
    """
    nonzero_changes = market.changes().where("change <> 0").select("*", _direction())
    # Gaps and islands: date_no and the row number increase together within a streak, so their difference identifies it.
    change_no = F.row_number().over(
        Window.partitionBy("stock_id", "direction").orderBy("data_date")
    )
    return (
        nonzero_changes.withColumn("run", F.col("date_no") - change_no)
        .groupBy("stock_id", "direction", "run")
        .agg(
            F.min("data_date").alias("start_date"),
            F.max("data_date").alias("end_date"),
            F.count("*").cast("int").alias("change_count"),
            round_change(F.sum("change")).alias("total_change"),
            (F.max("date_no") == len(market.dates)).alias("is_open"),
        )
        .where(F.col("change_count") >= min_changes)
        .select(
            "stock_id",
            "start_date",
            "end_date",
            "direction",
            "change_count",
            "total_change",
            "is_open",
        )
    )


def unusual_moves(
    market: Market, min_changes: int = 12, min_score: float = 5
) -> DataFrame:
    """Return changes more than ``min_score`` median absolute deviations from the security's median change."""
    security_window = Window.partitionBy("stock_id")
    deviation = F.col("change") - F.col("median_change")
    return (
        market.changes()
        .withColumns(
            {
                "changes": F.count("*").over(security_window),
                "median_change": F.median("change").over(security_window),
            }
        )
        .where(F.col("changes") >= min_changes)
        .withColumn("spread", F.median(F.abs(deviation)).over(security_window))
        .withColumn("score", F.try_divide(deviation, "spread"))
        .where(F.abs(round_change("score")) > min_score)
        .selectExpr(
            *SERIES_KEY, "change AS pct_change", "median_change", "spread", "score"
        )
    )
