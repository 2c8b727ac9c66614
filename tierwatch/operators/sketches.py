"""Approximate distinct counts over history, using monthly summaries that roll up to any longer period.

The summaries are theta sketches. They keep the smallest hashes seen, so an estimate depends only on the
set of values and not on duplicates, order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.levels import HISTORY_KEY

# 2^14 hashes per sketch: exact up to that many values, and a standard error of 0.8 percent beyond.
LOG_SKETCH_SIZE = 14


def monthly_summaries(history: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and sketches of ``securities`` and ``observations`` per ``month_start``."""
    return history.groupBy(F.trunc("data_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(F.xxhash64("stock_id"), LOG_SKETCH_SIZE).alias("securities"),
        F.theta_sketch_agg(F.xxhash64(*HISTORY_KEY), LOG_SKETCH_SIZE).alias(
            "observations"
        ),
    )


def combine_summaries(summaries: DataFrame, period: Column) -> DataFrame:
    """Roll up the counts by ``period``, which is any expression of ``month_start``, such as its quarter."""
    return (
        summaries.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(sketch_col, LOG_SKETCH_SIZE)
                ).alias(sketch_col)
                for sketch_col in ("securities", "observations")
            ),
        )
    )
