"""Estimate the share held above thresholds that the source does not publish, such as 500 or 5,000 lots.

Levels above the threshold are counted in full. The level containing it is interpolated with a distribution fitted
to that level's mean holding: a Pareto tail for the unbounded top level, and a Beta(1, b) density for a bounded one.
The level's counts also give distribution-free lower and upper bounds, which are returned with the estimate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.percents import percent
from tierwatch.levels import BUCKET_LEVELS, SERIES_KEY, SHARES_PER_LOT, TIERS
from tierwatch.operators.distribution import Scale, level_sum_sql

CUSTOM_LOTS = (250, 500, 2000, 5000)
# For each backtested tier, the levels to merge in order to mask its published boundary.
HIDDEN_LEVELS = {400: range(11, 13), 1000: range(12, 16)}

# Notation for one level: n holders own s shares in total, each holding between lo and hi; t is the threshold.
_FITS_BOUNDS = "n > 0 AND s >= n * lo AND (hi IS NULL OR s <= n * hi)"
_MIN_HOLDERS_ABOVE = (
    "IF(s <= n * t, 0, coalesce(ceil(try_divide(s - n * t, hi - t)), 1))"
)
_MAX_HOLDERS_ABOVE = "least(n, floor((s - n * lo) / (t + 1 - lo)))"
_MIN_SHARES_ABOVE = (
    "IF(fits AND fewest > 0, greatest(fewest * (t + 1), s - (n - fewest) * t), 0)"
)
_MAX_SHARES_ABOVE = """CASE WHEN t = hi THEN 0 WHEN NOT fits THEN s WHEN most = 0 THEN 0
                ELSE least(most * hi, s - (n - most) * lo) END"""

# Clamp the mean holding strictly inside the level's bounds, so that corrupt counts still give a valid distribution.
_MEAN = "least(greatest(try_divide(s, n), lo + 0.25), hi - 0.25)"
_PARETO = "pow(t / lo, -lo / (mean - lo))"
_BETA = "pow((hi - t) / (hi - lo), (hi - mean) / (mean - lo)) * (t + (hi - t) * (mean - lo) / (hi - lo)) / mean"
_FRACTION_ABOVE = (
    f"CASE WHEN hi IS NULL THEN {_PARETO} WHEN t = hi THEN 0 ELSE {_BETA} END"
)


def _split_level_sql(scale: Scale, lots: int) -> str:
    """Build the SQL expressions for ``lots, above, n, s, lo, hi, t`` at one threshold."""
    threshold = lots * SHARES_PER_LOT
    for level, (low, high) in scale.items():
        if low <= threshold and (high is None or threshold <= high):
            values = [
                f"holders[{level - 1}]",
                f"shares[{level - 1}]",
                low,
                high or "NULL",
                threshold,
            ]
            return ", ".join(
                [
                    str(lots),
                    level_sum_sql("shares", level + 1),
                    *(f"double({value})" for value in values),
                ]
            )
    return ", ".join([str(lots), "bigint(NULL)", *["double(NULL)"] * 5])


def estimate_custom_tiers(
    distributions: DataFrame,
    scale: Scale,
    lots: Sequence[int] = CUSTOM_LOTS,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Estimate, for each distribution, the percentage of shares in holdings above each threshold in ``lots``.

    ``pct_low`` and ``pct_high`` bound both ``pct_estimate`` and the true value. All three columns are equal
    at a published threshold and when the interpolated level has at most one holder. They are null if
    the threshold falls outside every level of the scale.
    """
    stack_args = ", ".join(
        _split_level_sql(scale, threshold_lots) for threshold_lots in lots
    )
    return (
        distributions.where("total_shares > 0")
        .selectExpr(
            "*", f"stack({len(lots)}, {stack_args}) AS (lots, above, n, s, lo, hi, t)"
        )
        .selectExpr(
            "*",
            f"{_FITS_BOUNDS} AS fits",
            f"{_MIN_HOLDERS_ABOVE} AS fewest",
            f"{_MAX_HOLDERS_ABOVE} AS most",
        )
        .selectExpr(
            "*",
            f"{_MIN_SHARES_ABOVE} AS low",
            f"{_MAX_SHARES_ABOVE} AS high",
            f"{_MEAN} AS mean",
        )
        .selectExpr(
            "*", f"least(greatest(s * {_FRACTION_ABOVE}, low), high) AS estimate"
        )
        .select(
            *SERIES_KEY,
            "lots",
            *passthrough_cols,
            *(
                percent(F.col("above") + F.col(column), "total_shares").alias(
                    f"pct_{column}"
                )
                for column in ("estimate", "low", "high")
            ),
        )
    )


def _estimate_hidden_tier(
    distributions: DataFrame, scale: Scale, lots: int
) -> DataFrame:
    levels = HIDDEN_LEVELS[lots]
    first, last = levels[0], levels[-1]

    def merge_levels(column: str) -> Column:
        level_exprs = {
            level: "0L" if level in levels else f"{column}[{level - 1}]"
            for level in BUCKET_LEVELS
        }
        level_exprs[last] = level_sum_sql(column, first, last)
        return F.expr(f"array({', '.join(level_exprs.values())}) AS {column}")

    merged_scale = {
        level: bounds for level, bounds in scale.items() if level not in levels
    }
    if first in scale and last in scale:
        merged_scale[last] = scale[last]._replace(min_shares=scale[first].min_shares)
    true_pct = percent(
        F.expr(level_sum_sql("shares", TIERS[lots])), "total_shares"
    ).alias("true_pct")
    masked = distributions.select(
        *SERIES_KEY,
        "total_shares",
        true_pct,
        merge_levels("holders"),
        merge_levels("shares"),
    )
    return estimate_custom_tiers(masked, merged_scale, [lots], ["true_pct"])


def backtest_estimates(distributions: DataFrame, scale: Scale) -> DataFrame:
    """Estimate published tiers with their boundaries masked, and return each estimate with the true percentage."""
    estimates = reduce(
        DataFrame.union,
        (_estimate_hidden_tier(distributions, scale, lots) for lots in HIDDEN_LEVELS),
    )
    return estimates.toDF(
        *SERIES_KEY,
        "threshold_lots",
        "true_pct",
        "estimate_pct",
        "lower_pct",
        "upper_pct",
    )


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Compute each threshold's mean signed and absolute error in percentage points, and its bounds' coverage rate."""
    return backtest.groupBy("threshold_lots").agg(
        F.expr("avg(estimate_pct - true_pct) AS mean_error"),
        F.expr("avg(abs(estimate_pct - true_pct)) AS mean_absolute_error"),
        F.expr("avg(int(true_pct BETWEEN lower_pct AND upper_pct)) AS within_limits"),
    )
