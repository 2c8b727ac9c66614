"""Metrics for the full ownership distribution, covering all 15 levels rather than those above a threshold.

``distributions`` is the only shuffle over snapshot rows; the metrics are computed from its arrays.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.evaluation import pushdown_barrier
from tierwatch.functions.percents import percent, round_change
from tierwatch.levels import BUCKET_LEVELS, SERIES_KEY, TOP_LEVEL
from tierwatch.operators.calendar import value_on_previous_date, with_calendar
from tierwatch.operators.cleaning import select_levels

# Non-overlapping holder bands by lots held, mapped to their lowest and highest level.
BANDS = {
    "under_100": (1, 9),
    "100_to_399": (10, 11),
    "400_to_999": (12, 14),
    "1000_up": (15, 15),
}


class LevelBounds(NamedTuple):
    """Inclusive bounds on the holding size for a level. The top level has no maximum."""

    min_shares: int
    max_shares: int | None


Scale = dict[int, LevelBounds]


def size_scale(holding_levels: DataFrame) -> Scale:
    """Collect the bounds of levels 1 to 15 from the published table, which has one row per level."""
    rows = (
        select_levels(holding_levels, BUCKET_LEVELS)
        .select("level_no", "min_shares", "max_shares")
        .collect()
    )
    return {
        level: LevelBounds(min_shares, max_shares)
        for level, min_shares, max_shares in sorted(rows)
    }


def level_sum_sql(array_column: str, min_level: int, max_level: int = TOP_LEVEL) -> str:
    """Build SQL that sums a per-level array from ``min_level`` through ``max_level``. An empty range sums to 0."""
    return f"aggregate(slice({array_column}, {min_level}, {max_level - min_level + 1}), 0L, (total, n) -> total + n)"


def distributions(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``holders`` and ``shares`` into per-level arrays with totals, for each security and date.

    Uses the first stored row of each level. Missing, unparseable and negative counts become 0, and the
    ``stored`` array flags the levels that had a row.
    """

    def collect_first_per_level(column: str) -> Column:
        first_value_exprs = (
            f"min_by({column}, IF(level_no = {level}, row_id, NULL))"
            for level in BUCKET_LEVELS
        )
        return F.expr(f"array({', '.join(first_value_exprs)}) AS {column}")

    clamped_df = snapshots.withColumns(
        {name: F.greatest(name, F.lit(0)) for name in ("holders", "shares")}
    )
    arrays_df = clamped_df.groupBy(*SERIES_KEY).agg(
        collect_first_per_level("holders"),
        collect_first_per_level("shares"),
        F.expr(
            f"bit_or(IF(level_no >= 1 AND level_no <= {TOP_LEVEL}, shiftleft(1, level_no), 0)) AS levels"
        ),
    )
    filled_df = arrays_df.where("levels <> 0").selectExpr(
        *SERIES_KEY,
        "transform(holders, n -> coalesce(n, 0)) AS holders",
        "transform(shares, n -> coalesce(n, 0)) AS shares",
        f"transform(sequence(1, {TOP_LEVEL}), level -> getbit(levels, level) = 1) AS stored",
    )
    return filled_df.withColumns(
        {
            f"total_{name}": F.expr(level_sum_sql(name, 1))
            for name in ("holders", "shares")
        }
    )


def compute_shape_vectors(distributions: DataFrame) -> DataFrame:
    """Normalize each distribution to a ``shape`` array of per-level share fractions, dropping those with no shares."""
    nonzero_df = distributions.withColumn(
        "total", pushdown_barrier(F.col("total_shares"))
    ).where("total > 0")
    return nonzero_df.selectExpr(
        *SERIES_KEY, "transform(shares, n -> n / total) AS shape"
    )


def ownership_bands(distributions: DataFrame) -> DataFrame:
    """Unpivot each distribution into four band rows with holders, shares, their percentages and the mean holding."""
    band_exprs = (
        f"'{name}', {level_sum_sql('holders', *bounds)}, {level_sum_sql('shares', *bounds)}"
        for name, bounds in BANDS.items()
    )
    unpivoted_df = distributions.selectExpr(
        *SERIES_KEY,
        "total_holders",
        "total_shares",
        f"stack({len(BANDS)}, {', '.join(band_exprs)}) AS (band, holders, shares)",
    )
    return unpivoted_df.select(
        *SERIES_KEY,
        "band",
        "holders",
        "shares",
        percent("holders", "total_holders").alias("holder_pct"),
        percent("shares", "total_shares").alias("share_pct"),
        F.try_divide("shares", "holders").alias("mean_holding"),
    )


def ownership_gini(distributions: DataFrame) -> DataFrame:
    """Compute the Gini coefficient, effective number of holders (inverse Herfindahl) and median holder's level.

    Only includes levels with both holders and shares, and assumes equal holdings within a level.
    """
    levels_sql = f"""filter(
        transform(sequence(1, {TOP_LEVEL}), n -> named_struct('no', n, 'h', holders[n - 1], 's', shares[n - 1])),
        level -> level.h > 0 AND level.s > 0)"""
    totals = distributions.select(
        *SERIES_KEY, pushdown_barrier(F.expr(levels_sql)).alias("levels")
    ).selectExpr(
        "*",
        "aggregate(levels, 0L, (total, level) -> total + level.h) AS holders",
        "aggregate(levels, 0L, (total, level) -> total + level.s) AS shares",
    )
    # Integrate the Lorenz curve in a single pass, tracking cumulative holders and shares.
    lorenz_sql = """aggregate(
        levels,
        named_struct('h', 0L, 's', 0L, 'area', 0d, 'herfindahl', 0d, 'median_level', int(NULL)),
        (below, level) -> named_struct(
            'h', below.h + level.h,
            's', below.s + level.s,
            'area', below.area + level.h / holders * ((2 * below.s + level.s) / shares),
            'herfindahl', below.herfindahl + (level.s / shares) * (level.s / shares) / level.h,
            'median_level', coalesce(below.median_level, IF(2 * (below.h + level.h) >= holders, level.no, NULL))))"""
    return (
        totals.where("size(levels) > 0")
        .withColumn("walk", F.expr(lorenz_sql))
        .selectExpr(*SERIES_KEY, "walk.*")
        .selectExpr(
            *SERIES_KEY,
            "1 - area AS gini",
            "1 / herfindahl AS effective_holders",
            "median_level",
        )
    )


def holder_tail_fit(
    distributions: DataFrame, scale: Scale, min_level: int = 9, min_points: int = 3
) -> DataFrame:
    """Fit a power law to the number of holders at or above each upper level, using log-log least squares.

    A small ``tail_exponent`` indicates a heavy tail: ownership is concentrated among the largest holders.
    """
    points_sql = ", ".join(
        f"named_struct('x', ln({scale[level].min_shares if level in scale else 'NULL'}), "
        f"'above', {level_sum_sql('holders', level)})"
        for level in range(min_level, TOP_LEVEL + 1)
    )
    return (
        distributions.selectExpr(*SERIES_KEY, f"inline(array({points_sql}))")
        .where("above > 0 AND x IS NOT NULL")
        .withColumn("y", F.ln("above"))
        .groupBy(*SERIES_KEY)
        .agg(
            (-F.regr_slope("y", "x")).alias("tail_exponent"),
            F.regr_r2("y", "x").alias("r_squared"),
            F.count("*").cast("int").alias("point_count"),
            (F.min("above") < F.max("above")).alias("varies"),
        )
        .where(F.col("varies") & (F.col("point_count") >= min_points))
        .drop("varies")
    )


def distribution_shift(shapes: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute the percentage of shares that changed level since the previous market date, and the top gain and loss levels."""
    level_deltas = F.zip_with(
        "shape", "before", lambda curr, prev: round_change(100 * (curr - prev))
    )
    return (
        with_calendar(shapes, dates)
        .withColumn("before", value_on_previous_date("shape"))
        .dropna(subset="before")
        .withColumn("moves", level_deltas)
        .selectExpr(
            *SERIES_KEY,
            "aggregate(moves, 0d, (total, move) -> total + abs(move)) / 2 AS moved_pct",
            "IF(array_max(moves) > 0, int(array_position(moves, array_max(moves))), NULL) AS gain_level",
            "IF(array_min(moves) < 0, int(array_position(moves, array_min(moves))), NULL) AS loss_level",
        )
    )
