"""Percentage arithmetic. All percentages use a 0 to 100 scale."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGE_DECIMALS = 6


def percent(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return ``numerator / denominator`` as a percentage, or ``default`` if either is null or ``denominator`` is 0."""
    pct = F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)
    return pct if default is None else F.coalesce(pct, F.lit(default))


def round_change(value: Column | str) -> Column:
    """Round ``value`` to six decimals so that floating-point error cannot affect signs, ties or threshold checks."""
    return F.round(value, CHANGE_DECIMALS)


def point_change(measure: str) -> Column:
    """Return ``<measure>_curr`` minus ``<measure>_prev`` in percentage points, or null if either is null."""
    return F.col(f"{measure}_curr") - F.col(f"{measure}_prev")


def cap_percent(value: Column) -> Column:
    """Cap ``value`` at 100. Preserves nulls, which ``least`` would turn into 100."""
    return F.when(value > 100, 100).otherwise(value)


def enforce_tier_monotonicity(tiers: Sequence[Column]) -> list[Column]:
    """Make each tier at least as large as the narrower tiers it contains, ignoring nulls. Pass ``tiers`` widest first."""
    adjusted_tiers = [F.greatest(*tiers[start:]) for start in range(len(tiers) - 1)]
    return [*adjusted_tiers, tiers[-1]]


def band_percent(lower_lots: int, upper_lots: int) -> Column:
    """Return the percentage held in the ``lower_lots`` tier but not in the ``upper_lots`` tier."""
    return F.col(f"pct_{lower_lots}") - F.col(f"pct_{upper_lots}")


def format_percent(value: Column) -> Column:
    """Format a double as a string such as ``-0.31%``, matching C and Python output exactly. Preserves nulls.

    Spark's built-in formatting rounds half up. This function treats only exact halves as ties and rounds them
    to even. Multiplying by 100 can turn a near-half into an exact half, so the rounding error of that product
    is recovered exactly (Dekker, 1971) and used to resolve those cases.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1
    hundredths = fraction * 100
    fraction_high = fraction.cast("float").cast("double")
    error = (fraction_high * 100 - hundredths) + (fraction - fraction_high) * 100
    hundredths = F.rint(
        F.when(hundredths % 1 == 0.5, hundredths + F.signum(error) / 4).otherwise(
            hundredths
        )
    )
    rounded = (magnitude - fraction).cast("decimal(28,0)") + (hundredths / 100).cast(
        "decimal(3,2)"
    )
    return F.concat(
        F.when(value < 0, "-").otherwise(""), rounded.cast("string"), F.lit("%")
    )
