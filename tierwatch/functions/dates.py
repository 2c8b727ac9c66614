"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def date_key(column: str) -> Column:
    """Format a date in the source's ``yyyyMMdd`` format."""
    return F.date_format(column, "yyyyMMdd")


def to_utc_wall_clock(column: str) -> Column:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ`` for extracting dates and hours."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    )


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_wall_clock(column).cast("date")


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))


def date_array(dates: Iterable[date]) -> Column:
    """Return the dates as a sorted array literal."""
    return F.expr(f"CAST(array({_format_date_literals(dates)}) AS ARRAY<DATE>)")


def is_in_dates(dates: Iterable[date], column: str = "data_date") -> Column:
    """Check whether ``column`` is in ``dates``, using literals to enable partition pruning."""
    literals = _format_date_literals(dates)
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
