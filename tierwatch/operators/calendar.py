"""Market calendar helpers. Weeks can be skipped or shifted, so "previous" means the previous stored date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import date_array, date_key


def distinct_dates(df: DataFrame, column: str = "data_date") -> list[date]:
    """Collect the distinct non-null dates in ``column``, in ascending order."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)


def with_calendar(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add ``date_no``, each row's 1-based position in ``dates``, and ``prev_date``, the preceding date in that list."""
    calendar = date_array(dates)
    numbered = df.withColumn(
        "date_no", F.array_position(calendar, F.col("data_date")).cast("int")
    )
    return numbered.withColumn("prev_date", F.get(calendar, F.col("date_no") - 2))


def value_on_previous_date(column: str, by: Sequence[str] = ("stock_id",)) -> Column:
    """Return the value of ``column`` on the row's ``prev_date``, or null if the series has no row on that date.

    A plain ``lag`` would return an older value when the previous week is missing.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(by)} ORDER BY data_date)"
    return F.expr(
        f"IF(lag(data_date) {window_sql} = prev_date, lag({column}) {window_sql}, NULL)"
    )


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per stored date with its ``recency``, previous date, gap in days and number of securities."""
    coverage = snapshots.groupBy("data_date").agg(
        F.count_distinct("stock_id").alias("securities")
    )
    calendar = coverage.agg(
        F.sort_array(F.collect_list(F.struct("*")), asc=False).alias("days")
    )
    prev_date = F.get("days", F.col("index") + 1)["data_date"]
    return calendar.select("days", F.posexplode("days").alias("index", "day")).select(
        "day.data_date",
        date_key("day.data_date").alias("date_key"),
        F.year("day.data_date").alias("data_year"),
        (F.col("index") + 1).alias("recency"),
        prev_date.alias("prev_date"),
        F.datediff("day.data_date", prev_date).alias("gap_days"),
        "day.securities",
    )
