"""Snapshot readers with date pruning, so that a job scans only the weeks it needs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.cells import clean_text, date_pushdown_filter, parse_columns
from tierwatch.functions.dates import is_in_dates
from tierwatch.operators.calendar import distinct_dates
from tierwatch.operators.cleaning import parse_snapshots


class Snapshots(Protocol):
    """Common read interface for the snapshot store, a table of raw rows and a folder of files."""

    def dates(self) -> list[date]:
        """Return the dates that have rows, in ascending order."""

    def read(
        self, dates: Iterable[date] | None = None, codes: Sequence[str] | None = None
    ) -> DataFrame:
        """Read typed rows, optionally filtered by date and security code."""


@dataclass(frozen=True)
class TextSnapshots:
    """Snapshot reader backed by a table of unparsed string columns."""

    rows: DataFrame

    def dates(self) -> list[date]:
        """Return the dates that have a row with a code, ascending. Each distinct date string is parsed once."""
        raw_dates = self.rows.groupBy("data_date").agg(
            F.count(clean_text("stock_id")).alias("coded")
        )
        return distinct_dates(parse_columns(raw_dates.where("coded > 0"), "data_date"))

    def read(
        self, dates: Iterable[date] | None = None, codes: Sequence[str] | None = None
    ) -> DataFrame:
        """Read typed rows, optionally filtered by date and code. Predicate pushdown skips non-matching row groups."""
        if dates is None:
            return parse_snapshots(self.rows, codes)
        dates = list(dates)
        return parse_snapshots(
            self.rows.where(date_pushdown_filter("data_date", dates)), codes
        ).where(is_in_dates(dates))
