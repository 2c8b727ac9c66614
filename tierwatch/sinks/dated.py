"""Parquet tables partitioned by year and date, so a job reads and writes only the dates it needs."""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tierwatch import storage
from tierwatch.operators.calendar import distinct_dates
from tierwatch.operators.cleaning import Codes, select_securities
from tierwatch.operators.sizing import repartition_by_range
from tierwatch.sinks.partitioned import PartitionedTable
from tierwatch.sinks.tables import empty_table


@dataclass(frozen=True)
class DatePartitionedTable(PartitionedTable):
    """A table stored under ``<path>/data_year=<year>/<date_column>=<date>/``, with one ``sort_by`` range per file."""

    sort_by: str = "stock_id"
    date_column: str = "data_date"

    def dates(self) -> list[date]:
        """Return the dates of non-empty partitions in ascending order, without reading any data."""
        return list(filter(self._has_files, self._folder_dates()))

    def read(
        self, dates: Iterable[date] | None = None, codes: Codes | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by date and security. Files in other partitions are not listed."""
        stored_dates = self._folder_dates()
        selected_dates = (
            stored_dates if dates is None else sorted(set(dates) & set(stored_dates))
        )
        paths = (
            [self.path]
            if selected_dates and selected_dates == stored_dates
            else [self._folder(day) for day in selected_dates]
        )
        return select_securities(self._read(paths), codes)

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> set[date]:
        """Overwrite the partitions in ``df``, then clear and return any of ``dates`` that have no rows in ``df``."""
        df = storage.materialize(df)
        self.replace(df)
        empty_dates = set(dates) - set(distinct_dates(df, self.date_column))
        self.clear(empty_dates)
        return empty_dates

    def clear(self, dates: Iterable[date]) -> None:
        """Truncate the partitions for the given dates."""
        for day in filter(self._has_files, dates):
            self._writer(empty_table(self.spark, self.schema)).parquet(
                self._folder(day), mode="overwrite"
            )

    def dates_of_batch(self, batch_id: int) -> set[date]:
        """Return the dates that contain rows written by ``replace_batch`` for ``batch_id``."""
        batch_paths = {
            day: f"{self._folder(day)}/batch_id={batch_id}"
            for day in self._folder_dates()
        }
        return {
            day
            for day, batch_path in batch_paths.items()
            if storage.exists(self.spark, batch_path)
        }

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Rows with the same date and ``sort_by`` value share a file, so they commit atomically."""
        # A random attempt ID prevents this write from committing task files left behind by a killed write.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(self._balanced(df)).options(**attempt_options).parquet(
            self.path, mode="append"
        )

    def compact(self, dates: Iterable[date] | None = None) -> None:
        """Compact the small files left by appends for the given dates (default: all). The data is unchanged."""
        self.finish_rewrite()
        self.rewrite(self.read(dates))

    def _folder(self, day: date) -> str:
        return f"{self.path}/data_year={day.year}/{self.date_column}={day.isoformat()}"

    def _folder_dates(self) -> list[date]:
        year_dirs = [
            name
            for name in storage.iter_entry_names(self.spark, self.path)
            if name.startswith("data_year=")
        ]
        names = [
            name
            for year_dir in year_dirs
            for name in storage.iter_entry_names(self.spark, f"{self.path}/{year_dir}")
        ]
        prefix = f"{self.date_column}="
        return sorted(
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def _has_files(self, day: date) -> bool:
        return any(
            not name.startswith(("_", "."))
            for name in storage.iter_entry_names(self.spark, self._folder(day))
        )

    def _balanced(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        row_count = df.count() if max_rows is None else max_rows
        return repartition_by_range(
            df.selectExpr(*self._columns()), row_count, self.date_column, self.sort_by
        )

    def _writer(self, df: DataFrame, *subpartition_columns: str) -> DataFrameWriter:
        partition_columns = ["data_year", self.date_column, *subpartition_columns]
        with_year_df = df.withColumn("data_year", F.year(self.date_column))
        return with_year_df.sortWithinPartitions(
            *partition_columns, self.sort_by
        ).write.partitionBy(*partition_columns)
