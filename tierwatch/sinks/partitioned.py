"""Parquet tables that use dynamic partition overwrite, so a job writes only the affected partitions."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwatch import storage
from tierwatch.operators.sizing import repartition_by_range
from tierwatch.sinks.tables import empty_table


@dataclass(frozen=True)
class PartitionedTable(ABC):
    """Base class for partitioned Parquet tables. Concurrent writers are not supported.

    A table that does not exist yet reads as empty. Partitions are swapped in only after all their files are
    written, and any interrupted write can be retried.
    """

    spark: SparkSession
    path: str
    schema: str

    def replace(self, df: DataFrame, max_rows: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``df`` must not be derived from this table; use ``rewrite`` if it is. ``max_rows`` is an optional upper
        bound on the row count. It is used only to size the tasks, and avoids counting the rows.
        """
        self._overwrite(self._balanced(df, max_rows))

    def replace_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own ``batch_id`` subpartitions. A replay overwrites the same subpartitions."""
        self._overwrite(
            self._balanced(storage.materialize(df)).withColumn(
                "batch_id", F.lit(batch_id)
            ),
            "batch_id",
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions like ``replace``, using a DataFrame derived from this table.

        Swapping partitions is not atomic, and an interruption would lose the source rows needed to retry. The
        new rows are therefore fully staged first, so ``finish_rewrite`` can complete the swap from staging.
        """
        with storage.staging_folder(self.spark, f"{self.path}/_staged") as staging_path:
            df.selectExpr(*self._columns()).write.parquet(staging_path)
            storage.touch(self.spark, f"{staging_path}/_PENDING")
            self._publish(staging_path)

    def finish_rewrite(self) -> None:
        """Complete any interrupted ``rewrite``. Writers must call this before reading the table."""
        for name in storage.iter_entry_names(self.spark, f"{self.path}/_staged"):
            staging_path = f"{self.path}/_staged/{name}"
            if storage.exists(self.spark, f"{staging_path}/_PENDING"):
                self._publish(staging_path)

    def _publish(self, staging_path: str) -> None:
        self._overwrite(
            self._balanced(self.spark.read.schema(self.schema).parquet(staging_path))
        )
        storage.rename(
            self.spark, f"{staging_path}/_PENDING", f"{staging_path}/_PUBLISHED"
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.selectExpr(*self._columns())

    def _overwrite(self, df: DataFrame, *subpartition_columns: str) -> None:
        writer = self._writer(df, *subpartition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    @abstractmethod
    def _balanced(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Select the table's columns and repartition evenly, so that each task writes to few table partitions."""

    @abstractmethod
    def _writer(self, df: DataFrame, *subpartition_columns: str) -> DataFrameWriter:
        """Return a writer configured with the table's partitioning."""


@dataclass(frozen=True)
class BucketedTable(PartitionedTable):
    """A table hash-partitioned by ``key`` under ``<path>/bucket=<n>/``. The number of ``buckets`` must never change."""

    buckets: int = 32
    key: str = "stock_id"

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``df`` hash to."""
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default."""
        bucket_dirs = {
            f"bucket={bucket}"
            for bucket in (range(self.buckets) if buckets is None else buckets)
        }
        return self._read(
            [
                f"{self.path}/{name}"
                for name in storage.iter_entry_names(self.spark, self.path)
                if name in bucket_dirs
            ]
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same keys."""
        self.finish_rewrite()
        df = storage.materialize(df)
        self.rewrite(
            self.read(self.buckets_of(df))
            .join(df, self.key, "left_anti")
            .unionByName(df)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _balanced(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        return repartition_by_range(
            df.selectExpr(*self._columns()),
            max_rows or 0,
            self._bucket(),
            *self._columns(),
        )

    def _writer(self, df: DataFrame, *subpartition_columns: str) -> DataFrameWriter:
        bucketed_df = df.withColumn("bucket", self._bucket())
        return bucketed_df.sortWithinPartitions(
            "bucket", *subpartition_columns, self.key
        ).write.partitionBy("bucket", *subpartition_columns)
