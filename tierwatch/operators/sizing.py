"""Repartition by row count, so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes, but a row that takes 9 bytes in Parquet takes about 200 in a hash table.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Number of hash buckets used to detect skewed keys that would overload a task.
KEY_SLICES = 4096


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``ROWS_PER_TASK`` rows each, rounded up to a multiple of the cluster's cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * ceil(row_count / (ROWS_PER_TASK * cores))


def repartition_by_hash(
    rows: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``, sized for ``row_count`` rows. No-op if they fit in one task."""
    if row_count <= ROWS_PER_TASK:
        return rows
    return rows.repartition(task_count(rows.sparkSession, row_count), *keys)


def repartition_by_range(
    rows: DataFrame, row_count: int, *order: Column | str
) -> DataFrame:
    """Range-partition by ``order``, sized for ``row_count`` rows. Spark picks the count if they fit in one task."""
    if row_count <= ROWS_PER_TASK:
        return rows.repartitionByRange(*order)
    return rows.repartitionByRange(task_count(rows.sparkSession, row_count), *order)


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn`` to ``rows`` in tasks of bounded size. Each group must fall within one value of ``keys``.

    When most groups are single rows, map-side aggregation saves nothing and keeps a task's whole input in memory,
    so the rows are repartitioned first. Only hash buckets with a skewed key are aggregated map-side.
    Detecting skew costs an extra pass over the keys of ``rows``.
    """
    key_bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLICES))
    bucket_sizes = dict(rows.groupBy(key_bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed_buckets = [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > max(ROWS_PER_TASK, 2 * total / KEY_SLICES)
    ]
    if not skewed_buckets:
        return agg_fn(repartition_by_hash(rows, total, *keys))
    is_skewed = key_bucket.isin(skewed_buckets)
    return agg_fn(
        repartition_by_hash(rows.where(~is_skewed), total, *keys)
    ).unionByName(agg_fn(rows.where(is_skewed)))
