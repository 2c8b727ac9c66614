"""Exact ranks and medians over groups that are too large for one task, such as all securities on a date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.storage import materialize


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank_no",
    size: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add 1-based row numbers per ``by`` group, sorted by ``order``, and optionally the group size as ``size``.

    A window would sort each group in a single task. Range partitioning instead lets a group span multiple
    partitions, and each row's position in its partition is offset by the group's row count in earlier ones.
    The partitions are checkpointed because their bounds are sampled and could change on recomputation.

    ``order`` should leave no ties, and the ``by`` columns must not be null. There is at most one offset per
    group and partition. Set ``few_groups`` for low-cardinality groups, such as dates, to broadcast the offsets.
    The output then stays sorted, as it does when ``by`` is empty.
    """
    group_cols = list(by) or ["_group"]
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned_df = materialize(
        sorted_df.selectExpr(
            "*",
            "0 AS _group",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = partition_stats_df.select(
        *group_cols,
        "_slice",
        (F.sum("rows").over(group_window.orderBy("_slice")) - F.col("last")).alias(
            "_offset"
        ),
        F.sum("rows").over(group_window).alias("_size"),
    )
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df) if few_groups or not by else offsets_df,
        [*group_cols, "_slice"],
    )
    return joined_df.selectExpr(
        *df.columns,
        f"_position + _offset AS {name}",
        *([f"_size AS {size}"] if size else []),
    )


def top_n_per_group(
    df: DataFrame, count: int, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the top ``count`` rows per group, with their ``rank_no``.

    Spark's window group limit keeps only ``count`` rows per group in each task before the shuffle, but applies
    only up to a configured threshold. Above it, all rows are ranked with ``number_rows``.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= limit_threshold:
        ranked_df = df.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = number_rows(df, order, by)
    return ranked_df.where(F.col("rank_no") <= count).withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )


def aggregate_with_median(
    df: DataFrame, by: Sequence[str], value_col: str, name: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``extra_aggs`` and the exact median of the non-null ``value_col`` for a small number of groups.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. Input rows should
    be distinct: the remaining columns break ties, which lets a skewed value span multiple partitions.
    """
    order = [value_col, *df.drop(value_col, *by).columns]
    ranked_df = number_rows(
        df, order, by, name="_place", size="_count", few_groups=True
    )
    median = F.expr(
        f"avg({value_col}) FILTER (WHERE 2 * _place BETWEEN _count AND _count + 2)"
    )
    return ranked_df.groupBy(*by).agg(*extra_aggs, median.alias(name))
