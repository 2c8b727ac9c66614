"""Change detection and as-of joins that avoid sorting all of a key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.operators.joins import salted_join

_BLOCKS_PER_TASK = 4


def compute_block_boundaries(df: DataFrame, order_col: str) -> list[int]:
    """Return approximate quantiles of the integer ``order_col`` that give a few blocks per shuffle partition."""
    num_blocks = _BLOCKS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fractions = ", ".join(f"{block / num_blocks}d" for block in range(1, num_blocks))
    return (
        df.selectExpr(
            f"percentile_approx({order_col}, array({fractions}), {4 * num_blocks})"
        ).first()[0]
        or []
    )


def _block_number(order_col: str, boundaries: Sequence[int]) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``order_col``, using binary search."""
    steps = ", ".join(
        str(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    boundaries_sql = f"CAST(array({', '.join(map(str, boundaries))}) AS ARRAY<BIGINT>)"
    return F.expr(
        f"aggregate(array({steps}), 0, (n, step) -> IF(get({boundaries_sql}, n + step - 1) <= {order_col}, n + step, n))"
    )


def changed_rows(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    boundaries: Sequence[int],
) -> DataFrame:
    """Return rows whose ``value_cols`` differ from the previous row, which is added as the struct ``previous``.

    ``order_col`` must hold unique integers. Its range is split into blocks at ``boundaries``, and rows are
    compared within each block first. Only each block's first and last rows are then compared across blocks.
    """
    df = df.withColumn("_block", _block_number(order_col, boundaries))
    block_no = F.col("_block")
    row_struct = F.struct(order_col, *value_cols)
    has_changed = F.expr(
        " OR ".join(f"previous.{name} IS DISTINCT FROM {name}" for name in value_cols)
    )

    block_window = Window.partitionBy(*by, block_no).orderBy(order_col)
    lagged_df = df.withColumns(
        {
            "previous": F.lag(row_struct).over(block_window),
            "_edge": F.lag(order_col).over(block_window).isNull()
            | F.lead(order_col).over(block_window).isNull(),
        }
    )
    boundary_window = Window.partitionBy(
        *by, F.when(~F.col("_edge"), block_no)
    ).orderBy(order_col)
    return (
        lagged_df.where(F.col("_edge") | has_changed)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
        )
        .where(F.col("previous").isNotNull() & has_changed)
        .drop("_edge", "_block")
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    on: str,
    block: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``on`` value.

    To avoid a range join, the distinct ``on`` values of both sides form one timeline per key, and the right
    side's values are forward-filled along it. Ties between right rows resolve to the smallest payload. If a
    key's timeline is unbounded, pass ``block``, a width in units of the integer column ``on``. The timeline
    is then split into blocks, and only one value per block is carried forward to the next.
    """
    payload_cols = right_df.drop(*by, on).columns
    candidates_df = right_df.select(*by, on, F.struct(*payload_cols).alias("_match"))
    combined_df = candidates_df.unionByName(
        left_df.select(*by, on).dropna(), allowMissingColumns=True
    )
    timeline_df = combined_df.groupBy(*by, on).agg(F.min("_match").alias("_match"))
    last_match = F.last("_match", ignorenulls=True)

    if block is None:
        filled_match = last_match.over(Window.partitionBy(*by).orderBy(on))
    else:
        timeline_df = timeline_df.withColumn("_block", F.expr(f"{on} div {block}"))
        last_in_block = F.max_by(
            "_match", F.when(F.col("_match").isNotNull(), F.col(on))
        )
        prior_window = (
            Window.partitionBy(*by)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        blocks_df = timeline_df.groupBy(*by, "_block").agg(
            last_in_block.alias("_match")
        )
        timeline_df = timeline_df.join(
            blocks_df.select(
                *by, "_block", last_match.over(prior_window).alias("_carried")
            ),
            [*by, "_block"],
        )
        filled_match = F.coalesce(
            last_match.over(Window.partitionBy(*by, "_block").orderBy(on)), "_carried"
        )

    matches_df = timeline_df.select(*by, on, filled_match.alias("_match"))
    return salted_join(left_df, matches_df, [*by, on], "left").select(
        *left_df.columns, "_match.*"
    )
