"""Detect change points in each security's large-holder share using binary segmentation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.percents import CHANGE_DECIMALS


def _find_segment_boundaries(
    basis_points: np.ndarray, min_rows: int, min_gain: float
) -> list[int]:
    """Return the start index of each segment, followed by the series length. Integer sums keep ties exact."""
    prefix_sums = np.concatenate([[0], basis_points.cumsum()])
    boundaries = [0, len(basis_points)]
    stack = [(0, len(basis_points))]
    while stack:
        start, end = stack.pop()
        splits = np.arange(start + min_rows, end - min_rows + 1)
        n_left, n_right = splits - start, end - splits
        contrast = n_right * (prefix_sums[splits] - prefix_sums[start]) - n_left * (
            prefix_sums[end] - prefix_sums[splits]
        )
        gains = ((contrast / 100) ** 2 / (n_left * n_right * (end - start))).round(
            CHANGE_DECIMALS
        )
        if len(splits) and gains.max() > min_gain:
            best_split = int(splits[gains.argmax()])
            boundaries.append(best_split)
            stack += [(start, best_split), (best_split, end)]
    return sorted(boundaries)


def find_stable_segments(
    profile: DataFrame, min_rows: int = 4, min_gain: float = 10
) -> DataFrame:
    """Return one row per stable segment of each security's 100-lot share, with its date range and mean.

    A segment is split at the point that most reduces the sum of squared deviations, taking the earliest on ties,
    provided the reduction exceeds ``min_gain`` and both sides have at least ``min_rows`` rows.
    """

    @F.arrow_udf("array<int>")
    def find_boundaries(series: pa.Array) -> pa.Array:
        boundaries = [
            _find_segment_boundaries(values.values.to_numpy(), min_rows, min_gain)
            for values in series
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    points = F.sort_array(
        F.collect_list(F.expr("struct(data_date, bigint(pct_100 * 100) AS hundredths)"))
    )
    return (
        profile.groupBy("stock_id")
        .agg(points.alias("points"))
        .withColumn("borders", find_boundaries("points.hundredths"))
        .selectExpr(
            "stock_id",
            """posexplode(transform(
                slice(borders, 2, size(borders)), (stop, i) -> slice(points, borders[i] + 1, stop - borders[i])
            )) AS (index, segment)""",
        )
        .selectExpr(
            "stock_id",
            "index + 1 AS segment_no",
            "segment[0].data_date AS start_date",
            "element_at(segment, -1).data_date AS end_date",
            "size(segment) AS date_count",
            "aggregate(segment, 0L, (total, point) -> total + point.hundredths) / (100 * size(segment)) AS mean_pct",
        )
    )
