"""Similarity self-join on vectors, partitioned by cell.

The caller partitions the space into cells and gives each point the cells it is indexed in (``home``) and the
cells it queries for neighbours (``visits``). Queries are compared only with index points in the same cell.
Skewed cells are split into tiles on both sides of the join, which bounds the size of each task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwatch.models.matrices import as_matrix
from tierwatch.operators.joins import broadcast_if_small
from tierwatch.storage import materialize

# A tile yields at most four million pairs, even if all its points are within each other's search radius.
INDEX_POINTS_PER_TILE = 1024
QUERIES_PER_INDEX_POINT = 4

_CHUNK_ROWS = 512
# Allows for floating-point error in squared distances computed from inner products.
_TOLERANCE = 1e-12


def find_close_pairs(
    queries: np.ndarray,
    index_points: np.ndarray,
    radii: np.ndarray,
    nearest: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query rows, index rows and distances for the pairs within each query's radius.

    If ``nearest`` is set, keep only that many nearest neighbours per query, plus ties.
    """
    matches = []
    squared_norms = (index_points**2).sum(axis=1)
    for start in range(0, len(queries), _CHUNK_ROWS):
        chunk = queries[start : start + _CHUNK_ROWS]
        squared_distances = (
            (chunk**2).sum(axis=1)[:, None] + squared_norms - 2 * chunk @ index_points.T
        )
        limit = radii[start : start + _CHUNK_ROWS] ** 2
        if nearest is not None and nearest < len(index_points):
            limit = np.minimum(
                limit,
                np.partition(squared_distances, nearest - 1, axis=1)[:, nearest - 1],
            )
        rows, columns = np.nonzero(squared_distances <= limit[:, None] + _TOLERANCE)
        matches.append(
            (
                start + rows,
                columns,
                np.linalg.norm(chunk[rows] - index_points[columns], axis=1),
            )
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*matches))


def _plan_tile_grids(
    index_points: DataFrame, queries: DataFrame, tile_size: int
) -> DataFrame:
    """Compute the tile grid dimensions (``rows``, ``columns``) of each cell that has both queries and index points."""
    assignments = index_points.selectExpr("cell", "true AS at_home").union(
        queries.selectExpr("cell", "false AS at_home")
    )
    grid_sizes = assignments.groupBy("cell").agg(
        F.expr(
            f"ceil(count_if(NOT at_home) / {tile_size * QUERIES_PER_INDEX_POINT}) AS rows"
        ),
        F.expr(f"ceil(count_if(at_home) / {tile_size}) AS columns"),
    )
    return broadcast_if_small(materialize(grid_sizes.where("rows > 0 AND columns > 0")))


def _group_by_tile(
    points: DataFrame, grids: DataFrame, salted_axis: str, replicated_axis: str
) -> GroupedData:
    """Group one side of the join by tile, salting along one axis of the cell's grid and replicating along the other."""
    tiled = (
        points.join(grids, "cell")
        .withColumn(salted_axis, F.pmod(F.xxhash64("stock_id"), salted_axis))
        .withColumn(
            replicated_axis, F.expr(f"explode(sequence(0, {replicated_axis} - 1))")
        )
    )
    # Both sides derive from the same DataFrame. Re-alias the columns to avoid ambiguous self-join references.
    return tiled.toDF(*tiled.columns).groupBy("cell", "rows", "columns")


def cogroup_by_tile(
    points: DataFrame,
    tile_func: Callable[[pa.Table, pa.Table], list],
    schema: str,
    tile_size: int = INDEX_POINTS_PER_TILE,
) -> DataFrame:
    """Apply ``tile_func`` to each tile's queries and index points, and return its output columns as a DataFrame.

    ``points`` must have ``stock_id, home, visits``. Both tables passed to ``tile_func`` are non-empty and include
    ``cell`` and every column of ``points`` except ``home`` and ``visits``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(index_table)):
            return arrow_schema.empty_table()
        return pa.table(tile_func(query_table, index_table), schema=arrow_schema)

    points = materialize(points)
    index_points, queries = (
        points.withColumn("cell", F.explode(cells_col)).drop("home", "visits")
        for cells_col in ("home", "visits")
    )
    grids = _plan_tile_grids(index_points, queries, tile_size)
    tiles = _group_by_tile(queries, grids, "rows", "columns").cogroup(
        _group_by_tile(index_points, grids, "columns", "rows")
    )
    return tiles.applyInArrow(process_tile, schema)


def find_pairs_within_radius(
    points: DataFrame,
    nearest: int | None = None,
    tile_size: int = INDEX_POINTS_PER_TILE,
) -> DataFrame:
    """Return ``stock_id, peer_id, distance`` for the neighbours within each point's search radius.

    ``points`` needs a ``vector`` and a radius (``reach``) as well as the columns required by ``cogroup_by_tile``.
    A pair is emitted once for each cell in which it matches. ``nearest`` limits the neighbours per point in each
    tile, which still leaves enough to find the nearest across all tiles.
    """

    def find_tile_pairs(queries: pa.Table, index_points: pa.Table) -> list:
        vectors = as_matrix(queries["vector"]), as_matrix(index_points["vector"])
        k_including_self = None if nearest is None else nearest + 1
        rows, columns, distances = find_close_pairs(
            *vectors, queries["reach"].to_numpy(), k_including_self
        )
        return [
            queries["stock_id"].take(rows),
            index_points["stock_id"].take(columns),
            distances,
        ]

    pairs = cogroup_by_tile(
        points,
        find_tile_pairs,
        "stock_id string, peer_id string, distance double",
        tile_size,
    )
    return pairs.where("stock_id <> peer_id")
