"""Find each security's k nearest neighbours (peers) by ownership distribution.

A k-d tree built from a sample partitions the space into cells, much as Spark samples range partition bounds.
The neighbours in a security's own cell bound the distance to its true nearest neighbours, so only cells within
that radius are searched. This is exact, but in 15 dimensions the number of cells searched grows with the market.
With a tolerance, a brute-force search on a few sample queries first estimates how far the radius can be reduced.
"""

from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.models.matrices import as_matrix
from tierwatch.models.proximity import (
    INDEX_POINTS_PER_TILE,
    find_close_pairs,
    find_pairs_within_radius,
)
from tierwatch.operators.joins import salted_join
from tierwatch.operators.ranking import top_n_per_group
from tierwatch.storage import materialize

SAMPLES_PER_CELL = 32
# Once the sample reaches this cap, cells grow instead and are split into tiles.
MAX_SAMPLES = 500_000
DISTANCE_DECIMALS = 9
_NUM_PROBES = 500
_TARGET_RECALL = 0.985

# Either a leaf's cell ID or an internal node: (axis, threshold, left subtree, right subtree).
KDTree = int | tuple[int, float, "Borders", "Borders"]


def _borders(sample: np.ndarray, cell_ids: Iterator[int]) -> KDTree:
    """Build a k-d tree by recursively splitting the sample near the median of its highest-variance axis."""
    if (
        len(sample) <= SAMPLES_PER_CELL
        or not (is_splittable := np.ptp(sample, axis=0) > 0).any()
    ):
        return next(cell_ids)
    axis = int(np.where(is_splittable, sample.var(axis=0), -1).argmax())
    values, counts = np.unique(sample[:, axis], return_counts=True)
    split_idx = np.abs(counts.cumsum()[:-1] - len(sample) / 2).argmin()
    is_left = sample[:, axis] <= values[split_idx]
    threshold = float(values[split_idx : split_idx + 2].mean())
    return (
        axis,
        threshold,
        _borders(sample[is_left], cell_ids),
        _borders(sample[~is_left], cell_ids),
    )


def _find_cells_within_radius(
    tree: KDTree, vectors: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the cells whose bounding box is within each vector's radius.

    Return row indices, cell IDs and distances to the bounding boxes, sorted by row.
    """
    matches = []
    stack = [(tree, np.arange(len(vectors)), np.zeros_like(vectors))]
    while stack:
        node, rows, offsets = stack.pop()
        if isinstance(node, int):
            matches.append(
                (
                    rows,
                    np.full(len(rows), node, np.int32),
                    np.linalg.norm(offsets, axis=1),
                )
            )
            continue
        axis, threshold, left, right = node
        for child, split_offset in (
            (left, vectors[rows, axis] - threshold),
            (right, threshold - vectors[rows, axis]),
        ):
            child_offsets = offsets.copy()
            child_offsets[:, axis] = np.maximum(offsets[:, axis], split_offset)
            in_radius = np.linalg.norm(child_offsets, axis=1) <= radii[rows]
            if in_radius.any():
                stack.append((child, rows[in_radius], child_offsets[in_radius]))
    rows, cells, distances = map(np.concatenate, zip(*matches))
    order = np.argsort(rows, kind="stable")
    return rows[order], cells[order], distances[order]


def _place(points: DataFrame, k: int, cell_size: int) -> tuple[DataFrame, KDTree]:
    """Assign each point a ``cell`` and a search radius (``reach``) that covers at least ``k`` other points.

    Return the points and the k-d tree that defines the cells.
    """
    num_points = max(points.count(), 1)
    fraction = min(1.0, SAMPLES_PER_CELL / cell_size, MAX_SAMPLES / num_points)
    sample = points.select("vector").sample(fraction, seed=0).toArrow()["vector"]
    tree = _borders(as_matrix(sample), count()) if len(sample) else 0

    @F.arrow_udf("int")
    def find_cell(vectors: pa.Array) -> pa.Array:
        rows, cells, _ = _find_cells_within_radius(
            tree, as_matrix(vectors), np.zeros(len(vectors))
        )
        return pa.array(cells[np.searchsorted(rows, np.arange(len(vectors)))])

    def add_search_radius(cell_points: pa.Table) -> pa.Table:
        vectors = as_matrix(cell_points["vector"])
        radii = np.full(len(vectors), np.inf)
        if len(vectors) > k:
            rows, _, distances = find_close_pairs(vectors, vectors, radii, k + 1)
            radii = np.zeros(len(vectors))
            np.maximum.at(radii, rows, distances + 10.0**-DISTANCE_DECIMALS)
        return cell_points.drop_columns("part").append_column("reach", pa.array(radii))

    num_salts = 1 + int(SAMPLES_PER_CELL / fraction / INDEX_POINTS_PER_TILE)
    salted = points.withColumns(
        {"cell": find_cell("vector"), "part": F.pmod(F.xxhash64("stock_id"), num_salts)}
    )
    schema = "stock_id string, vector array<double>, cell int, reach double"
    return (
        materialize(
            salted.groupBy("cell", "part").applyInArrow(add_search_radius, schema)
        ),
        tree,
    )


def _estimate_radius_fraction(
    indexed_points: DataFrame, tree: KDTree, k: int, tolerance: float
) -> float:
    """Estimate the fraction of the search radius needed for ``_TARGET_RECALL`` of peers to be within ``tolerance``."""
    probes = (
        indexed_points.where(F.col("reach") < np.inf)
        .orderBy(F.xxhash64("stock_id"))
        .limit(_NUM_PROBES)
        .toArrow()
    )
    if not (tolerance and len(probes)):
        return 1.0
    vectors = as_matrix(probes["vector"])
    radii = probes["reach"].to_numpy()

    def find_probe_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, distance = find_close_pairs(
                vectors, as_matrix(batch["vector"]), radii, 4 * k
            )
            yield pa.record_batch(
                {
                    "probe": rows,
                    "distance": distance,
                    "cell": batch["cell"].take(columns),
                }
            )

    candidates = indexed_points.mapInArrow(
        find_probe_neighbours, "probe bigint, distance double, cell int"
    )
    nearest = sorted(
        top_n_per_group(candidates, 4 * k, ["distance", "cell"], by=["probe"]).collect()
    )
    rows, cells, cell_distances = _find_cells_within_radius(tree, vectors, radii)
    cell_fractions = dict(
        zip(zip(rows.tolist(), cells.tolist()), cell_distances / radii[rows])
    )
    min_fractions = []
    for probe, neighbours in groupby(nearest, lambda row: row.probe):
        distances, fractions = np.array(
            [
                (row.distance, cell_fractions.get((probe, row.cell), 1))
                for row in neighbours
            ]
        ).T
        min_fractions += [
            np.sort(fractions[distances <= (1 + tolerance) * distances[rank]])[rank]
            for rank in range(1, k + 1)
        ]
    return (
        float(np.quantile(min_fractions, _TARGET_RECALL, method="higher"))
        + 10.0**-DISTANCE_DECIMALS
    )


def _assign_search_cells(
    points: DataFrame, k: int, cell_size: int, tolerance: float
) -> DataFrame:
    """Add each point's index cell (``home``), search radius (``reach``) and cells to search (``visits``)."""
    indexed_points, tree = _place(points, k, cell_size)
    radius_fraction = _estimate_radius_fraction(indexed_points, tree, k, tolerance)

    @F.arrow_udf("array<int>")
    def find_search_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        rows, cells, _ = _find_cells_within_radius(
            tree, as_matrix(vectors), radii.to_numpy() * radius_fraction
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(vectors) + 1)).astype(np.int32), cells
        )

    return indexed_points.withColumns(
        {"home": F.array("cell"), "visits": find_search_cells("vector", "reach")}
    )


def find_nearest_peers(
    shapes: DataFrame, k: int = 5, cell_size: int = 256, tolerance: float = 0
) -> DataFrame:
    """Return ``stock_id, rank_no, peer_id, distance`` for the ``k`` nearest peers of each security.

    ``shapes`` must have one row per security. Many securities can have identical shapes, such as all those with
    a single holder. Only ``k + 1`` representatives per shape are searched, which does not affect the result,
    and the remaining duplicates take those as their peers at distance 0.

    Without ``tolerance`` the search is exact. With it, about 98 percent of the returned peers are within
    ``1 + tolerance`` times the distance of the true peer of the same rank.
    """
    vectors = materialize(shapes.selectExpr("stock_id", "shape AS vector"))
    representatives = materialize(
        top_n_per_group(vectors, k + 1, ["stock_id"], by=["vector"])
    )
    pairs = find_pairs_within_radius(
        _assign_search_cells(representatives.drop("rank_no"), k, cell_size, tolerance),
        nearest=k,
    )

    identical_peers = representatives.selectExpr(
        "vector", "stock_id AS peer_id", "0d AS distance"
    )
    duplicate_pairs = salted_join(
        vectors.join(representatives, "stock_id", "left_anti"),
        identical_peers,
        ["vector"],
    ).drop("vector")
    candidates = pairs.unionByName(duplicate_pairs).withColumn(
        "distance", F.round("distance", DISTANCE_DECIMALS)
    )
    nearest = top_n_per_group(candidates, k, ["distance", "peer_id"], by=["stock_id"])
    return nearest.select("stock_id", "rank_no", "peer_id", "distance")
