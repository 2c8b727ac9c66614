"""Cluster ownership structures with k-means over distribution shape vectors.

Centroids are initialized deterministically from equal-sized buckets ordered by the top level's share, so results
are reproducible and fit at least as well as that baseline. ``pyspark.ml`` does not accept initial centroids,
so the iterations are implemented here, with one aggregation each.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.levels import SERIES_KEY, TOP_LEVEL
from tierwatch.models.matrices import as_matrix, load_matrices, save_matrices
from tierwatch.operators.ranking import number_rows

# Floating-point error alone can make the mean of identical vectors differ from them by this much.
_DISTANCE_EPSILON = 1e-12


def _distances(centroids: np.ndarray) -> Column:
    """Return an array column of Euclidean distances from the shape vector to each centroid."""

    @F.arrow_udf("array<double>")
    def compute_distances(shapes: pa.Array) -> pa.Array:
        distances = np.linalg.norm(as_matrix(shapes)[:, None] - centroids, axis=2)
        return pa.FixedSizeListArray.from_arrays(
            distances.ravel(), len(centroids)
        ).cast(pa.list_(pa.float64()))

    return compute_distances("shape")


def _nearest_centre(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to the shape vector."""

    @F.arrow_udf("int")
    def assign_cluster(shapes: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(as_matrix(shapes)[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            + 1,
            pa.int32(),
        )

    return assign_cluster("shape")


class Clusters(NamedTuple):
    """K-means model. ``centres`` determine assignment; ``means`` average the training vectors assigned to each."""

    centres: np.ndarray
    means: np.ndarray

    def assign(self, shapes: DataFrame) -> DataFrame:
        """Return each vector's ``cluster_no`` (1-based, by ascending top-level share) and ``distance`` to the cluster mean."""
        assigned = shapes.withColumns(
            {
                "cluster_no": _nearest_centre(self.centres),
                "distances": _distances(self.means),
            }
        )
        return assigned.selectExpr(
            *SERIES_KEY, "cluster_no", "element_at(distances, cluster_no) AS distance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for assigning clusters in later weeks."""
        save_matrices(spark, self._asdict(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clusters":
        """Load a saved model."""
        return cls(**load_matrices(spark, path))


def _compute_cluster_stats(
    shapes: DataFrame, cluster_no: Column, prev_cluster_no: Column
) -> tuple[list[int], np.ndarray, float]:
    """Return the indices and means of non-empty clusters, and the fraction of rows that changed cluster."""
    mean = F.expr(
        f"array({', '.join(f'avg(shape[{index}])' for index in range(TOP_LEVEL))}) AS mean"
    )
    by_cluster = shapes.withColumns(
        {"cluster_no": cluster_no, "before": prev_cluster_no}
    ).groupBy("cluster_no")
    counts = F.expr("count(*) AS size"), F.expr(
        "count_if(cluster_no <> before) AS moved"
    )
    rows = sorted(by_cluster.agg(mean, *counts).collect())
    reassigned_ratio = sum(row.moved for row in rows) / max(
        1, sum(row.size for row in rows)
    )
    return (
        [row.cluster_no - 1 for row in rows],
        np.array([row.mean for row in rows]),
        reassigned_ratio,
    )


def _find_farthest_shape(shapes: DataFrame, centroids: np.ndarray) -> list[list[float]]:
    """Return a list holding the vector farthest from its nearest centroid, or ``[]`` if every vector is a centroid."""
    distances = shapes.select(
        F.array_min(_distances(centroids)).alias("distance"), "shape"
    )
    return [
        row.shape
        for row in distances.orderBy(F.desc("distance"), "shape").take(1)
        if row.distance > _DISTANCE_EPSILON
    ]


def fit_clusters(
    shapes: DataFrame, n_clusters: int = 5, tolerance: float = 0.01
) -> Clusters:
    """Fit ``n_clusters`` clusters, or one per distinct shape vector if there are fewer.

    Converges when another iteration would reassign at most the fraction ``tolerance`` of rows. Each iteration reduces
    the squared error, so only rounding error can cause a cycle, which raises ``RuntimeError``. Each iteration scans
    ``shapes``, which should be materialized. An empty cluster is reinitialized at the farthest vector.
    """
    unassigned = F.lit(0)
    ranked = number_rows(
        shapes,
        [F.col("shape")[TOP_LEVEL - 1], *SERIES_KEY],
        name="place",
        size="places",
    )
    _, centroids, _ = _compute_cluster_stats(
        ranked, F.expr(f"(place - 1) * {n_clusters} div places + 1"), unassigned
    )
    if not len(centroids):
        return Clusters(np.zeros((1, TOP_LEVEL)), np.zeros((1, TOP_LEVEL)))

    model = Clusters(centroids, centroids)
    prev_cluster_no = unassigned
    seen_centroids = set()
    while True:
        non_empty, means, reassigned_ratio = _compute_cluster_stats(
            shapes, _nearest_centre(centroids), prev_cluster_no
        )
        if reassigned_ratio <= tolerance:
            break
        if centroids.tobytes() in seen_centroids:
            raise RuntimeError("the clusters do not settle; raise the tolerance")
        seen_centroids.add(centroids.tobytes())
        model = Clusters(centroids[non_empty], means)
        new_seeds = (
            _find_farthest_shape(shapes, means) if len(non_empty) < n_clusters else []
        )
        centroids = np.array([*means, *new_seeds])
        prev_cluster_no = unassigned if new_seeds else _nearest_centre(model.centres)
    by_top_level = model.means[:, -1].argsort(kind="stable")
    return Clusters(model.centres[by_top_level], model.means[by_top_level])
