"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter. Each
step needs only a minimum per node, so the neighbours of a high-degree node are never collected in one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.joins import salted_join
from tierwatch.storage import materialize


def find_local_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return each node's root, the smallest node in its component, for a graph held within one task.

    ``edges`` holds node indices in shape (2, num_edges). Linking each node to its root preserves the components
    with fewer edges than nodes.
    """
    roots = np.arange(num_nodes)
    while (unmerged_edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        endpoint_roots = roots[unmerged_edges]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _min_neighbour(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbour(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Edges must be distinct and have ``low < high``. Root nodes get no row of their own.
    """
    edges = materialize(edges.select("high", "low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")
