"""Convert Arrow columns to NumPy matrices, and persist matrices as small Parquet tables."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tierwatch.sinks.tables import write_table

_SCHEMA = "name string, matrix array<array<double>>"


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    contiguous = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return contiguous.flatten().to_numpy().reshape(len(vectors), -1)


def save_matrices(
    spark: SparkSession, matrices: Mapping[str, np.ndarray], path: str
) -> None:
    """Write a model's named matrices to Parquet, one row per matrix."""
    values = pa.array(
        [matrix.tolist() for matrix in matrices.values()],
        pa.list_(pa.list_(pa.float64())),
    )
    write_table(
        spark.createDataFrame(pa.table({"name": list(matrices), "matrix": values})),
        path,
    )


def load_matrices(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the matrices written by ``save_matrices``, keyed by name."""
    return {
        name: np.array(matrix)
        for name, matrix in spark.read.schema(_SCHEMA).parquet(path).collect()
    }
