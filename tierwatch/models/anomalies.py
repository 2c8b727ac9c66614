"""Detect anomalous distributions using PCA reconstruction error."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.levels import SERIES_KEY, TOP_LEVEL
from tierwatch.models.matrices import as_matrix, load_matrices, save_matrices

NOISE_FLOOR = 1e-6


class NormalShapes(NamedTuple):
    """PCA anomaly model: the mean shape vector, the top principal components as rows, and the anomaly threshold."""

    mean: np.ndarray
    components: np.ndarray
    threshold: float

    def score(self, shapes: DataFrame) -> DataFrame:
        """Return each shape vector's reconstruction error (L2 norm) as ``score``, and the anomaly flag ``is_odd``."""
        mean, components = self.mean, self.components

        @F.arrow_udf("double")
        def compute_reconstruction_error(vectors: pa.Array) -> pa.Array:
            centred = as_matrix(vectors) - mean
            errors = np.linalg.norm(
                centred - centred @ components.T @ components, axis=1
            )
            return pa.array(np.where(errors < NOISE_FLOOR, 0, errors))

        scored = shapes.select(
            *SERIES_KEY, compute_reconstruction_error("shape").alias("score")
        )
        return scored.withColumn("is_odd", F.col("score") > self.threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for scoring later weeks."""
        save_matrices(
            spark,
            {name: np.atleast_2d(value) for name, value in self._asdict().items()},
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NormalShapes":
        """Load a saved model."""
        matrices = load_matrices(spark, path)
        return cls(
            matrices["mean"][0], matrices["components"], matrices["threshold"].item()
        )


def fit_anomaly_model(
    shapes: DataFrame, components: int = 3, threshold_multiplier: float = 3
) -> NormalShapes:
    """Fit the model in two passes over ``shapes``, which should be materialized.

    Spark aggregates the 15x15 covariance matrix, and only that matrix is decomposed on the driver. The threshold is
    ``threshold_multiplier`` times the mean score.
    """
    covariance_sql = ", ".join(
        f"covar_pop(fraction, shape[{index}])" for index in range(TOP_LEVEL)
    )
    by_level = shapes.select(
        "shape", F.posexplode("shape").alias("index", "fraction")
    ).groupBy("index")
    mean = np.zeros(TOP_LEVEL)
    covariance = np.zeros((TOP_LEVEL, TOP_LEVEL))
    for index, level_mean, row in by_level.agg(
        F.avg("fraction"), F.expr(f"array({covariance_sql})")
    ).collect():
        mean[index], covariance[index] = level_mean, row
    model = NormalShapes(
        mean, np.linalg.eigh(covariance).eigenvectors.T[::-1][:components], 0.0
    )
    mean_score = model.score(shapes).agg(F.avg("score")).first()[0] or 0.0
    return model._replace(threshold=threshold_multiplier * mean_score)
