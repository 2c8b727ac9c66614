"""Similarity search and ML queries. Models are saved to ``output``, or to a new folder whose path is logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tierwatch.models import (
    anomalies,
    clusters,
    comovement,
    forecast,
    outlook,
    peers,
    segments,
    thresholds,
)
from tierwatch.operators.distribution import (
    distributions,
    compute_shape_vectors,
    size_scale,
)
from tierwatch.operators.profile import history_profile
from tierwatch.sources.tables import Tables
from tierwatch.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _load_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(compute_shape_vectors(Tables(spark, folder).distributions()))


def similar_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Find each security's five approximate nearest neighbours by share distribution in the latest week.

    These form its peer group. ``distance`` is the exact Euclidean distance. About 98 percent of the peers are at
    most 10 percent further away than the true neighbour of the same rank.
    """
    snapshots = Tables(spark, folder).snapshots()
    return peers.find_nearest_peers(
        compute_shape_vectors(distributions(snapshots.read(snapshots.dates()[-1:]))),
        tolerance=0.1,
    )


def co_moving_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of securities whose weekly changes have a rank correlation of at least 0.9.

    Such pairs may have large holders in common. Only securities with at least twenty non-zero changes are
    included. The false negative rate at a correlation of exactly 0.9 is 0.1 percent.
    """
    return comovement.co_moving_pairs(
        comovement.find_co_movement(Tables(spark, folder).market(), miss_rate=0.001)
    )


def co_movement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the co-moving pairs into connected components.

    Returns one row per linked security, with the component's lowest code as ``group_id``, the component size
    and the security's number of links.
    """
    return comovement.co_movement_groups(
        comovement.find_co_movement(Tables(spark, folder).market())
    )


def trend_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect change points where a security's 100-lot share shifts to a new mean.

    Returns one row per segment between change points, with its mean.
    """
    return segments.find_stable_segments(
        history_profile(Tables(spark, folder).history())
    )


def band_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the 100-lot share 1, 4, 13 and 52 weeks ahead, in bands of ten percentage points.

    Probabilities are estimated from historical band transitions across all securities. Returns one row per
    horizon and pair of bands.
    """
    return outlook.band_outlook(Tables(spark, folder).market())


def ownership_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group all distributions into five clusters by shape, and save the model for later weeks.

    Clusters are numbered from most widely held to most closely held. ``distance`` measures how atypical a row
    is of its cluster.
    """
    shape_vectors = _load_shapes(spark, folder)
    model = clusters.fit_clusters(shape_vectors)
    model.save(spark, resolve_output_folder(spark, "clusters", output))
    return model.assign(shape_vectors)


def ownership_anomalies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each distribution, and save the model for later weeks.

    The score is the reconstruction error of a three-component PCA. ``is_odd`` flags scores above three times
    the mean.
    """
    shape_vectors = _load_shapes(spark, folder)
    model = anomalies.fit_anomaly_model(shape_vectors)
    model.save(spark, resolve_output_folder(spark, "normal-shapes", output))
    return model.score(shape_vectors)


def next_change_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest a model that forecasts each weekly change from the previous two changes.

    The model is trained with the latest four dates held out, then saved. Returns predicted and actual values
    for the holdout dates.
    """
    path = resolve_output_folder(spark, "forecast", output)
    return forecast.forecast_changes(Tables(spark, folder).market(), path).predictions


def big_move_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest a classifier for the probability that the 100-lot share moves by half a percentage point in a week.

    The probability is used to prioritize fetches. The model is trained with the latest four dates held out,
    then saved. Returns predictions for the holdout dates.
    """
    path = resolve_output_folder(spark, "classifier", output)
    return forecast.classify_big_moves(Tables(spark, folder).market(), path).predictions


def custom_tier_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percentage of shares in holdings of over 250, 500, 2,000 and 5,000 lots.

    These thresholds fall inside published levels. Returns one row per security, date and threshold, with the
    lower and upper bounds implied by the published counts.
    """
    tables = Tables(spark, folder)
    return thresholds.estimate_custom_tiers(
        tables.distributions(), size_scale(tables.scan("holding_levels"))
    )


def tier_estimate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest ``custom_tier_estimate`` by holding out the level boundaries at 400 and 1000 lots.

    Returns one row per security, date and threshold, with the actual percentage, the estimate and its bounds.
    Logs the mean errors.
    """
    tables = Tables(spark, folder)
    scale = size_scale(tables.scan("holding_levels"))
    backtest = thresholds.backtest_estimates(materialize(tables.distributions()), scale)
    for error_metrics in thresholds.backtest_errors(backtest).collect():
        log.info("back-test of the tier estimate: %s", error_metrics.asDict())
    return backtest
