"""Predict next week's change in the 100-lot share from the previous two, and backtest on the latest weeks.

Each training run needs a new output directory, where it writes its ``model`` and a table of test ``errors``.
"""

import logging
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.levels import SERIES_KEY
from tierwatch.operators.calendar import value_on_previous_date
from tierwatch.operators.concentration import Market
from tierwatch.sinks.tables import empty_table, write_table
from tierwatch.storage import materialize

log = logging.getLogger(__name__)

# Corrupt totals cause outliers of many percentage points, which would dominate the fit.
CLIP_POINTS = 2.0
TEST_DATES = 4


class Backtest(NamedTuple):
    """Predictions and error metrics for the held-out dates. ``errors`` is empty if there are no predictions."""

    predictions: DataFrame
    errors: dict[str, float]


def _clip(column: str) -> Column:
    return F.least(F.greatest(column, F.lit(-CLIP_POINTS)), F.lit(CLIP_POINTS))


def build_lag_features(market: Market, num_test_dates: int = TEST_DATES) -> DataFrame:
    """Return each ``change`` with ``lag_1`` and ``lag_2``, the changes on the previous two market dates.

    Rows missing either lag are dropped. ``is_test`` flags the latest ``num_test_dates`` market dates.
    """
    return (
        market.changes()
        .withColumn("lag_1", value_on_previous_date("change"))
        .withColumn("lag_2", value_on_previous_date("lag_1"))
        .dropna(subset="lag_2")
        .selectExpr(
            *SERIES_KEY,
            "change",
            "lag_1",
            "lag_2",
            f"date_no > {len(market.dates) - num_test_dates} AS is_test",
        )
    )


def _train_and_score(
    estimator: Estimator, examples: DataFrame, output_dir: str
) -> DataFrame:
    """Fit on the training set, save the model, and score the test set with the reloaded model."""
    model = estimator.fit(examples.where("NOT is_test"))
    model.save(f"{output_dir}/model")
    return type(model).load(f"{output_dir}/model").transform(examples.where("is_test"))


def _evaluate_predictions(
    predictions: DataFrame, output_dir: str, **losses: str
) -> Backtest:
    mean_losses = predictions.selectExpr(
        *(f"avg({loss}) AS {name}" for name, loss in losses.items())
    )
    metrics_row = write_table(mean_losses, f"{output_dir}/errors").first()
    errors = {
        name: value for name, value in metrics_row.asDict().items() if value is not None
    }
    log.info("errors on the held-out dates: %s", errors)
    return Backtest(predictions, errors)


def forecast_changes(market: Market, output_dir: str) -> Backtest:
    """Fit an autoregressive model to clipped changes, and report its MSE and that of a no-change baseline."""
    features = array_to_vector(F.array(_clip("lag_1"), _clip("lag_2")))
    examples = materialize(build_lag_features(market)).withColumns(
        {"actual": _clip("change"), "features": features}
    )
    if examples.where("NOT is_test").isEmpty():
        schema = "stock_id string, data_date date, actual double, predicted double"
        return Backtest(empty_table(examples.sparkSession, schema), {})
    regression = LinearRegression(
        labelCol="actual", predictionCol="predicted", solver="normal"
    )
    predictions = _train_and_score(regression, examples, output_dir).select(
        *SERIES_KEY, "actual", "predicted"
    )
    return _evaluate_predictions(
        predictions,
        output_dir,
        mse="pow(actual - predicted, 2)",
        no_change_mse="pow(actual, 2)",
    )


def classify_big_moves(
    market: Market, output_dir: str, min_abs_change: float = 0.5
) -> Backtest:
    """Predict the probability of an absolute change of at least ``min_abs_change`` points, and report the log loss."""
    is_big = F.abs("change") >= min_abs_change
    features = array_to_vector(F.array(F.abs(_clip("lag_1")), F.abs(_clip("lag_2"))))
    examples = materialize(build_lag_features(market)).withColumns(
        {"label": is_big.cast("double"), "features": features}
    )
    if (
        examples.where("NOT is_test").agg(F.min("label") < F.max("label")).first()[0]
        is not True
    ):
        schema = "stock_id string, data_date date, is_big boolean, probability double"
        return Backtest(empty_table(examples.sparkSession, schema), {})
    scored = _train_and_score(
        LogisticRegression(probabilityCol="chances"), examples, output_dir
    )
    predictions = scored.select(
        *SERIES_KEY,
        is_big.alias("is_big"),
        vector_to_array("chances")[1].alias("probability"),
    )
    return _evaluate_predictions(
        predictions,
        output_dir,
        log_loss="-ln(greatest(IF(is_big, probability, 1 - probability), 1e-15))",
    )
