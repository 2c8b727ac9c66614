"""A Markov chain over ten bands of the 100-lot share, estimated from all historical weekly transitions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.percents import round_change
from tierwatch.operators.calendar import value_on_previous_date
from tierwatch.operators.concentration import Market

BAND_COUNT = 10


def count_band_transitions(market: Market) -> DataFrame:
    """Return ``from_band, to_band, count`` over consecutive market dates, with at most one row per band pair."""
    band = F.floor(round_change("pct_100") / (100 / BAND_COUNT))
    banded = market.trend().dropna(subset="pct_100")
    banded = banded.withColumn(
        "to_band", F.least(F.greatest(band, F.lit(0)), F.lit(BAND_COUNT - 1))
    )
    transitions = banded.select(
        value_on_previous_date("to_band").alias("from_band"), "to_band"
    ).dropna()
    return transitions.groupBy("from_band", "to_band").count()


def band_outlook(market: Market, horizons: Sequence[int] = (1, 4, 13, 52)) -> DataFrame:
    """Return the transition probabilities between bands for each horizon, given in weeks.

    A band with no observed outgoing transitions is treated as an absorbing state.
    """
    counts = np.zeros((BAND_COUNT, BAND_COUNT))
    for from_band, to_band, count in count_band_transitions(market).collect():
        counts[from_band, to_band] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    forecast_rows = [
        {
            "horizon": horizon,
            "from_band": from_band,
            "to_band": to_band,
            "probability": probability,
        }
        for horizon in horizons
        for (from_band, to_band), probability in np.ndenumerate(
            np.linalg.matrix_power(transition_matrix, horizon)
        )
    ]
    schema = "horizon int, from_band int, to_band int, probability double"
    return market.sums.sparkSession.createDataFrame(
        pa.Table.from_pylist(forecast_rows), schema
    )
