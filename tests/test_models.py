"""Tests that validate estimates and trained models against NumPy, exact results or holdout data."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tests.support import samples
from tests.support.frames import (
    assert_same_rows,
    create_df,
    add_row_ids,
    stated,
    collect_tuples,
    write_tables,
)
from tests.support.samples import LEVELS, week_date
from tierwatch.levels import SERIES_KEY
from tierwatch.models import anomalies, clusters, forecast, thresholds
from tierwatch.operators import distribution, sketches
from tierwatch.operators.cleaning import parse_snapshots
from tierwatch.operators.concentration import Market, text_tier_sums
from tierwatch.operators.market import concentration_quantiles
from tierwatch.queries import market, models, quality
from tierwatch.sources.tables import Tables

SHAPES_SCHEMA = "stock_id string, data_date date, shape array<double>"


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.01")


def query_as_pandas(folder: str, query_name: str) -> pd.DataFrame:
    columns, rows = stated(folder, query_name)
    return pd.DataFrame(rows, columns=columns)


def to_indexed_pandas(df) -> pd.DataFrame:
    return (
        pd.DataFrame(collect_tuples(df), columns=df.columns)
        .set_index(SERIES_KEY)
        .sort_index()
    )


def load_level_fractions(folder: str) -> pd.DataFrame:
    return query_as_pandas(folder, "level_fractions").pivot(
        index=SERIES_KEY, columns="level_no", values="fraction"
    )


def segments(values: list[float]) -> list[list[float]]:
    def cost(segment):
        return np.var(segment) * len(segment)

    gains = {
        split: round(cost(values) - cost(values[:split]) - cost(values[split:]), 6)
        for split in range(4, len(values) - 3)
    }
    best_split = max(gains, key=gains.get, default=None)
    return (
        segments(values[:best_split]) + segments(values[best_split:])
        if best_split and gains[best_split] > 10
        else [values]
    )


def test_change_points(spark, folder):
    expected = []
    for stock_id, series in (
        query_as_pandas(folder, "history_profile")
        .sort_values("data_date")
        .groupby("stock_id")
    ):
        dates = list(series.data_date)
        for segment_no, values in enumerate(segments(list(series.pct_100)), 1):
            expected.append(
                (
                    stock_id,
                    segment_no,
                    dates[0],
                    dates[len(values) - 1],
                    len(values),
                    float(np.mean(values)),
                )
            )
            del dates[: len(values)]
    assert_same_rows(
        collect_tuples(models.trend_change_points(spark, folder)), expected
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_reloaded_model_has_no_empty_clusters_on_skewed_data(spark, tmp_path, distinct):
    vectors = [
        [0.1 * n, *[0] * 13, 1 - 0.1 * n]
        for n in [1] * 60 + list(range(1, distinct + 1))
    ]
    shapes_df = create_df(
        spark,
        SHAPES_SCHEMA,
        [(str(i), week_date(0), vector) for i, vector in enumerate(vectors)],
    )
    clusters.fit_clusters(shapes_df).save(spark, str(tmp_path))
    assignments = collect_tuples(
        clusters.Clusters.load(spark, str(tmp_path)).assign(shapes_df), "cluster_no"
    )
    assert {cluster_no for cluster_no, in assignments} == set(
        range(1, min(distinct, 5) + 1)
    )


def test_cluster_model_is_saved_to_output_path(spark, messy_folder, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tierwatch"):
        models.ownership_clusters(spark, messy_folder, output=f"{tmp_path}/types")
    test_df = create_df(spark, SHAPES_SCHEMA, [("A", week_date(99), [*[0] * 14, 1])])
    assert collect_tuples(
        clusters.Clusters.load(spark, f"{tmp_path}/types").assign(test_df), "cluster_no"
    ) == [(5,)]
    assert f"{tmp_path}/types" in caplog.text


def test_clustering_raises_when_it_does_not_converge(spark):
    shapes_df = create_df(
        spark,
        SHAPES_SCHEMA,
        [(str(n), week_date(0), [n / 10, *[0] * 13, 1 - n / 10]) for n in range(6)],
    )
    with pytest.raises(RuntimeError, match="do not settle"):
        clusters.fit_clusters(shapes_df, tolerance=-1)


def test_saved_anomaly_model_scores_unseen_weeks(spark, tmp_path):
    train_rows = [
        ("A", week_date(n), [n / 10, *[0] * 13, 1 - n / 10]) for n in range(10)
    ]
    anomalies.fit_anomaly_model(
        create_df(spark, SHAPES_SCHEMA, train_rows), components=1
    ).save(spark, str(tmp_path))
    test_df = create_df(
        spark,
        SHAPES_SCHEMA,
        [
            ("A", week_date(11), [0.25, *[0] * 13, 0.75]),
            ("B", week_date(11), [0, 1, *[0] * 13]),
        ],
    )
    scored_df = anomalies.NormalShapes.load(spark, str(tmp_path)).score(test_df)
    assert_same_rows(
        collect_tuples(scored_df, "stock_id", "score", "is_odd"),
        [("A", 0.0, False), ("B", 1.5**0.5, True)],
    )


def build_train_test_split(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return training and test sets of weekly changes with two lag features, clipped to [-2, 2]."""
    changes_pdf = query_as_pandas(folder, "weekly_changes")
    change_by_key = {
        (row.stock_id, row.recency): row.pct_change for row in changes_pdf.itertuples()
    }
    for lag in range(3):
        changes_pdf[lag] = [
            change_by_key.get((stock_id, recency + lag))
            for stock_id, recency in zip(changes_pdf.stock_id, changes_pdf.recency)
        ]
    complete_pdf = changes_pdf.dropna().set_index(SERIES_KEY).sort_index()
    clipped_pdf = complete_pdf[[0, 1, 2]].clip(-2, 2)
    return clipped_pdf[complete_pdf.recency > 4], clipped_pdf[complete_pdf.recency <= 4]


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[1], pdf[2]])


def test_forecast_saves_model_and_reports_error_metrics(
    spark, messy_folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tierwatch"):
        backtest = forecast.forecast_changes(
            Tables(spark, messy_folder).market(), str(tmp_path)
        )
    predictions_pdf = to_indexed_pandas(backtest.predictions)
    expected_errors = {
        "mse": ((predictions_pdf.actual - predictions_pdf.predicted) ** 2).mean(),
        "no_change_mse": (predictions_pdf.actual**2).mean(),
    }
    assert (
        backtest.errors == pytest.approx(expected_errors)
        and "no_change_mse" in caplog.text
    )
    assert spark.read.parquet(f"{tmp_path}/errors").first().asDict() == backtest.errors
    assert LinearRegressionModel.load(f"{tmp_path}/model").numFeatures == 2


@pytest.mark.parametrize(("weeks", "forecasts"), [(7, 0), (8, 4), (12, 4)])
def test_forecast_and_classifier_handle_constant_series(
    spark, tmp_path, weeks, forecasts
):
    rows = [
        row
        for week in range(weeks)
        for row in samples.snapshot("A", week_date(week), samples.split(10))
    ]
    flat_market = Market.of(
        text_tier_sums(create_df(spark, "snapshot_rows", add_row_ids(rows)))
    )
    assert (
        collect_tuples(
            forecast.forecast_changes(flat_market, f"{tmp_path}/a").predictions,
            "predicted",
        )
        == [(0,)] * forecasts
    )
    assert forecast.classify_big_moves(
        flat_market, f"{tmp_path}/b"
    ).predictions.isEmpty()


def test_custom_tier_estimates_approximate_unbucketed_holdings(spark):
    rng = np.random.default_rng(4)
    holdings_by_stock = {
        str(n): rng.lognormal(9, 2.3, rng.integers(1, 6000)).astype(int) + 1
        for n in range(60)
    }
    holdings_by_stock["sole"] = np.array([3_000_000])
    rows = []
    for stock_id, holdings in holdings_by_stock.items():
        buckets = {
            level: holdings[(holdings >= low) & (holdings <= (high or np.inf))]
            for level, low, high in LEVELS
        }
        rows += samples.snapshot(
            stock_id,
            week_date(0),
            {
                level: (len(bucket), int(bucket.sum()))
                for level, bucket in buckets.items()
            },
        )
    distributions_df = distribution.distributions(
        parse_snapshots(create_df(spark, "snapshot_rows", add_row_ids(rows)))
    )
    scale = distribution.size_scale(create_df(spark, "holding_levels", LEVELS))

    errors = {lots: [] for lots in (250, 400, 500, 1000, 2000, 5000)}
    for stock_id, _, lots, estimate, low, high in collect_tuples(
        thresholds.estimate_custom_tiers(distributions_df, scale, list(errors))
    ):
        true_pct = (
            100
            * holdings_by_stock[stock_id][
                holdings_by_stock[stock_id] > lots * 1000
            ].sum()
            / holdings_by_stock[stock_id].sum()
        )
        assert low <= estimate <= high and low - 1e-9 <= true_pct <= high + 1e-9
        assert low == high or (stock_id != "sole" and lots not in (400, 1000))
        errors[lots].append(abs(estimate - true_pct))
    assert max(np.mean(errors[250]), np.mean(errors[500])) < 0.5
    assert max(np.mean(errors[2000]), np.mean(errors[5000])) < 6


def assert_quantiles(actual: list[tuple], trend_pdf: pd.DataFrame) -> None:
    assert len(actual) == 21 * trend_pdf.data_date.nunique()
    trend_by_date = dict(list(trend_pdf.groupby("data_date")))
    for data_date, tier, percentile, estimate, count in actual:
        values = trend_by_date[data_date][f"pct_{tier}"].to_numpy()
        assert count == len(values) and np.abs(values - estimate).min() < 1e-9
        assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.2
        assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.2


def test_quantiles_are_accurate_when_input_exceeds_sketch_size(spark):
    pct_exprs = [
        "sqrt(id) AS pct_100",
        "double(id % 7) AS pct_400",
        "sin(id) AS pct_1000",
    ]
    trend_df = spark.range(60_000).selectExpr(
        "DATE'2025-01-03' AS data_date", *pct_exprs
    )
    assert_quantiles(
        collect_tuples(concentration_quantiles(trend_df)),
        trend_df.toArrow().to_pandas(),
    )


def test_history_coverage_estimates(spark, folder):
    history_pdf = query_as_pandas(folder, "typed_history")
    history_by_period = {
        "all": history_pdf,
        **dict(
            list(
                history_pdf.groupby(
                    history_pdf.data_date.map(lambda data_date: f"{data_date:%Y-%m}")
                )
            )
        ),
    }
    actual = {
        period: counts
        for period, *counts in collect_tuples(
            quality.approx_history_coverage(spark, folder)
        )
    }
    assert actual.keys() == history_by_period.keys()
    for period, period_pdf in history_by_period.items():
        exact_counts = [
            period_pdf.stock_id.nunique(),
            len(period_pdf.drop_duplicates([*SERIES_KEY, "level_label"])),
        ]
        assert actual[period][0] == len(period_pdf) and actual[period][
            1:
        ] == pytest.approx(exact_counts, rel=0.03)


def test_distinct_count_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    history_df = spark.range(90_000).selectExpr(
        "string(id div 2) AS stock_id",
        "date_add(DATE'2025-01-01', int(id % 59)) AS data_date",
        "'x' AS level_label",
    )
    baseline, with_duplicates = (
        collect_tuples(
            sketches.combine_summaries(
                sketches.monthly_summaries(df), F.trunc("month_start", "quarter")
            )
        )[0]
        for df in (
            history_df.coalesce(1),
            history_df.union(history_df.sample(0.5, seed=1)).repartition(7),
        )
    )
    assert baseline[0] == date(2025, 1, 1)
    assert (
        baseline[2:] == with_duplicates[2:] == pytest.approx((45_000, 90_000), rel=0.03)
    )


def test_held_out_tier_estimates_are_comparable_to_midpoint_baseline(spark, data_dir):
    backtest_pdf = to_indexed_pandas(
        models.tier_estimate_backtest(spark, str(data_dir / "sf0.01"))
    )
    assert backtest_pdf.estimate_pct.between(
        backtest_pdf.lower_pct, backtest_pdf.upper_pct
    ).all()
    assert (
        backtest_pdf.true_pct.between(
            backtest_pdf.lower_pct, backtest_pdf.upper_pct
        ).mean()
        > 0.99
    )
    for _, tier_pdf in backtest_pdf.groupby("threshold_lots"):
        midpoint = (tier_pdf.lower_pct + tier_pdf.upper_pct) / 2
        assert (tier_pdf.estimate_pct - tier_pdf.true_pct).abs().mean() <= 1.25 * (
            midpoint - tier_pdf.true_pct
        ).abs().mean()


def test_backtest_does_not_leak_held_out_split(spark, tmp_path):
    splits = {
        "A": {11: (2, 750_000), 12: (1, 450_000)},
        "B": {11: (1, 300_000), 12: (2, 900_000)},
    }
    rows = [
        row
        for stock_id, counts in splits.items()
        for row in samples.snapshot(stock_id, week_date(0), counts)
    ]
    input_dir = write_tables(
        tmp_path, snapshot_rows=add_row_ids(rows), holding_levels=LEVELS
    )
    row_a, row_b = sorted(
        collect_tuples(
            models.tier_estimate_backtest(spark, input_dir).where(
                "threshold_lots = 400"
            )
        )
    )
    assert (row_a[3], row_b[3]) == (37.5, 75) and row_a[4:] == row_b[4:]
