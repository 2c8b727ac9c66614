"""Tests for concentration trends, reports and profiles, using small inputs with hand-computed expected results."""

import logging
from datetime import date

import pytest

from tests.support import samples
from tests.support.frames import create_df, add_row_ids, collect_tuples
from tests.support.samples import LABELS, split, week_date
from tierwatch.functions.percents import band_percent
from tierwatch.levels import TIER_PERCENTS
from tierwatch.operators import movers, profile
from tierwatch.operators.cleaning import typed_history, parse_snapshots
from tierwatch.operators.concentration import (
    Market,
    concentration_trend,
    market_concentration,
    tier_sums,
    trend_concentration,
)
from tierwatch.operators.snapshots import TextSnapshots
from tierwatch.plans.profiles import profile_history, profile_requested, trend_requested

# One security's published holder and share counts for levels 1 to 15.
PUBLISHED_COUNTS = dict(
    enumerate(
        [
            (1749, 224000),
            (2542, 4273391),
            (227, 1783326),
            (96, 1245006),
            (53, 973087),
            (46, 1225732),
            (23, 808658),
            (18, 829506),
            (36, 2735048),
            (17, 2677000),
            (8, 2028429),
            (6, 3041467),
            (1, 640500),
            (0, 0),
            (4, 40052000),
        ],
        1,
    )
)


def snapshots(spark, rows):
    return parse_snapshots(create_df(spark, "snapshot_rows", add_row_ids(rows)))


def history(spark, rows):
    return typed_history(create_df(spark, "history_rows", add_row_ids(rows)))


def market(spark, series: dict[str, list[float | None]]):
    """Build snapshots from each security's weekly large-holder percentages."""
    entries = [
        (code, week, pct)
        for code, values in series.items()
        for week, pct in enumerate(values)
        if pct
    ]
    return TextSnapshots(
        create_df(
            spark,
            "snapshot_rows",
            add_row_ids(samples.render_distributions(samples.snapshot, *entries)),
        )
    )


def test_trend_of_published_distribution(spark):
    trend_df = concentration_trend(
        snapshots(spark, samples.snapshot("A", week_date(0), PUBLISHED_COUNTS))
    )
    assert collect_tuples(trend_df, *TIER_PERCENTS) == [
        pytest.approx((77.4570, 69.9328, 64.0451), abs=5e-5)
    ]


def test_profile_of_published_distribution_excludes_total_row_and_duplicates(spark):
    profile_df = profile.history_profile(
        history(spark, samples.history("A", week_date(0), PUBLISHED_COUNTS) * 2)
    )
    (row,) = collect_tuples(
        profile.as_doubles(profile_df.withColumn("band", band_percent(400, 1000)))
    )
    assert row[2:5] == (77.44, 69.92, 64.04)
    assert row[5:8] == pytest.approx((0.7460, 0.2279, 0.0829), abs=5e-5)
    assert row[8:] == (4826, 5.88)


def test_trend_and_report_differ_only_without_valid_total(spark):
    totals = {
        "good": ["400"],
        "missing": [],
        "zero": ["0"],
        "unreadable": ["n/a"],
        "two": ["200", "400"],
    }
    levels = {
        code: [("1", "300"), ("15", "100"), *(("17", total) for total in totals[code])]
        for code in totals
    }
    snapshots_df = snapshots(
        spark,
        [
            (code, "20240906", level, "1", n, "")
            for code in levels
            for level, n in levels[code]
        ],
    )
    trend = dict(
        collect_tuples(concentration_trend(snapshots_df), "stock_id", "pct_100")
    )
    report = dict(
        collect_tuples(
            market_concentration(tier_sums(snapshots_df)), "stock_id", "pct_100"
        )
    )
    assert trend == {"good": 25, "missing": 25, "unreadable": None, "two": 50}
    assert report == {"good": 25, "missing": 0, "zero": 0, "unreadable": 0, "two": 50}


def test_trend_accepts_codes_and_tiers_and_sorts_by_date(spark, as_if_large):
    snapshots_df = (
        market(spark, {"01": [30, 10, 20], "1": [5, 5, 5], "B": [7, None, 8]})
        .read()
        .repartition(4)
    )
    trend_df = concentration_trend(
        snapshots_df, codes=["B", "01"], tiers={1: 2, 800: 14}
    )
    assert trend_df.columns == ["stock_id", "data_date", "pct_1", "pct_800"]
    expected = [("01", 0, 30), ("01", 1, 10), ("01", 2, 20), ("B", 0, 7), ("B", 2, 8)]
    assert collect_tuples(trend_df) == [
        (code, week_date(week), 100, percent) for code, week, percent in expected
    ]
    with pytest.raises(ValueError, match="level from 1 to 15"):
        concentration_trend(snapshots_df, tiers={1: 17})


def test_report_compares_latest_two_market_dates(spark):
    series = {
        "up": [1, 10, 15],
        "tie": [1, 20, 25],
        "down": [1, 9, 8],
        "back": [1, None, 50],
        "gone": [1, 2, None],
    }
    source = market(spark, series | {"unlisted": [1, 1, 90]})
    securities_df = create_df(
        spark,
        "stock_id string, stock_name string",
        [(code, code.upper()) for code in series],
    )
    report_df = movers.change_reports(Market.latest(source), securities_df)
    assert sorted(collect_tuples(report_df, "rank_no", "stock_name", "diff_100")) == [
        (1, "TIE", 5),
        (2, "UP", 5),
        (3, "DOWN", -1),
        (4, "BACK", None),
    ]
    assert collect_tuples(movers.top_movers(source, None, min_level=15, count=1)) == [
        (1, "unlisted", None, 1, 90, 89)
    ]
    assert collect_tuples(movers.top_gainers(source, securities_df))[2:] == [
        (3, "down", "DOWN", "9.00%", "8.00%", "-1.00%"),
        (4, "back", "BACK", None, "50.00%", None),
    ]


def test_conflicting_history_is_capped_with_warning(spark, caplog):
    conflicting_row = ("A", "20240906", "15", LABELS[15], "1", "1", "70.00")
    history_df = history(
        spark,
        [
            *samples.render_distributions(samples.history, ("A", 1, 60), ("A", 0, 60)),
            conflicting_row,
        ],
    )
    with caplog.at_level(logging.WARNING):
        assert collect_tuples(profile_history(history_df), "data_date", "pct_100") == [
            (week_date(0), 100),
            (week_date(1), 60),
        ]
    assert "on 1 security-dates, and are capped" in caplog.text


def test_history_columns_are_resolved_from_published_headers(spark):
    raw_df = create_df(
        spark,
        "history_rows",
        add_row_ids(samples.history("0056", week_date(0), split(60))),
    ).drop("row_id")
    published_df = raw_df.toDF("stock_id", " Date", *samples.TABLE_HEADERS)
    assert collect_tuples(
        profile_history(typed_history(published_df)), "stock_id", "data_date", "pct_100"
    ) == [("0056", date(2024, 9, 6), 60)]
    with pytest.raises(
        ValueError, match="no column for holders among the headers .*持股/單位數分級"
    ):
        typed_history(published_df.drop("人數"))


def test_profile_returns_status_for_every_requested_security(spark):
    history_df = history(
        spark,
        samples.render_distributions(
            samples.history, ("01", 0, 60), ("2", 0, 0), ("3", 0, 9)
        ),
    )
    result_df = profile_requested(
        spark, [" 01", "01", "1", "2"], lambda codes: history_df
    )
    assert sorted(collect_tuples(result_df, "stock_id", "status", "pct_100")) == [
        ("01", "ok", 60),
        ("1", "no_data", None),
        ("2", "all_zero", 0),
    ]


@pytest.mark.parametrize("codes", [None, [], [" "], ["all"]])
def test_profile_raises_without_codes_or_report(spark, codes):
    with pytest.raises(ValueError, match="usage"):
        profile_requested(spark, codes, lambda codes: history(spark, []))


def test_percentages_are_computed_when_sum_overflows_int64(spark):
    exprs = [
        "id AS row_id",
        "'A' AS stock_id",
        "DATE'2025-01-03' AS data_date",
        f"{10**15 - 1} AS shares",
    ]
    sums_df = tier_sums(
        spark.range(40_000).selectExpr(*exprs, "IF(id < 10000, 15, 1) AS level_no")
    )
    assert collect_tuples(trend_concentration(sums_df), "pct_100") == [
        (pytest.approx(25),)
    ]
    assert collect_tuples(market_concentration(sums_df), "shares_100") == [(None,)]


def test_trend_logs_codes_without_snapshots(spark, caplog):
    source = TextSnapshots(
        create_df(
            spark,
            "snapshot_rows",
            add_row_ids(samples.snapshot("0056", week_date(0), split(60))),
        )
    )
    assert collect_tuples(
        trend_requested(source, ["56", "0056"]), "stock_id", "pct_100"
    ) == [("0056", 60)]
    assert caplog.messages == ["no usable snapshots for 56"]
