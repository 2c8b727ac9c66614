"""Boundary-value tests for the queries, using small tables with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal
from math import log

import numpy as np
import pytest

from tests.support import samples
from tests.support.frames import (
    assert_same_rows,
    add_row_ids,
    collect_tuples,
    write_tables,
)
from tests.support.samples import (
    FEED_HEADER,
    LABELS,
    NOON,
    history,
    snapshot,
    split,
    week_date,
)
from tierwatch.queries import catalog

QUERIES = catalog()


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that assigns sequential IDs to the input rows and runs a named query on them."""

    def run_query(name: str, listed_codes=(), **tables):
        tables.setdefault("security_list", [(code, None) for code in listed_codes])
        rows_by_table = {table: add_row_ids(rows) for table, rows in tables.items()}
        return QUERIES[name](
            spark,
            write_tables(
                tmp_path / name, holding_levels=samples.LEVELS, **rows_by_table
            ),
        )

    return run_query


def build_weekly_rows(render, **percents: list) -> list[tuple]:
    """Build rows from each code's weekly large-holder percentages, starting at week 0. ``None`` skips a week."""
    entries = [
        (code, week, percent)
        for code, series in percents.items()
        for week, percent in enumerate(series)
    ]
    return samples.render_distributions(
        render, *(entry for entry in entries if entry[2] is not None)
    )


def replace_cell(rows: list[tuple], row: int, column: int, value: str) -> list[tuple]:
    rows[row] = (*rows[row][:column], value, *rows[row][column + 1 :])
    return rows


def test_reconciliation_reports_each_failed_check(ask):
    rows = [
        *build_weekly_rows(snapshot, CLEAN=[10]),
        *build_weekly_rows(snapshot, MISSING=[10])[2:],
        *(base_rows := build_weekly_rows(snapshot, TWICE=[10])),
        base_rows[0],
        *replace_cell(build_weekly_rows(snapshot, GARBLED=[10]), 0, 3, "n/a"),
        *replace_cell(build_weekly_rows(snapshot, HOLDERS=[10]), 15, 3, "50004"),
        *replace_cell(build_weekly_rows(snapshot, PERCENT=[10]), 14, 5, "10.01"),
        *snapshot("AT", week_date(0), {2: (1, 5000)}),
        *snapshot("OVER", week_date(0), {2: (1, 5001)}),
    ]
    assert sorted(
        collect_tuples(
            ask("snapshot_reconciliation", snapshot_rows=rows),
            "stock_id",
            "check_name",
            "amount",
        )
    ) == [
        ("GARBLED", "unreadable", 1),
        ("HOLDERS", "holders_sum", 3),
        ("MISSING", "missing_level", 2),
        ("OVER", "bounds", 1),
        ("PERCENT", "pct", 1),
        ("TWICE", "repeated_level", 1),
    ]


def test_total_change_of_exactly_one_percent_is_suspect(ask):
    totals = {
        "UP": 101_000_000,
        "DOWN": 99_000_000,
        "UNDER": 100_999_999,
        "ZERO": 0,
        "SMALL": 9_999_999,
    }
    rows = [
        row
        for code, n in totals.items()
        for row in replace_cell(
            build_weekly_rows(snapshot, **{code: [10, 10]}), -1, 4, str(n)
        )
    ]
    reasons = dict(
        collect_tuples(
            ask("suspect_moves", totals, snapshot_rows=rows), "stock_id", "reason"
        )
    )
    assert reasons == {
        "UP": "capital_change",
        "DOWN": "capital_change",
        "ZERO": "bad_total",
        "SMALL": "over_100",
    }


def test_breakout_requires_eight_prior_rows_within_91_days_and_a_new_high_or_low(ask):
    rows = build_weekly_rows(
        history,
        A=[50, 10, 10, 10, 10, 10, 10, 9, 50, None, None, None, None, 8.99, 50.01],
    )
    result_df = ask("rolling_breakouts", history_rows=rows)
    assert sorted(collect_tuples(result_df, "data_date", "prior_count", "breakout"))[
        7:
    ] == [
        (week_date(7), 7, None),
        (week_date(8), 8, None),
        (week_date(13), 9, "low"),
        (week_date(14), 9, "high"),
    ]


def test_divergence_requires_one_percentage_point_over_28_to_42_days(ask):
    cases = {
        "D27": (27, 11, -1),
        "D28": (28, 11, -1),
        "D42": (42, 9, 1),
        "D43": (43, 9, 1),
        "LESS": (28, 10.99, -1),
    }
    rows = []
    for code, (days, percent, holder_delta) in {**cases, "SAME": (28, 11, 0)}.items():
        end_distribution = {
            **split(percent),
            2: (50_000 + holder_delta, split(percent)[2][1]),
        }
        rows += history(code, week_date(0), split(10)) + history(
            code, week_date(0) + timedelta(days), end_distribution
        )
    assert sorted(
        collect_tuples(ask("holder_divergence_screen", history_rows=rows))
    ) == [
        ("D28", week_date(4), week_date(0), 1, -1, "concentrating"),
        ("D42", week_date(6), week_date(0), -1, 1, "dispersing"),
    ]


def test_unusual_move_requires_twelve_changes_and_absolute_score_above_five(ask):
    series = [20, 21] * 5 + [20, 25, 19]
    result_df = ask(
        "unusual_moves",
        snapshot_rows=build_weekly_rows(snapshot, A=series, ELEVEN=[None, *series[1:]]),
    )
    assert collect_tuples(result_df) == [("A", week_date(12), -6, 0, 1, -6)]


def test_streak_requires_three_changes_and_ends_at_flat_or_missing_week(ask):
    rows = build_weekly_rows(
        snapshot, A=[10, 11, 12, 13, 13, 12, 11, 10], GAP=[10, 11, 12, None, 14, 15, 16]
    )
    assert sorted(collect_tuples(ask("accumulation_streaks", snapshot_rows=rows))) == [
        ("A", week_date(1), week_date(3), "up", 3, 3, False),
        ("A", week_date(5), week_date(7), "down", 3, -3, True),
    ]


def test_leaderboard_breaks_tie_at_rank_ten_by_lower_code(ask):
    series = {code: [10, 11, 11] for code in "CDEFGHIJ"} | {
        "A": [10, 11, 12],
        "B": [10, 11, 10],
        "K": [10, 11, 13],
    }
    leaderboards_df = ask(
        "weekly_leaderboards",
        series,
        snapshot_rows=build_weekly_rows(snapshot, **series),
    ).where("tier = 100")
    assert sorted(
        collect_tuples(
            leaderboards_df, "data_date", "side", "rank_no", "stock_id", "is_new"
        )
    ) == [
        *(
            (week_date(1), "gain", rank, code, True)
            for rank, code in enumerate("ABCDEFGHIJ", 1)
        ),
        (week_date(2), "gain", 1, "K", True),
        (week_date(2), "gain", 2, "A", False),
        (week_date(2), "loss", 1, "B", True),
    ]


def test_multi_week_change_uses_only_latest_date_on_or_before_lookback_cutoff(ask):
    rows = build_weekly_rows(
        snapshot,
        A=[10, *[None] * 8, 12, 99, None, None, 15],
        B=[*[None] * 10, 1, None, None, 90],
    )
    result_df = ask("multi_week_change", "AB", snapshot_rows=rows)
    assert sorted(
        collect_tuples(
            result_df, "weeks", "rank_no", "stock_id", "base_date", "diff_100"
        )
    ) == [
        (4, 1, "A", week_date(9), 3),
        (4, 2, "B", week_date(9), None),
        (13, 1, "A", week_date(0), 5),
        (13, 2, "B", week_date(0), None),
    ]


def test_watchlist_backtest_splits_at_rank_ten_and_looks_four_dates_ahead(ask):
    series = {
        code: [10, 11, 11, 11, 11, 11 + delta]
        for code, delta in zip("ABCDEFGHIJK", [-1, *range(9), 20])
    }
    assert sorted(
        collect_tuples(
            ask(
                "watchlist_follow_through",
                series,
                snapshot_rows=build_weekly_rows(snapshot, **series),
            )
        )
    ) == [
        (week_date(1), "other", 1, 1, 20, 20),
        (week_date(1), "watchlist", 10, 8, 3.5, 3.5),
    ]


def test_market_breadth_ranks_calendar_and_latest_concentration(ask):
    rows = build_weekly_rows(
        snapshot, A=[10, 12, None, 11], B=[10, 10, None, 9], C=[5], UNLISTED=[1, 99]
    )
    assert sorted(collect_tuples(ask("market_breadth", "ABC", snapshot_rows=rows))) == [
        (week_date(1), 1, 0, 1, 1, 1),
        (week_date(3), 0, 2, 0, -1, -1),
    ]
    ranks = sorted(
        collect_tuples(ask("concentration_ranks", "ABC", snapshot_rows=rows))
    )
    assert [row[3:] for row in ranks[:5]] == [(1, 100, None)] * 2 + [
        (3, 100 / 3, None),
        (1, 100, 0),
        (2, 50, -1),
    ]
    assert sorted(
        collect_tuples(
            ask("snapshot_calendar", snapshot_rows=rows),
            "date_key",
            "recency",
            "gap_days",
        )
    ) == [
        ("20240906", 3, None),
        ("20240913", 2, 7),
        ("20240927", 1, 14),
    ]
    latest_rows = sorted(
        collect_tuples(
            ask("latest_concentration", snapshot_rows=rows),
            "stock_id",
            "pct_100",
            "days_behind",
        )
    )
    assert latest_rows == [
        ("A", 11, 0),
        ("B", 9, 0),
        ("C", 5, 21),
        ("UNLISTED", 99, 14),
    ]


def test_listing_gaps_suggest_shortest_zero_padded_code(ask):
    snapshots = build_weekly_rows(
        snapshot, **dict.fromkeys(["A", "0056", "00056", "7"], [10])
    )
    result_df = ask(
        "listing_gaps",
        ["A", "56", "07", " "],
        snapshot_rows=snapshots,
        history_rows=build_weekly_rows(history, A=[10]),
    )
    assert sorted(collect_tuples(result_df)) == [
        ("00056", False, True, False, None),
        ("0056", False, True, False, None),
        ("07", True, False, False, None),
        ("56", True, False, False, "0056"),
        ("7", False, True, False, None),
    ]


def test_each_feed_line_has_one_outcome_and_restatements_compare_values(ask):
    old_lines = ["20250103,A,1,1,1000,1.00", "20250103,A,2,1,1,1", "20250103,A,3,1,1,1"]
    new_lines = [
        "20250103,A,1,9,9,9",
        '2025/1/3, A ,1,1.0,"1,000",1',
        "20250103,A,2,1,1,1.01",
        "20250103,A,4,1,1,1",
    ]
    excluded_lines = [
        "20250103,Y1,1,1,1,1",
        "20250103,A,16,1,1,1",
        "20250230,A,1,1,1,1",
        "20250103,A",
    ]
    tables = {
        "feed_downloads": [(NOON, FEED_HEADER)] * 2,
        "feed_lines": [
            *((1, line) for line in old_lines),
            *((2, line) for line in new_lines + excluded_lines),
            (3, old_lines[0]),
        ],
    }
    excluded_outcomes = ["adjustment", "bad_shape", "bond", "no_key", "repeat"]
    expected = [
        (1, "superseded", 3),
        (2, "kept", 3),
        *((2, outcome, 1) for outcome in excluded_outcomes),
        (3, "bad_header", 1),
    ]
    assert_same_rows(collect_tuples(ask("feed_line_audit", **tables)), expected)
    assert sorted(
        collect_tuples(
            ask("feed_restatements", **tables),
            "level_no",
            "finding",
            "old_pct",
            "new_pct",
        )
    ) == [
        (2, "changed", 1, Decimal("1.01")),
        (3, "removed", 1, None),
        (4, "added", None, 1),
    ]


def test_exactly_100_percent_is_not_flagged(ask):
    rows = [
        (code, "20250103", "1", LABELS[level], "1", "1", percent)
        for code, level_10_pct in {"AT": "33.30", "OVER": "33.31"}.items()
        for level, percent in [
            (10, level_10_pct),
            (12, "33.30"),
            (15, "33.40"),
            (15, "33.4"),
        ]
    ]
    assert sorted(collect_tuples(ask("flag_over_100", history_rows=rows))) == [
        ("AT", False, False, False, 0, 1),
        ("OVER", True, False, False, 1, 1),
    ]


def test_exponential_smoothing_has_28_day_half_life(ask):
    rows = build_weekly_rows(history, A=[10, None, None, None, 20, *[None] * 7, 35])
    assert sorted(
        collect_tuples(ask("smoothed_trend", history_rows=rows), "smoothed", "surprise")
    ) == [
        (10, None),
        (15, 10),
        (30, 20),
    ]


def test_band_forecast_uses_observed_transitions_and_inclusive_lower_bounds(ask):
    forecast_df = ask(
        "band_outlook",
        snapshot_rows=build_weekly_rows(
            snapshot, A=[9.99, 9.99, 10], GAP=[5, None, 95]
        ),
    )
    probabilities = {row[:3]: row[3] for row in collect_tuples(forecast_df)}
    assert [
        probabilities[key] for key in [(1, 0, 1), (4, 0, 0), (52, 1, 1), (1, 0, 9)]
    ] == [0.5, 0.0625, 1, 0]


def test_fetch_queue_contains_missing_dates_without_a_15_level_page(ask):
    available_dates = [week_date(week) for week in range(6)]
    cells = samples.build_table_cells(split(10))
    full_page, partial_page = (
        samples.render_page(samples.render_table(cells[:count]), available_dates)
        for count in (15, 14)
    )
    tables = {
        "history_rows": build_weekly_rows(history, A=[10])[:1],
        "result_pages": [
            ("A", week_date(1), NOON, full_page),
            ("A", week_date(5), NOON, partial_page),
            ("A", week_date(5), NOON, None),
        ],
        "watch_requests": [(NOON, " A", week_date(2))],
    }
    assert collect_tuples(ask("refetch_list", **tables)) == [
        ("A", week_date(5), 2, 14, 3)
    ]
    missing = sorted(
        collect_tuples(ask("missing_dates", **tables), "data_date", "has_page")
    )
    assert missing == list(zip(available_dates[1:], [True, False, False, False, True]))
    queue = sorted(
        collect_tuples(ask("fetch_queue", **tables), "queue_no", "data_date")
    )
    assert queue == [
        (1, week_date(2)),
        (2, week_date(4)),
        (3, week_date(3)),
        (4, week_date(5)),
    ]


def test_summary_queries_on_short_history(ask):
    rows = build_weekly_rows(
        history, A=[10, None, None, 14, 15, *[None] * 8, 99], B=[0, 0]
    )
    monthly_df = ask("monthly_concentration", history_rows=rows).where("stock_id = 'A'")
    assert sorted(
        collect_tuples(
            monthly_df,
            "month_start",
            "first_pct",
            "last_pct",
            "mean_pct",
            "month_change",
        )
    ) == [
        (date(2024, 9, 1), 10, 14, 12, None),
        (date(2024, 10, 1), 15, 15, 15, 1),
        (date(2024, 12, 1), 99, 99, 99, None),
    ]
    assert sorted(collect_tuples(ask("history_coverage", history_rows=rows))) == [
        ("A", week_date(0), week_date(0), 1, None),
        ("A", week_date(3), week_date(13), 3, 1),
        ("B", week_date(0), week_date(1), 2, None),
    ]
    assert min(collect_tuples(ask("series_range", history_rows=rows))) == (
        "A",
        8,
        101,
        week_date(0),
        week_date(13),
    )
    statuses = sorted(collect_tuples(ask("flag_no_signal", "ABa", history_rows=rows)))
    assert statuses == [("A", 4, "ok"), ("B", 2, "all_zero"), ("a", 0, "no_data")]


def test_asof_and_exact_date_lookups(ask):
    request_dates = [
        week_date(0) - timedelta(1),
        week_date(0),
        week_date(1) - timedelta(1),
        None,
    ]
    tables = {
        "snapshot_rows": build_weekly_rows(snapshot, A=[10, 11]),
        "history_rows": build_weekly_rows(history, A=[10, 11]),
        "watch_requests": [(NOON, "A", day) for day in request_dates],
    }
    asof_rows = sorted(
        collect_tuples(
            ask("lookup_asof", **tables), "request_id", "age_days", "pct_100"
        )
    )
    assert asof_rows == [(1, None, None), (2, 0, 10), (3, 6, 10), (4, 188, 11)]
    exact_rows = sorted(
        collect_tuples(ask("lookup_dates", **tables), "request_id", "found", "pct_100")
    )
    assert exact_rows == [
        (1, False, None),
        (2, True, 10),
        (3, False, None),
        (4, False, None),
    ]


def test_revisions_detect_value_changes_and_ignore_formatting(ask):
    cells = ["1,000", "1e3", "1001", "n/a", "", "1000"]
    rows = [("A", "20250103", "1", LABELS[1], "1", shares, "1") for shares in cells]
    revisions = sorted(
        collect_tuples(
            ask("history_revisions", history_rows=rows),
            "row_id",
            "old_shares",
            "new_shares",
        )
    )
    assert revisions == [(3, 1000, 1001), (4, 1001, None), (6, None, 1000)]
    audit_df = ask("cell_parse_audit", history_rows=rows).where(
        "table_name = 'history_rows' AND column_name = 'shares'"
    )
    assert collect_tuples(
        audit_df, "readable_cells", "blank_cells", "garbage_cells", "top_garbage"
    ) == [(4, 1, 1, "n/a")]


def test_snapshots_and_history_are_reconciled_and_merged_by_date(ask):
    tables = {
        "snapshot_rows": build_weekly_rows(snapshot, A=[10.009, 11])[1:],
        "history_rows": replace_cell(
            build_weekly_rows(history, A=[10.009, None, 12]), 2, 4, "7"
        ),
    }
    assert sorted(
        collect_tuples(
            ask("source_disagreements", **tables), "data_date", "level_no", "finding"
        )
    ) == [
        (week_date(0), 1, "only_history"),
        (week_date(0), 3, "differs"),
    ]
    unified_rows = collect_tuples(
        ask("unified_series", **tables), "found_in", "pct_100", "gap_100"
    )
    assert_same_rows(
        unified_rows,
        [("both", 10.009, 0.009), ("snapshot", 11.0, None), ("history", 12.0, None)],
    )
    chart_df = ask("chart_series", **tables).where(f"data_date = '{week_date(2)}'")
    assert dict(collect_tuples(chart_df, "series", "series_value")) == {
        "pct_100": 12,
        "pct_400": 12,
        "total_holders": 50_001,
    }


def test_bucket_label_requires_published_lower_bound(ask):
    rows = [
        ("A", "20250103", "1", label, *"111")
        for label in (LABELS[12], "400,000-600,000", LABELS[16], LABELS[17])
    ]
    assert sorted(
        collect_tuples(
            ask("bucket_labels", history_rows=rows), "kind", "lower_bound", "level_no"
        )
    ) == [
        ("adjustment", 0, 16),
        ("bucket", 400_001, 12),
        ("total", 0, 17),
        ("unknown", 400_000, None),
    ]


def test_distribution_metrics(ask):
    rows = snapshot("A", week_date(0), {9: (2, 200), 10: (1, 200), 11: (1, 600)})
    assert_same_rows(
        collect_tuples(ask("ownership_gini", snapshot_rows=rows)),
        [("A", week_date(0), 0.4, 1 / 0.42, 9)],
    )
    assert sorted(
        collect_tuples(
            ask("ownership_bands", snapshot_rows=rows),
            "band",
            "holder_pct",
            "share_pct",
        )
    ) == [
        ("1000_up", 0, 0),
        ("100_to_399", 50, 80),
        ("400_to_999", 0, 0),
        ("under_100", 50, 20),
    ]
    slope, _ = np.polyfit(
        [log(50_001), log(100_001), log(200_001)], [log(4), log(2), 0], 1
    )
    assert_same_rows(
        collect_tuples(
            ask("holder_tail_fit", snapshot_rows=rows), "tail_exponent", "point_count"
        ),
        [(-slope, 3)],
    )

    rows += snapshot(
        "A", week_date(1), {9: (1, 100), 10: (1, 100), 11: (1, 800)}
    ) + snapshot("B", week_date(1), {9: (3, 1000)})
    assert collect_tuples(ask("distribution_shift", snapshot_rows=rows)) == [
        ("A", week_date(1), 20, 11, 9)
    ]
    level_9_df = ask("market_level_rollup", "A", snapshot_rows=rows).where(
        f"data_date = '{week_date(1)}' AND level_no = 9"
    )
    assert sorted(
        collect_tuples(level_9_df, "segment", "holders", "securities", "share_pct")
    ) == [
        ("all", 4, 2, 55),
        ("listed", 1, 1, 10),
        ("unlisted", 3, 1, 100),
    ]
