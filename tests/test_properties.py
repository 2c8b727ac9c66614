"""Tests for distribution invariants and consistency between equivalent implementations."""

import hypothesis
from hypothesis import strategies as st

from tests.support import samples
from tests.support.frames import (
    assert_same_rows,
    create_df,
    add_row_ids,
    collect_tuples,
)
from tests.support.samples import LEVELS, week_date
from tierwatch.functions.dates import is_in_dates
from tierwatch.levels import HISTORY_COLUMNS, TIER_PERCENTS
from tierwatch.operators.cleaning import typed_history, parse_snapshots
from tierwatch.operators.concentration import (
    text_tier_sums,
    tier_sums,
    trend_concentration,
)
from tierwatch.operators.distribution import distributions, ownership_gini
from tierwatch.operators.profile import as_doubles, history_profile
from tierwatch.plans.history import refresh_history
from tierwatch.sinks.stores import history_store
from tierwatch.sources.pages import collect_offered_dates
from tierwatch.sources.securities import get_distinct_stock_ids
from tierwatch.sources.tables import Tables
from tierwatch.streaming.history import stream_history
from tierwatch.streaming.runner import StreamRun


@st.composite
def clean_counts(draw) -> samples.LevelCounts:
    holders = {
        level: draw(st.integers(int(level == 1), 100_000 // level**3))
        for level, _, _ in LEVELS
    }
    return {
        level: (
            holders[level],
            draw(st.integers(holders[level] * low, holders[level] * (high or 10**9))),
        )
        for level, low, high in LEVELS
    }


@hypothesis.settings(max_examples=4, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(clean_counts(), min_size=15, max_size=15))
def test_metric_invariants_hold_for_valid_distributions(spark, market):
    def build_raw_df(table_name, render):
        rows = [
            row
            for stock_id, counts in enumerate(market)
            for row in render(str(stock_id), week_date(0), counts)
        ]
        return create_df(spark, table_name, add_row_ids(rows))

    snapshots_df = parse_snapshots(build_raw_df("snapshot_rows", samples.snapshot))
    trend_df = trend_concentration(tier_sums(snapshots_df))
    profile_df = as_doubles(
        history_profile(typed_history(build_raw_df("history_rows", samples.history)))
    )
    trend_rows, profile_rows = (
        collect_tuples(df.orderBy("stock_id"), *TIER_PERCENTS)
        for df in (trend_df, profile_df)
    )
    for exact_pcts, truncated_pcts in zip(trend_rows, profile_rows, strict=True):
        assert 100 >= exact_pcts[0] >= exact_pcts[1] >= exact_pcts[2] >= 0
        assert all(
            -1e-9 < exact - truncated < 0.01 * num_levels
            for exact, truncated, num_levels in zip(
                exact_pcts, truncated_pcts, (6, 4, 1)
            )
        )
    for stock_id, _, gini, effective_holders, _ in collect_tuples(
        ownership_gini(distributions(snapshots_df))
    ):
        assert -1e-9 < gini < 1
        assert (
            1 - 1e-9
            < effective_holders
            < 1e-6 + sum(holders for holders, _ in market[int(stock_id)].values())
        )


def test_tier_sums_are_independent_of_row_order_partitioning_and_key_parsing_stage(
    spark, messy_folder
):
    raw_df = Tables(spark, messy_folder).scan("snapshot_rows")
    assert_same_rows(
        collect_tuples(text_tier_sums(raw_df.repartition(7, "shares"))),
        collect_tuples(tier_sums(parse_snapshots(raw_df))),
    )


def test_incremental_full_and_streaming_loads_match(spark, messy_folder, tmp_path):
    tables = Tables(spark, messy_folder)
    incremental_store, full_store, streaming_store = (
        history_store(spark, f"{tmp_path}/{name}") for name in "abc"
    )
    refresh_history(
        get_distinct_stock_ids(tables.pages()), tables.pages(), incremental_store
    )
    refresh_history(
        get_distinct_stock_ids(tables.pages()),
        tables.pages(),
        full_store,
        incremental=False,
    )
    run = StreamRun(f"{tmp_path}/run")
    stream_history(
        tables.stream("result_pages"), streaming_store, f"{tmp_path}/empty", run
    ).awaitTermination()

    expected = collect_tuples(
        streaming_store.read().where(
            is_in_dates(collect_offered_dates(tables.pages()))
        ),
        *HISTORY_COLUMNS,
    )
    assert len(expected) > 500
    assert_same_rows(
        collect_tuples(incremental_store.read(), *HISTORY_COLUMNS), expected
    )
    assert_same_rows(collect_tuples(full_store.read(), *HISTORY_COLUMNS), expected)
