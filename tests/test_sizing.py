"""Tests that task count, not task size, scales with row count. A low row limit per task simulates large tables."""

import re
from collections import Counter

import pytest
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
from tests.support.messy import csv_line
from tests.support.samples import (
    NOON,
    build_table_cells,
    render_distributions,
    split,
    week_date,
)
from tests.support.steps import recorded_steps
from tierwatch.operators import joins, sizing
from tierwatch.queries import catalog

ROWS_PER_TASK = 70
SESSION_SHUFFLE_PARTITIONS = 2
SHUFFLE_PATTERN = re.compile(
    r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: \w+partitioning\(.*, (\d+)\), ",
    re.MULTILINE,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write overlapping, conflicting synthetic sources. One snapshot lacks a level and one code lacks leading zeros."""
    codes = [f"00{number}" for number in range(50, 62)]

    def render_market(render, percent: int, *weeks: int) -> list:
        return render_distributions(
            render, *((code, week, percent + week) for code in codes for week in weeks)
        )

    page = samples.render_page(
        samples.render_table(build_table_cells(split(30))), [week_date(1), week_date(2)]
    )
    lines = [
        ("date", *samples.TABLE_HEADERS),
        *((f"{week_date(1):%Y%m%d}", *row) for row in build_table_cells(split(40))),
    ]
    content = "\n".join(
        csv_line([*line, "" if i else "stock_id"]) for i, line in enumerate(lines)
    )
    return write_tables(
        tmp_path_factory.mktemp("even"),
        holding_levels=samples.LEVELS,
        history_rows=add_row_ids(
            render_market(samples.history, 10, 0, 1)
            + render_distributions(samples.history, ("51", 1, 5))
        ),
        snapshot_rows=add_row_ids(render_market(samples.snapshot, 20, 1, 2)[1:]),
        result_pages=add_row_ids(
            (code, week_date(week), NOON, page) for code in codes for week in (1, 2)
        ),
        archive_files=[
            (f"desk/dep_{code}_history.csv", NOON, content.encode()) for code in codes
        ],
        feed_downloads=[(1, NOON, samples.FEED_HEADER)],
        feed_lines=add_row_ids(
            (1, line) for line in render_market(samples.feed_lines, 50, 3)
        ),
        security_list=add_row_ids(zip(codes, codes)),
        watch_requests=add_row_ids((NOON, code, None) for code in codes),
    )


@pytest.fixture
def steps_of(spark, folder, monkeypatch, settings, as_if_large):
    """Yield a helper that runs a query with small tasks, asserts its result is unchanged and returns each step's plan."""

    def capture_plans(query_name: str) -> list[str]:
        expected = collect_tuples(catalog()[query_name](spark, folder))
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        with recorded_steps() as plans:
            assert_same_rows(
                collect_tuples(catalog()[query_name](spark, folder)), expected
            )
        assert expected
        return plans

    with settings({"spark.sql.shuffle.partitions": str(SESSION_SHUFFLE_PARTITIONS)}):
        yield capture_plans


def assert_level_shuffles_are_resized(plans: list[str]) -> None:
    """Assert that every shuffle at (security, date, level) grain uses more partitions than the session default."""
    shuffles = [
        (set(re.findall(r"(\w+)#", inputs)), int(num_partitions))
        for inputs, num_partitions in SHUFFLE_PATTERN.findall("\n".join(plans))
    ]
    # Exclude distinct-count shuffles (those with a gid column): they have a row per date or per label, not per pair.
    level_shuffles = [
        (columns, num_partitions)
        for columns, num_partitions in shuffles
        if "stock_id" in columns
        and columns & {"level_no", "level_label", "單位數分級"}
        and "gid" not in columns
    ]
    assert level_shuffles and not [
        columns
        for columns, num_partitions in level_shuffles
        if num_partitions <= SESSION_SHUFFLE_PARTITIONS
    ]


@pytest.mark.parametrize("size", [1000, 4000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch, size):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    counts_df = sizing.aggregate_per_key(
        spark.range(size, numPartitions=1), ["id"], lambda df: df.groupBy("id").count()
    )
    partition_sizes = Counter(collect_tuples(counts_df.select(F.spark_partition_id())))
    assert (
        partition_sizes.total() == size
        and max(partition_sizes.values()) < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_skewed_key_is_spread_across_partitions(spark, monkeypatch, hot):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    keys = [hot] * 500 + [None, *map(str, range(200))]
    skewed_df = create_df(spark, "key string", zip(keys)).repartition(10)
    counts_df = sizing.aggregate_per_key(
        skewed_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert_same_rows(collect_tuples(counts_df), Counter(keys).items())
    partition_sizes_df = sizing.aggregate_per_key(
        skewed_df, ["key"], lambda df: df.groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in collect_tuples(partition_sizes_df)) <= ROWS_PER_TASK


def test_repair_snapshots_shuffles_only_history_of_damaged_distributions(steps_of):
    plans = steps_of("repair_snapshots")
    compaction_shuffles = [
        (plan, match)
        for plan in plans
        if (match := re.search(r"Exchange\nInput .*level_label", plan))
    ]
    assert compaction_shuffles
    for plan, shuffle in compaction_shuffles:
        assert (
            "Join type: LeftSemi" in plan[plan.index("history_rows") : shuffle.start()]
        )


def test_compact_history_matches_reference_with_skewed_keys(
    spark, messy_folder, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    rows = collect_tuples(catalog()["compact_history"](spark, messy_folder))
    assert_same_rows(rows, stated(messy_folder, "compact_history")[1])


def test_compact_history_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("compact_history"))


def test_merge_history_files_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("merge_history_files"))


def test_refresh_history_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("refresh_history"))


def test_refresh_watchlist_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("refresh_watchlist"))


def test_reload_history_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("reload_history"))


def test_reload_history_does_not_broadcast_requested_dates(steps_of, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plans = steps_of("reload_history")
    (page_selection_plan,) = [
        plan for plan in plans if re.search(r"max_by\(page_id", plan)
    ]
    assert "BroadcastExchange" not in page_selection_plan
    assert [
        int(num_partitions) > SESSION_SHUFFLE_PARTITIONS
        for _, num_partitions in SHUFFLE_PATTERN.findall(page_selection_plan)
    ] == [True, True]


def test_stream_history_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("stream_history"))


def test_weekly_run_resizes_shuffles(steps_of):
    full_market_plans = [
        plan for plan in steps_of("weekly_run") if "In(stock_id, " not in plan
    ]
    assert_level_shuffles_are_resized(full_market_plans)


def test_export_history_csv_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("export_history_csv"))


def test_repair_history_codes_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("repair_history_codes"))


def test_source_comparison_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("source_disagreements"))


def test_fill_history_from_snapshots_resizes_shuffles(steps_of):
    assert_level_shuffles_are_resized(steps_of("fill_history_from_snapshots"))
