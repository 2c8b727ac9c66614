"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from tests.support.frames import plan
from tests.support.steps import get_exchange_columns, recorded_steps
from tierwatch.operators import joins
from tierwatch.operators.cleaning import select_securities
from tierwatch.operators.concentration import tier_sums
from tierwatch.operators.history import compact_history
from tierwatch.operators.joins import broadcast_if_small
from tierwatch.operators.movers import attach_names, period_changes, top_n
from tierwatch.operators.profile import history_profile
from tierwatch.plans.snapshots import load_snapshots
from tierwatch.queries import catalog
from tierwatch.sources.feed import parse_feed
from tierwatch.sources.files import (
    classify_files,
    parse_history_files,
    snapshot_catalog,
    parse_snapshot_files,
)
from tierwatch.sources.pages import extract_table_rows, parse_page_rows
from tierwatch.sources.tables import Tables

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000

PARSING_QUERIES = {
    "snapshots": lambda tables: tables.snapshots().read(),
    "history": Tables.history,
    "feed": lambda tables: parse_feed(tables.feed()),
    "pages": lambda tables: parse_page_rows(tables.pages()),
    "snapshot files": lambda tables: parse_snapshot_files(
        classify_files(tables.scan("archive_files"))
    ),
    "history files": lambda tables: parse_history_files(
        classify_files(tables.scan("archive_files"))
    ),
}
AGGREGATING_QUERIES = {
    "tier sums": Tables.tier_sums,
    "distributions": Tables.distributions,
    "profile": lambda tables: history_profile(tables.history()),
    "compaction": lambda tables: compact_history(tables.history()),
    "table rows": lambda tables: extract_table_rows(parse_page_rows(tables.pages())),
}


@pytest.fixture
def tables(spark, messy_folder) -> Tables:
    return Tables(spark, messy_folder)


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order."""
    return re.findall(r"^\(\d+\) (\w+)", plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_partial_aggregation_runs_in_jvm_before_first_shuffle(tables, name):
    operators = get_plan_operators(AGGREGATING_QUERIES[name](tables))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert operators.count("Scan") == 1 and not {
        "Window",
        "Sort",
        "ArrowEvalPython",
        "BatchEvalPython",
    } & set(operators)


@pytest.mark.parametrize("name", PARSING_QUERIES | AGGREGATING_QUERIES)
def test_codegen_methods_stay_below_jit_limit(tables, settings, capsys, name):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        (PARSING_QUERIES | AGGREGATING_QUERIES)[name](tables).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )


def test_scans_prune_unused_columns(tables):
    expected_schema = (
        "row_id:bigint,stock_id:string,data_date:string,level_no:string,shares:string"
    )
    assert f"ReadSchema: struct<{expected_schema}>" in plan(tables.tier_sums())
    assert "ReadSchema: struct<file_path:string>" in plan(
        snapshot_catalog(tables.scan("archive_files"))
    )


def test_date_filter_is_pushed_down_to_raw_scan(tables):
    snapshots = tables.snapshots()
    latest_date = snapshots.dates()[-1]
    assert re.search(
        rf"PushedFilters: .*StringContains\(data_date,{latest_date}\)",
        plan(snapshots.read([latest_date])),
    )


def test_store_aggregation_pushes_down_stock_id_filter_and_shuffles_once(
    tables, tmp_path
):
    sums_df = tier_sums(
        select_securities(
            load_snapshots(tables.snapshots().read(), str(tmp_path)).read(),
            ["0056", "9A"],
        )
    )
    assert "PushedFilters: [In(stock_id, [0056,9A])]" in plan(sums_df)
    assert get_plan_operators(sums_df).count("Exchange") == 1


def test_top_n_applies_window_group_limit_before_shuffle(tables):
    operators = get_plan_operators(top_n(period_changes(tables.market(), None), 10))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_lookup_is_broadcast_only_within_size_limit(spark, as_if_large):
    for max_bytes, expected in [(10_000, True), (1000, False)]:
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(100), max_bytes), "id"
        )
        assert ("BroadcastExchange" in get_plan_operators(joined_df)) == expected


def test_large_securities_table_is_not_broadcast(tables, as_if_large):
    assert "BroadcastExchange" not in get_plan_operators(
        attach_names(tables.tier_sums(), tables.securities())
    )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_history",
        "reload_history",
        "folder_change_report",
        "import_history_files",
        "folder_lookup",
    ],
)
def test_page_and_file_contents_are_never_shuffled(
    spark, messy_folder, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with recorded_steps() as plans:
        catalog()[name](spark, messy_folder).collect()
    exchange_columns = get_exchange_columns(plans)
    assert "stock_id" in exchange_columns and not exchange_columns & {
        "html",
        "file_bytes",
        "text",
    }


@pytest.mark.parametrize(
    ("name", "arguments", "pushed"),
    [
        (
            "concentration_trend",
            [["0056"]],
            r"snapshot_rows.*\nPushedFilters: .*StringContains\(stock_id,0056\)",
        ),
        (
            "watchlist_profile",
            [],
            r"history_rows.*\nPushedFilters: .*StringContains\(stock_id,",
        ),
        (
            "refresh_watchlist",
            [],
            r"PushedFilters: .*In\(stock_id, .*\nReadSchema: .*origin",
        ),
    ],
)
def test_small_stock_id_filter_is_pushed_down(
    spark, messy_folder, name, arguments, pushed
):
    with recorded_steps() as plans:
        catalog()[name](spark, messy_folder, *arguments).collect()
    assert re.search(pushed, "".join(plans))


def test_stock_id_semi_join_filters_history_before_first_shuffle(
    spark, messy_folder, as_if_large
):
    plan_text = plan(catalog()["requested_profile"](spark, messy_folder))
    assert (
        plan_text.index("Join type: LeftSemi")
        < re.search(r"Exchange\nInput .*level_label", plan_text).start()
    )
