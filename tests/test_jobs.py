"""Tests for batch job outputs, idempotency and failure recovery."""

import logging
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import samples
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    list_data_files,
    create_df,
    add_row_ids,
    collect_tuples,
)
from tests.support.samples import (
    FEED_HEADER,
    LABELS,
    NOON,
    render_distributions,
    week_date,
)
from tests.support.stops import Stop, inject_failure
from tierwatch.operators.cleaning import typed_history, parse_snapshots
from tierwatch.operators.concentration import Market, tier_sums
from tierwatch.plans import weekly
from tierwatch.plans.history import (
    compact_history_rows,
    export_history,
    fill_from_snapshots,
    load_history,
    refresh_history,
)
from tierwatch.plans.reports import backfill_change_reports, publish_change_report
from tierwatch.plans.snapshots import describe_dates, ingest_feed, load_snapshots
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.stores import history_store, snapshot_store
from tierwatch.sources.feed import Feed

AVAILABLE_DATES = [week_date(0), week_date(1), week_date(2)]


def snapshots(spark, *distributions):
    return parse_snapshots(
        create_df(
            spark,
            "snapshot_rows",
            add_row_ids(render_distributions(samples.snapshot, *distributions)),
        )
    )


def feed(spark, *distributions, extra=()) -> Feed:
    lines = [
        (1, line)
        for line in [*extra, *render_distributions(samples.feed_lines, *distributions)]
    ]
    return Feed(
        create_df(spark, "feed_downloads", [(1, NOON, FEED_HEADER)]),
        create_df(spark, "feed_lines", add_row_ids(lines)),
    )


def pages(spark, *distributions, fetched_at=NOON):
    def build_page_rows(stock_id, data_date, counts):
        return [
            (
                stock_id,
                data_date,
                fetched_at,
                samples.render_page(
                    samples.render_table(samples.build_table_cells(counts)),
                    AVAILABLE_DATES,
                ),
            )
        ]

    return create_df(
        spark,
        "result_pages",
        add_row_ids(render_distributions(build_page_rows, *distributions)),
    )


def read_validated_history(store: DatePartitionedTable) -> list[tuple]:
    """Check that stored distributions are complete and return sorted (stock ID, week, top-level percent) tuples."""
    rows = collect_tuples(store.read(), "stock_id", "data_date", "level_label", "pct")
    top_level_rows = [
        (stock_id, (data_date - week_date(0)).days // 7, pct)
        for stock_id, data_date, label, pct in rows
        if label == LABELS[15]
    ]
    assert len(rows) == len(set(rows)) == 16 * len(top_level_rows)
    return sorted(top_level_rows)


@pytest.fixture
def store(spark, tmp_path) -> DatePartitionedTable:
    raw_df = create_df(
        spark,
        "history_rows",
        add_row_ids(render_distributions(samples.history, ("01", 0, 10), ("B", 0, 20))),
    )
    return load_history(typed_history(raw_df), str(tmp_path / "history"))


def test_ingest_overwrites_matching_partitions_and_quarantines_invalid_lines(
    spark, tmp_path
):
    store = load_snapshots(
        snapshots(spark, ("A", 1, 10), ("A", 2, 10), ("B", 2, 10)), f"{tmp_path}/store"
    )
    untouched_files = set(store.read([week_date(1)]).inputFiles())
    input_feed = feed(
        spark, ("A", 2, 15), ("A", 0, 5), ("Y1", 2, 1), extra=["too,short", FEED_HEADER]
    )
    for _ in range(2):
        ingest_feed(input_feed, store, f"{tmp_path}/quarantine")
        top_level_rows = sorted(
            collect_tuples(
                store.read().where("level_no = 15"), "stock_id", "data_date", "pct"
            )
        )
        assert top_level_rows == [
            ("A", week_date(0), 5),
            ("A", week_date(1), 10),
            ("A", week_date(2), 15),
        ]
    assert untouched_files < set(store.read().inputFiles())
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted(collect_tuples(quarantine_df)) == [
        (1, 1, "too,short", "bad_shape"),
        (1, 2, FEED_HEADER, "no_key"),
    ]


def test_second_ingest_reports_dates_as_kept_replaced_or_added(spark, tmp_path):
    store = snapshot_store(spark, f"{tmp_path}/store")
    quarantine_path = f"{tmp_path}/quarantine"
    existing_dates = ingest_feed(
        feed(spark, ("A", 0, 10), ("A", 1, 10)), store, quarantine_path
    )
    written_dates = ingest_feed(
        feed(spark, ("A", 1, 11), ("A", 2, 12), ("Y1", 0, 1)), store, quarantine_path
    )
    outcomes = sorted(
        collect_tuples(
            describe_dates(store, existing_dates, written_dates), "data_date", "outcome"
        )
    )
    assert outcomes == [
        (week_date(0), "kept"),
        (week_date(1), "replaced"),
        (week_date(2), "added"),
    ]


def test_load_history_preserves_other_securities_and_fetched_rows_and_recovers_from_failure(
    spark, store
):
    refresh_history(["B"], pages(spark, ("B", 1, 21)), store)
    new_rows = render_distributions(
        samples.history, ("01", 0, 15), ("C", 0, 30), ("B", 1, 99), ("C", 1, 31)
    )
    history_df = typed_history(create_df(spark, "history_rows", add_row_ids(new_rows)))
    with inject_failure(DatePartitionedTable, "_publish"), pytest.raises(Stop):
        load_history(history_df, store.path)
    for data_file in list_data_files(
        f"{store.path}/data_year=2024/data_date={week_date(0)}"
    ):
        data_file.unlink()
    load_history(history_df, store.path)
    assert read_validated_history(store) == [
        ("01", 0, 15),
        ("B", 0, 20),
        ("B", 1, 21),
        ("C", 0, 30),
        ("C", 1, 31),
    ]

    written_files = list_data_files(store.path)
    load_history(history_df, store.path)
    assert list_data_files(store.path) == written_files


def test_history_without_row_ids_preserves_values_and_prefers_later_files(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name, percents in {"a": (1, 2, 3), "b": (4, 5)}.items():
        rows = add_row_ids(
            render_distributions(
                samples.history, *(("A", 0, percent) for percent in percents)
            )
        )
        pq.write_table(
            create_arrow_table("history_rows", rows).drop_columns("row_id"),
            tmp_path / f"in/{name}.parquet",
        )
    parquet_df = spark.read.parquet(f"{tmp_path}/in")
    assert read_validated_history(
        load_history(typed_history(parquet_df), f"{tmp_path}/store")
    ) == [("A", 0, 5)]
    in_memory_df = create_df(spark, "history_rows", rows).drop("row_id")
    assert read_validated_history(
        load_history(typed_history(in_memory_df), f"{tmp_path}/other")
    ) == [("A", 0, 5)]
    with pytest.raises(ValueError, match="no column for stock_id"):
        typed_history(parquet_df.drop("stock_id"))


def test_single_snapshot_date_logs_warning_and_skips_report(spark, tmp_path, caplog):
    single_date_store = load_snapshots(
        snapshots(spark, ("A", 0, 10)), f"{tmp_path}/store"
    )
    with caplog.at_level(logging.WARNING):
        report_df = publish_change_report(single_date_store, None, f"{tmp_path}/report")
    assert report_df.isEmpty() and not (tmp_path / "report").exists()
    assert "needs two snapshot dates" in caplog.text


def test_backfill_overwrites_previous_reports(spark, tmp_path):
    market = Market.of(
        tier_sums(
            snapshots(spark, ("A", 0, 10), ("A", 1, 12), ("B", 1, 5), ("B", 2, 4))
        )
    )
    assert backfill_change_reports(market, None, str(tmp_path)).read().count() == 3
    securities_df = create_df(
        spark, "stock_id string, stock_name string", [("A", "甲")]
    )
    reports = backfill_change_reports(market, securities_df, str(tmp_path))
    assert collect_tuples(reports.read(), "data_date", "diff_100") == [
        (week_date(1), 2)
    ]


def test_compaction_quarantines_rows_with_invalid_keys(spark, tmp_path):
    invalid_rows = [(" ", "20240906", *"abcde"), ("A", "20250230", *"abcde")]
    raw_df = create_df(
        spark,
        "history_rows",
        add_row_ids(
            invalid_rows
            + render_distributions(samples.history, ("A", 0, 10), ("A", 0, 11))
        ),
    )
    assert read_validated_history(
        compact_history_rows(raw_df, f"{tmp_path}/store", f"{tmp_path}/quarantine")
    ) == [("A", 0, 11)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted(collect_tuples(quarantine_df)) == [
        (1, *invalid_rows[0], "no_code"),
        (2, *invalid_rows[1], "no_date"),
    ]


def test_refresh_appends_files_only_for_missing_available_dates(spark, store):
    pages_df = pages(
        spark, ("01", 0, 99), ("01", 1, 11), ("01", 3, 99), ("1", 1, 99), ("B", 1, 99)
    )
    files_before = list_data_files(store.path)
    assert collect_tuples(refresh_history(["01"], pages_df, store).unfilled) == [
        ("01", week_date(2))
    ]
    assert read_validated_history(store) == [("01", 0, 10), ("01", 1, 11), ("B", 0, 20)]

    files_after = list_data_files(store.path)
    assert refresh_history(["01"], pages_df, store).changes.isEmpty()
    assert files_before < files_after == list_data_files(store.path)


def test_refresh_of_new_store_recovers_from_partial_commit(spark, tmp_path):
    store = history_store(spark, f"{tmp_path}/new")
    pages_df = pages(spark, ("A", 0, 1), ("A", 1, 2))
    refresh_history(["A"], pages_df, store)
    min(list_data_files(store.path)).unlink()
    refresh_history(["A"], pages_df, store)
    assert read_validated_history(store) == [("A", 0, 1), ("A", 1, 2)]


def test_full_reload_recovers_from_failure_preserves_other_securities_and_ignores_stale_pages(
    spark, store
):
    pages_df = pages(spark, ("01", 0, 15), ("01", 1, 16))
    with inject_failure(DatePartitionedTable, "_publish"), pytest.raises(Stop):
        refresh_history(["01"], pages_df, store, incremental=False)
    for data_file in list_data_files(f"{store.path}/data_year=2024"):
        data_file.unlink()
    refresh_history(["01"], pages_df, store, incremental=False)
    assert read_validated_history(store) == [("01", 0, 15), ("01", 1, 16), ("B", 0, 20)]

    stale_df = pages(spark, ("01", 0, 99), fetched_at=NOON - timedelta(hours=1))
    assert refresh_history(
        ["01"], pages_df.union(stale_df), store, incremental=False
    ).changes.isEmpty()
    assert refresh_history(["01"], stale_df, store, incremental=False).changes.isEmpty()


def test_history_backfilled_from_snapshots_matches_scraped_history(spark, store):
    snapshots_df = snapshots(spark, ("01", 0, 99), ("01", 1, 11), ("B", 1, 21)).where(
        "stock_id <> 'B' OR level_no <> 3"
    )
    invalid_rows = samples.snapshot("ZERO", week_date(1), {}) + samples.snapshot(
        "BOUNDS", week_date(1), {2: (1, 10**6)}
    )
    snapshots_df = snapshots_df.union(
        parse_snapshots(create_df(spark, "snapshot_rows", add_row_ids(invalid_rows)))
    )
    levels_df = create_df(spark, "holding_levels", samples.LEVELS)
    assert [
        fill_from_snapshots(snapshots_df, levels_df, store).count() for _ in range(2)
    ] == [16, 0]
    assert read_validated_history(store) == [("01", 0, 10), ("01", 1, 11), ("B", 0, 20)]
    assert set(collect_tuples(store.read(), "data_date", "origin")) == {
        (week_date(0), "stored"),
        (week_date(1), "snapshot"),
    }
    written_files = list_data_files(store.path)
    reload_result = refresh_history(
        ["01"], pages(spark, ("01", 1, 11)), store, incremental=False
    )
    assert collect_tuples(reload_result.changes, "outcome") == [("unchanged",)] * 16
    assert list_data_files(store.path) == written_files


def test_exported_history_matches_published_format(store, tmp_path):
    manifest_df = export_history(store.read(), f"{tmp_path}/export")
    assert sorted(collect_tuples(manifest_df, "stock_id", "row_count")) == [
        ("01", 16),
        ("B", 16),
    ]
    (export_file,) = list_data_files(tmp_path / "export" / "name=01")
    assert export_file.read_text("utf-8").splitlines()[:3] == [
        "\ufeffdate,序,持股/單位數分級,人數,股數/單位數,占集保庫存數比例 (%),stock_id",
        "20240906,1,1-999,0,0,0.00,01",
        '20240906,2,"1,000-5,000",50000,90000000,90.00,01',
    ]


def test_weekly_job_resumes_after_failure_in_each_stage(spark, store, tmp_path):
    snapshot_table = load_snapshots(
        snapshots(spark, ("01", 0, 10), ("B", 0, 20)), f"{tmp_path}/snapshots"
    )
    input_feed = feed(spark, ("01", 1, 14), ("B", 1, 19), ("C", 1, 5))
    job_args = (
        input_feed,
        pages(spark, ("01", 1, 14)),
        None,
        snapshot_table,
        store,
        f"{tmp_path}/run",
    )
    for stage in (
        "ingest_feed",
        "publish_change_report",
        "refresh_watchlist",
        "profile_watchlist",
    ):
        with inject_failure(weekly, stage, after=True), pytest.raises(Stop):
            weekly.run_week(*job_args)
    with inject_failure(weekly, "ingest_feed"):
        profiles_df = weekly.run_week(*job_args)

    assert_same_rows(
        collect_tuples(
            profiles_df, "rank_no", "stock_id", "diff_100", "data_date", "pct_100"
        ),
        [
            (1, "01", 4.0, week_date(0), 10.0),
            (1, "01", 4.0, week_date(1), 14.0),
            (2, "B", -1.0, week_date(0), 20.0),
            (3, "C", None, None, None),
        ],
    )
    assert read_validated_history(store) == [("01", 0, 10), ("01", 1, 14), ("B", 0, 20)]
    assert snapshot_table.read().count() == 5 * 16
