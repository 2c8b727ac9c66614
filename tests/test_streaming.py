"""Tests that streaming results match batch results despite out-of-order input, a failure and a restart."""

import math
import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import messy, plain, samples
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    list_data_files,
    create_df,
    add_row_ids,
    stated,
    collect_tuples,
)
from tests.support.samples import FEED_HEADER, NOON, split, week_date
from tests.support.stops import inject_failure
from tierwatch.operators.cleaning import parse_snapshots
from tierwatch.plans.history import load_history
from tierwatch.plans.reports import scan_report
from tierwatch.plans.snapshots import load_snapshots
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.partitioned import BucketedTable
from tierwatch.sources.feed import Feed
from tierwatch.sources.tables import Tables, stream_table
from tierwatch.streaming import desks, fetching, history, snapshots
from tierwatch.streaming.runner import StreamRun


class LandingZone:
    """A streaming source directory that receives a table one file at a time."""

    def __init__(self, spark, root: Path, name: str):
        self.name, self.folder = name, root / name
        self.folder.mkdir()
        self.stream = stream_table(spark, name, str(self.folder), files_per_batch=1)

    def land(self, rows: Sequence[tuple]) -> None:
        pq.write_table(
            create_arrow_table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def land_third(self, batch_index: int) -> None:
        rows = messy.tables()[self.name]
        self.land(random.Random(0).sample(rows, len(rows))[batch_index::3])


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "run"))


@pytest.fixture
def assert_final(messy_folder):
    def assert_matches_reference(result_df, name: str) -> None:
        columns, expected = stated(messy_folder, name)
        assert_same_rows(collect_tuples(result_df, *columns), expected)

    return assert_matches_reference


def run_batches_with_replay(
    start_query: Callable, failure, *landing_zones: LandingZone
) -> None:
    """Stream the messy tables in three batches. The second batch fails after writing and is replayed."""
    for batch_index in range(3):
        for landing_zone in landing_zones:
            landing_zone.land_third(batch_index)
        if batch_index == 1:
            with failure, pytest.raises(StreamingQueryException, match="Stop"):
                start_query().awaitTermination()
        else:
            start_query().awaitTermination()


def test_history_stream_matches_batch(spark, tmp_path, messy_folder, run, assert_final):
    pages = LandingZone(spark, tmp_path, "result_pages")
    store = load_history(Tables(spark, messy_folder).history(), f"{tmp_path}/history")

    def start_query():
        return history.stream_history(pages.stream, store, f"{tmp_path}/empty", run)

    run_batches_with_replay(
        start_query, inject_failure(history, "apply_changes", after=True), pages
    )
    assert_final(store.read(), "stream_history")
    empty_page_ids = {
        page_id
        for page_id, *_, row_count, _ in stated(messy_folder, "page_yields")[1]
        if not row_count
    }
    assert {
        row.page_id for row in spark.read.parquet(f"{tmp_path}/empty").collect()
    } == empty_page_ids

    files_before = list_data_files(store.path)
    start_query().awaitTermination()
    assert list_data_files(store.path) == files_before


def test_report_falls_back_to_stored_rows_when_latest_download_has_only_bonds(
    spark, tmp_path, run
):
    stored_rows = samples.snapshot("A", week_date(0), split(10)) + samples.snapshot(
        "A", week_date(1), split(11)
    )
    store = load_snapshots(
        parse_snapshots(create_df(spark, "snapshot_rows", add_row_ids(stored_rows))),
        f"{tmp_path}/snapshots",
    )
    lines = LandingZone(spark, tmp_path, "feed_lines")
    report_path = f"{tmp_path}/report"
    feed = Feed(
        create_df(spark, "feed_downloads", add_row_ids([(NOON, FEED_HEADER)] * 2)),
        lines.stream,
    )
    for download_id, code, expected_diff in [(1, "A", 40), (2, "Y1", 1)]:
        download_rows = [
            (download_id, line)
            for line in samples.feed_lines(code, week_date(1), split(50))
        ]
        lines.land(add_row_ids(download_rows, 99 * download_id))
        snapshots.stream_change_report(
            feed, store, None, report_path, f"{tmp_path}/quarantine", run
        ).awaitTermination()
        assert collect_tuples(scan_report(spark, report_path), "diff_100") == [
            (expected_diff,)
        ]


def test_late_arriving_snapshot_retracts_alert(spark, tmp_path, run):
    source = LandingZone(spark, tmp_path, "snapshot_rows")
    alerts = snapshots.get_alert_table(spark, f"{tmp_path}/alerts")
    for week, percent, expected in [
        (0, 10, []),
        (2, 13, [(week_date(2), 3)]),
        (1, 11.5, []),
    ]:
        source.land(
            add_row_ids(
                samples.snapshot("A", week_date(week), split(percent)), 99 * week
            )
        )
        snapshots.stream_change_alerts(source.stream, alerts, run).awaitTermination()
        assert collect_tuples(alerts.read(), "data_date", "pct_change") == expected


def test_latest_profile_stream_matches_batch(spark, tmp_path, run, assert_final):
    source = LandingZone(spark, tmp_path, "history_rows")
    table = history.get_latest_profile_table(spark, f"{tmp_path}/latest", 4)

    def start_query():
        return history.stream_latest_profile(source.stream, table, run)

    run_batches_with_replay(
        start_query, inject_failure(BucketedTable, "_publish"), source
    )
    assert_final(table.read(), "stream_latest_profile")
    assert (
        spark.read.parquet(f"{run.folder}/state").count()
        < len(messy.tables()["history_rows"]) / 10
    )

    files_before = list_data_files(table.path)
    source.land(add_row_ids(samples.history("NEW", week_date(0), split(10))))
    with inject_failure(BucketedTable, "replace"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_query().awaitTermination()
    assert_final(table.read(), "stream_latest_profile")
    start_query().awaitTermination()
    assert (
        len(files_before) == 4 and len(list_data_files(table.path) & files_before) == 3
    )
    assert collect_tuples(table.read().where("stock_id = 'NEW'"), "pct_100") == [(10,)]


def test_fetch_health_stream_matches_batch(spark, tmp_path, run, assert_final):
    pages = LandingZone(spark, tmp_path, "result_pages")
    table = fetching.get_health_table(spark, f"{tmp_path}/health")
    run_batches_with_replay(
        lambda: fetching.stream_fetch_health(pages.stream, table, run),
        inject_failure(DatePartitionedTable, "replace"),
        pages,
    )
    assert_final(table.read(), "stream_fetch_health")


def test_page_freshness_stream_matches_batch(spark, tmp_path, run, assert_final):
    pages = LandingZone(spark, tmp_path, "result_pages")
    table = fetching.get_freshness_table(spark, f"{tmp_path}/freshness", 4)
    failure = inject_failure(BucketedTable, "_publish")
    run_batches_with_replay(
        lambda: fetching.stream_page_freshness(pages.stream, table, run), failure, pages
    )
    assert_final(table.read(), "stream_page_freshness")

    files_before = set(table.read().inputFiles())
    pages.land([(0, "NEW", week_date(0), NOON, None)])
    fetching.stream_page_freshness(pages.stream, table, run).awaitTermination()
    assert (
        len(files_before) == 4
        and len(set(table.read().inputFiles()) & files_before) == 3
    )
    assert collect_tuples(table.read().where("stock_id = 'NEW'")) == [
        ("NEW", week_date(0), None, True)
    ]


def test_request_fulfilment_stream_matches_batch(spark, tmp_path, run, assert_final):
    requests = LandingZone(spark, tmp_path, "watch_requests")
    pages = LandingZone(spark, tmp_path, "result_pages")
    table = fetching.get_fulfilment_table(spark, f"{tmp_path}/fulfilment")
    run_batches_with_replay(
        lambda: fetching.stream_request_fulfilment(
            requests.stream, pages.stream, table, run
        ),
        inject_failure(DatePartitionedTable, "replace", after=True),
        requests,
        pages,
    )
    assert_final(table.read(), "stream_request_fulfilment")


def expected_desk_state(files: list[tuple], listed_codes: set[str]) -> tuple:
    """Return a desk's status, invalid file and last successful report by rerunning it at each file modification time."""
    report = None, None, None, None
    for as_of in sorted({modified_at for _, modified_at, _ in files}):
        available_files = [
            plain.ReferenceFile(path, content)
            for path, modified_at, content in sorted(files)
            if modified_at <= as_of
        ]
        latest_files = [
            file
            for _, file in sorted(
                {file.date: file for file in available_files if file.date}.items(),
                reverse=True,
            )[:2]
        ]
        if succeeded := [file.status for file in latest_files] == ["ok", "ok"]:
            current, previous = (file.concentration() for file in latest_files)
            ranked_codes = sorted(
                current.keys() & listed_codes,
                key=lambda code: (
                    (
                        previous[code][4] - current[code][4]
                        if code in previous
                        else math.inf
                    ),
                    code,
                ),
            )
            report = (
                latest_files[0].date,
                latest_files[1].date,
                len(ranked_codes),
                ",".join(ranked_codes[:10]),
            )
    status = "current" if succeeded else "held" if report[0] else "none"
    return (
        status,
        next((file.path for file in latest_files if file.status != "ok"), None),
        *report,
    )


def test_desk_reports_stream_matches_reference(spark, tmp_path, messy_folder, run):
    files = LandingZone(spark, tmp_path, "archive_files")
    table = desks.get_desk_status_table(spark, f"{tmp_path}/standing", 4)
    securities_df = Tables(spark, messy_folder).securities()
    snapshot_rows = samples.snapshot("7777", week_date(0), split(10))
    valid_csv = "\n".join(
        [samples.SNAPSHOT_HEADER, *map(messy.csv_line, snapshot_rows)]
    ).encode()
    rows = messy.tables()["archive_files"] + [
        (
            f"late_damage/stock_dist_{week_date(week):%Y%m%d}.csv",
            NOON.replace(minute=week),
            content,
        )
        for week, content in enumerate([valid_csv, valid_csv, b"\xff\xff", valid_csv])
    ]

    def start_query():
        return desks.stream_desk_reports(
            files.stream, securities_df, table, f"{tmp_path}/reports", run
        )

    files.land(rows[::2] * 2)
    with inject_failure(BucketedTable, "upsert"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_query().awaitTermination()
    files.land(rows[1::2] + rows[:20])
    start_query().awaitTermination()

    listed_codes = {code for code, *_ in stated(messy_folder, "security_names")[1]}
    desk_names = {desk for desk, *_ in stated(messy_folder, "snapshot_catalog")[1]} | {
        "late_damage"
    }
    expected = [
        (
            desk,
            *expected_desk_state(
                [row for row in rows if row[0].split("/")[0] == desk], listed_codes
            ),
        )
        for desk in desk_names
    ]
    assert {row[1] for row in expected} == {"current", "held", "none"}
    assert_same_rows(collect_tuples(table.read()), expected)
    report_contents = {
        file.parent.name: file.read_bytes()
        for file in list_data_files(tmp_path / "reports")
    }
    assert report_contents.keys() == {
        f"name={desk}" for desk, status, *_ in expected if status != "none"
    }
    assert all(
        content.startswith(b"\xef\xbb\xbfdesk,") for content in report_contents.values()
    )
