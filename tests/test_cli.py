"""End-to-end CLI tests using two weeks of input files."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support import samples
from tests.support.frames import create_arrow_table, list_data_files, collect_tuples
from tests.support.samples import FEED_HEADER, NOON, split, week_date
from tierwatch.cli import main


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, *columns: str) -> list[tuple]:
        main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in f"{command} --save @result".split()
            ]
        )
        return sorted(
            collect_tuples(spark.read.parquet(f"{tmp_path}/result"), *columns)
        )

    return run_command


@pytest.fixture
def landed(tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "pages").mkdir()
    # The correction has the latest modification time, although its name sorts first.
    for index, (name, week, percent) in enumerate(
        [("old", 0, 10), ("wrong", 1, 99), ("correction", 1, 12)]
    ):
        lines = samples.feed_lines("0056", week_date(week), split(percent))
        lines += samples.feed_lines("9", week_date(week), split(5))
        (tmp_path / f"feed/{name}.csv").write_bytes(
            "\r\n".join([FEED_HEADER, *lines]).encode("utf-8-sig")
        )
        os.utime(tmp_path / f"feed/{name}.csv", (index + 1, index + 1))
    (tmp_path / "list.csv").write_text("stock_id,stock_name\n0056,甲\n", "utf-8")
    html = samples.render_page(
        samples.render_table(samples.build_table_cells(split(12))),
        [week_date(0), week_date(1)],
    )
    pq.write_table(
        create_arrow_table("result_pages", [(1, "0056", week_date(1), NOON, html)]),
        tmp_path / "pages/1.parquet",
    )


@pytest.mark.usefixtures("landed")
def test_pipeline_steps_run_as_separate_commands(run, tmp_path):
    ingest_summary = run(
        "ingest --feed @feed --snapshots @snapshots --out @rejected",
        "outcome",
        "row_count",
    )
    assert ingest_summary == [("added", 32)] * 2
    assert run("trend 0056 --snapshots @snapshots --tier 800 14", "pct_800") == [
        (10,),
        (12,),
    ]
    assert run(
        "top-movers --snapshots @snapshots --min-level 15 --top-n 1", "stock_id", "diff"
    ) == [("0056", 2)]
    assert run(
        "report --snapshots @snapshots --securities @list.csv --out @report"
    ) == [(1, "0056", "甲", "10.00%", "12.00%", "2.00%")]
    assert run("refresh all --report @report --pages @pages --history @history") == [
        ("0056", week_date(0))
    ]
    assert run(
        "profile ALL --report @report --history @history --out @series",
        "stock_id",
        "pct_100",
    ) == [("0056", 12)]
    assert len(list_data_files(tmp_path / "series/name=0056")) == 1
    assert len(run("compact --history @history --since 2024-01-01", "stock_id")) == 16
    assert run("export --history @history --out @export", "stock_id", "row_count") == [
        ("0056", 16)
    ]


@pytest.mark.usefixtures("landed")
def test_weekly_pipeline_end_to_end(run):
    input_args = "--feed @feed --pages @pages --securities @list.csv"
    command = f"week {input_args} --snapshots @snapshots --history @history --out @run"
    assert run(command, "stock_name", "diff_100", "pct_100") == [("甲", 2, 12)]
    assert (
        len(
            run(
                "stream-history --pages @pages --history @history --out @stream",
                "stock_id",
            )
        )
        == 16
    )


def test_loads_and_queries_tables(run, messy_folder):
    stored_dates = run(
        f"load-snapshots --source {messy_folder}/snapshot_rows.parquet --snapshots @snapshots",
        "data_date",
    )
    assert sorted(set(stored_dates)) == run(
        f"query snapshot_calendar {messy_folder}", "data_date"
    )
    versions = run(
        f"load-history --source {messy_folder}/history_rows.parquet --history @history",
        "versions",
    )
    assert max(versions) > (2000,)


def test_looks_up_and_loads_single_security_from_folder(run, tmp_path):
    (tmp_path / "desks/one").mkdir(parents=True)
    for code in ("0056", "9"):
        (tmp_path / f"desks/one/dep_{code}_history.csv").write_text(
            "date,級,人數,比例\n20250103,1000001以上,7,50", "utf-8"
        )
    results = run(
        "lookup @desks 0056 --out @rejected", "source", "desk", "pct_100", "status"
    )
    assert results == [
        ("history", "one", 50, "ok"),
        ("snapshots", None, None, "no_data"),
    ]
    assert run("load-history 9 --source @desks --history @history", "stock_id") == [
        ("9",)
    ]
    assert run("load-history 0056 --source @desks --history @history", "stock_id") == [
        ("0056",),
        ("9",),
    ]


def test_profile_without_codes_prints_usage(run, capsys):
    with pytest.raises(SystemExit):
        run("profile --history @history --out @series")
    assert "name one or more security codes" in capsys.readouterr().err
