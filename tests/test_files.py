"""Test CSV folder ingestion against a reference reader. Files written here, including malformed ones, are synthetic."""

import csv
import logging
from collections import defaultdict
from pathlib import Path

import pytest

from tests.support import messy, plain, samples
from tests.support.frames import (
    assert_same_rows,
    list_data_files,
    read_rows,
    stated,
    collect_tuples,
)
from tests.support.samples import SNAPSHOT_HEADER, split, week_date
from tierwatch.plans.reports import (
    find_top_movers,
    publish_change_report,
    publish_desk_reports,
)
from tierwatch.plans.snapshots import ingest_feed
from tierwatch.queries import files as queries
from tierwatch.queries.reports import folder_change_report
from tierwatch.sinks.stores import snapshot_store
from tierwatch.sources.feed import scan_feed
from tierwatch.sources.files import scan_folder, parse_snapshot_files
from tierwatch.sources.lines import scan_lines
from tierwatch.sources.securities import scan_securities
from tierwatch.sources.stored import scan_history, scan_snapshots, validate_files


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.01")


@pytest.fixture
def files(folder) -> list[plain.ReferenceFile]:
    return [
        plain.ReferenceFile(path, content)
        for path, _, content in read_rows(folder, "archive_files")
    ]


def write_file(root: Path, path: str, content: bytes) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)


def build_snapshot_csv(percent: float, encoding: str = "utf-8-sig") -> bytes:
    lines = map(messy.csv_line, samples.snapshot("0056", week_date(0), split(percent)))
    return "\r\n".join([SNAPSHOT_HEADER, *lines]).encode(encoding)


def test_file_quarantine(spark, folder, files):
    expected = [(file.path, file.kind, file.status, file.encoding) for file in files]
    assert {file.status for file in files} == {
        "ok",
        "ignored",
        "empty",
        "undecodable",
        "missing_columns",
    }
    assert_same_rows(collect_tuples(queries.file_quarantine(spark, folder)), expected)


def test_scan_snapshot_files(spark, folder, files):
    assert_same_rows(
        collect_tuples(queries.scan_snapshot_files(spark, folder)),
        [r for f in files for r in f.snapshot_rows()],
    )


def test_scan_history_files(spark, folder, files):
    assert_same_rows(
        collect_tuples(queries.scan_history_files(spark, folder)),
        [r for f in files for r in f.history_rows()],
    )


def test_import_history_files(spark, folder):
    sorted_files = sorted(
        read_rows(folder, "archive_files"), key=lambda file: (file[1], file[0])
    )
    versions = defaultdict(list)
    for path, _, content in sorted_files:
        for row in plain.ReferenceFile(path, content).history_rows():
            versions[row[2:5]].append(row[2:])
    expected = [(*rows[-1], len(rows)) for rows in versions.values()]
    assert_same_rows(
        collect_tuples(queries.import_history_files(spark, folder)), expected
    )


def test_merge_history_files(spark, folder):
    existing = {row[:3]: row[3:7] for row in stated(folder, "compact_history")[1]}
    merged = {key: (*values, None, "kept") for key, values in existing.items()}
    for path, _, content in sorted(
        read_rows(folder, "archive_files"), key=lambda file: (file[1], file[0])
    ):
        for key, values in (
            (row[2:5], row[5:])
            for row in plain.ReferenceFile(path, content).history_rows()
        ):
            outcome = (
                "inserted"
                if key not in existing
                else "unchanged" if existing[key] == values else "updated"
            )
            merged[key] = (*values, path, outcome)
    assert_same_rows(
        collect_tuples(queries.merge_history_files(spark, folder)),
        [key + row for key, row in merged.items()],
    )


def test_folder_change_report(spark, folder, files):
    names = {code: name for code, name, *_ in stated(folder, "security_names")[1]}
    files_by_path = {file.path: file for file in files}
    selected_files = {
        (desk, recency): files_by_path[path]
        for desk, _, path, _, recency in stated(folder, "snapshot_catalog")[1]
    }
    expected = []
    for desk in (desk for desk, recency in selected_files if recency == 2):
        curr_file, prev_file = selected_files[desk, 1], selected_files[desk, 2]
        if curr_file.status == prev_file.status == "ok":
            curr_pcts, prev_pcts = (
                {code: row[4:] for code, row in file.concentration().items()}
                for file in (curr_file, prev_file)
            )
            diffs = {
                code: [a - b for a, b in zip(curr_pcts[code], prev_pcts[code])]
                for code in curr_pcts.keys() & prev_pcts.keys()
            }
            listed_codes = curr_pcts.keys() & names.keys()
            ranked_codes = sorted(
                listed_codes,
                key=lambda code: (code not in diffs, -diffs.get(code, [0])[0], code),
            )
            for rank, code in enumerate(ranked_codes, 1):
                metrics = [
                    *curr_pcts[code],
                    *prev_pcts.get(code, [None] * 3),
                    *diffs.get(code, [None] * 3),
                ]
                expected.append(
                    (
                        desk,
                        curr_file.date,
                        prev_file.date,
                        code,
                        names[code],
                        rank,
                        *metrics,
                    )
                )
    assert expected
    assert_same_rows(collect_tuples(folder_change_report(spark, folder)), expected)


def test_files_on_disk_match_archive_table(spark, folder, files, tmp_path):
    for path, _, content in read_rows(folder, "archive_files"):
        write_file(tmp_path, path if path.isascii() else "other.txt", content or b"")
    snapshots_df = parse_snapshot_files(
        validate_files(scan_folder(spark, str(tmp_path)))
    )
    columns = [
        "file_path",
        "line_no",
        "file_date",
        "stock_id",
        "level_no",
        "holders",
        "shares",
        "pct",
    ]
    assert_same_rows(
        collect_tuples(snapshots_df, *columns),
        [row for file in files for row in file.snapshot_rows()],
    )


def test_feed_ingestion_from_disk_matches_ingestion_from_tables(
    spark, folder, tmp_path, settings
):
    lines = sorted(read_rows(folder, "feed_lines"))
    for download_id, _, header in sorted(read_rows(folder, "feed_downloads")):
        file_lines = [
            header,
            *(
                text
                for _, line_download_id, text in lines
                if line_download_id == download_id
            ),
        ]
        write_file(
            tmp_path,
            f"feed/{download_id:03}.csv",
            "\r\n".join(text or "" for text in file_lines).encode(),
        )
    store = snapshot_store(spark, f"{tmp_path}/store")
    with settings({"spark.sql.files.maxPartitionBytes": "10000"}):
        ingest_feed(scan_feed(spark, f"{tmp_path}/feed"), store, f"{tmp_path}/rejected")
    columns, expected = stated(folder, "ingest_snapshot")
    assert_same_rows(
        collect_tuples(store.read(), *columns[:-1]), [row[:-1] for row in expected]
    )


def test_desks_on_disk_are_reported_or_listed_as_skipped(spark, tmp_path):
    root = tmp_path / "the desks"
    output_dir = tmp_path / "out"
    for path, content in {
        "good/a/b/c/stock_dist_20250103.csv": build_snapshot_csv(10, "cp950"),
        "good/data/stock_dist_20250110.csv": build_snapshot_csv(99),
        "good/redo/stock_dist_20250110.csv": build_snapshot_csv(30),
        "good/stock_dist_20250117.csv.bak": build_snapshot_csv(99),
        "hollow/stock_dist_20250103.csv": build_snapshot_csv(10),
        "hollow/stock_dist_20250110.csv": build_snapshot_csv(20),
        "hollow/stock_dist_20250117.csv": b"",
        "new/stock_dist_20250103.csv": build_snapshot_csv(10),
    }.items():
        write_file(root, path, content)

    report_df = publish_desk_reports(
        scan_folder(spark, str(root)), None, str(output_dir)
    )

    assert collect_tuples(report_df, "desk", "stock_id", "diff_100") == [
        ("good", "0056", 20)
    ]
    assert set(collect_tuples(spark.read.parquet(f"{output_dir}/skipped"))) == {
        ("hollow", "empty", "hollow/stock_dist_20250117.csv"),
        ("new", "too_few_files", None),
    }
    (report_file,) = list_data_files(output_dir / "reports" / "name=good")
    assert report_file.read_bytes().startswith(b"\xef\xbb\xbfdesk,")
    assert [
        row["stock_id"]
        for row in csv.DictReader(report_file.read_text("utf-8-sig").splitlines())
    ] == ["0056"]


def test_glob_finds_snapshots_and_only_required_files_are_opened(
    spark, tmp_path, caplog
):
    write_file(tmp_path, "2024/stock_dist_20241220.csv", b"\xff\xff")
    write_file(tmp_path, "2024/stock_dist_20241227.csv", build_snapshot_csv(10))
    write_file(tmp_path, "2025 [50%]/stock_dist_20250103.csv", build_snapshot_csv(15))
    write_file(tmp_path, "draft/stock_dist_20250110.csv", build_snapshot_csv(99))
    pattern = f"{tmp_path}/20*/*.csv"
    with caplog.at_level(logging.WARNING):
        assert collect_tuples(find_top_movers(spark, pattern, None)) == [
            (1, "0056", None, 10, 15, 5)
        ]
        assert not caplog.text
        assert scan_snapshots(spark, pattern).read().count() == 32
        assert "'undecodable': 1" in caplog.text


@pytest.mark.parametrize("content", [b"\xff\xff", b""])
def test_unreadable_snapshot_is_logged_and_previous_report_is_preserved(
    spark, tmp_path, caplog, content
):
    write_file(tmp_path, "in/stock_dist_20250103.csv", build_snapshot_csv(10))
    write_file(tmp_path, "in/stock_dist_20250110.csv", build_snapshot_csv(15))
    publish_change_report(
        scan_snapshots(spark, f"{tmp_path}/in"), None, f"{tmp_path}/report"
    )
    published_files = list_data_files(tmp_path / "report")
    for name, data in [
        ("stock_dist_20250117.csv", content),
        ("stock_dist_20250124.csv", build_snapshot_csv(20)),
    ]:
        write_file(tmp_path, f"in/{name}", data)
        caplog.clear()
        assert publish_change_report(
            scan_snapshots(spark, f"{tmp_path}/in"), None, f"{tmp_path}/report"
        ).isEmpty()
        assert "stock_dist_20250117.csv cannot be read" in caplog.text
    assert published_files and list_data_files(tmp_path / "report") == published_files
    assert find_top_movers(spark, f"{tmp_path}/in", None).isEmpty()


def test_history_files_of_unrequested_securities_are_not_opened(
    spark, tmp_path, settings
):
    content = "date,級,人數,比例\n20250103,1-999,7,0.5".encode()
    write_file(tmp_path, "dep_ 5+6 _history.csv", content)
    write_file(tmp_path, "dep_5+60_history.csv", content * 10)
    # Spark raises an error if it tries to read a file larger than this limit.
    with settings({"spark.sql.sources.binaryFile.maxLength": str(len(content))}):
        assert collect_tuples(
            scan_history(spark, str(tmp_path), codes=["5+6", "1"]),
            "stock_id",
            "holders",
        ) == [("5+6", 7)]


def test_security_list_is_read_by_header_and_raises_on_missing_column(spark, tmp_path):
    write_file(
        tmp_path,
        "list.csv",
        "market,stock_name,stock_id\nx,甲,0056\n".encode("utf-8-sig"),
    )
    assert collect_tuples(scan_securities(spark, f"{tmp_path}/list.csv")) == [
        ("0056", "甲")
    ]
    write_file(tmp_path, "codes.csv", b"stock_id\n0056\n")
    with pytest.raises(ValueError, match="needs the columns stock_id and stock_name"):
        scan_securities(spark, f"{tmp_path}/codes.csv")


def test_rejected_files_can_be_written_to_a_table(spark, tmp_path):
    write_file(tmp_path, "in/desk/dep_1_history.csv", b"a,b")
    validate_files(scan_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/rejected")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_tuples(rejected_df) == [
        ("desk/dep_1_history.csv", "history", "missing_columns")
    ]


def test_missing_history_folder_returns_empty_dataframe_with_same_schema(
    spark, tmp_path
):
    write_file(
        tmp_path,
        "there/my.own_0056_history.csv",
        "date,級,人數,比例,stock_id\n20250103,1-999,7,0.5,56".encode("cp950"),
    )
    existing_df = scan_history(spark, f"{tmp_path}/there", prefix="my.own")
    missing_df = scan_history(spark, f"{tmp_path}/missing")
    assert collect_tuples(existing_df, "stock_id", "holders") == [("0056", 7)]
    assert missing_df.dtypes == existing_df.dtypes and missing_df.isEmpty()


def test_security_list_deduplicates_codes_keeping_last_row(spark, tmp_path):
    write_file(
        tmp_path,
        "list.csv",
        'stock_id,stock_name\r\n0056,甲\r\n56,"乙, 丙*"\r\n 0056 ,丁\r\n,戊\r\n'.encode(
            "utf-8-sig"
        ),
    )
    assert dict(collect_tuples(scan_securities(spark, f"{tmp_path}/list.csv"))) == {
        "0056": "丁",
        "56": "乙, 丙*",
    }


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, settings):
    lines = (
        [str(number) * (number % 3) for number in range(1, 200)] + [""] * 150 + ["end"]
    )
    write_file(tmp_path, "lines.txt", "\n".join(lines).encode())
    with settings({"spark.sql.files.maxPartitionBytes": "64"}):
        lines_by_id = dict(
            collect_tuples(
                scan_lines(spark, f"{tmp_path}/lines.txt"), "line_id", "line_text"
            )
        )
    assert [lines_by_id[line_id] for line_id in sorted(lines_by_id)] == lines
    assert min(lines_by_id) == 0
