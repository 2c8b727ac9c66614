"""Tests for sinks: overwrite scope, round trips and recovery from interrupted writes."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support.frames import (
    assert_same_rows,
    list_data_files,
    create_df,
    collect_tuples,
)
from tests.support.samples import week_date
from tests.support.stops import Stop, inject_failure
from tierwatch import storage
from tierwatch.sinks.csv import read_csv, write_csv, write_csv_per
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.tables import write_table

SCHEMA = "stock_id string, data_date date, value int"
INITIAL_ROWS = [("A", week_date(0), 1), ("B", week_date(0), 2), ("A", week_date(20), 3)]


@pytest.fixture
def table(spark, tmp_path) -> DatePartitionedTable:
    seeded_table = DatePartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    seeded_table.replace(create_df(spark, SCHEMA, INITIAL_ROWS))
    return seeded_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = DatePartitionedTable(spark, str(tmp_path / "missing"), SCHEMA)
    assert (
        missing_table.dates(),
        missing_table.read().dtypes,
        missing_table.read().count(),
    ) == ([], create_df(spark, SCHEMA, []).dtypes, 0)


def test_replace_overwrites_only_matching_partitions(spark, table):
    untouched_files = list_data_files(
        f"{table.path}/data_year=2025/data_date={week_date(20)}"
    )
    table.replace(create_df(spark, SCHEMA, [("C", week_date(0), 9)]))
    assert_same_rows(
        collect_tuples(table.read()), [("C", week_date(0), 9), INITIAL_ROWS[2]]
    )
    assert untouched_files and untouched_files < list_data_files(table.path)
    assert len(table.read([week_date(20), week_date(21)]).inputFiles()) == 1


def test_partition_can_be_cleared_and_repopulated(spark, table):
    assert table.replace_dates(
        create_df(spark, SCHEMA, []), [week_date(20), week_date(21)]
    ) == {week_date(20), week_date(21)}
    assert_same_rows(collect_tuples(table.read()), INITIAL_ROWS[:2])
    assert table.dates() == [week_date(0)]
    assert table.read([week_date(20)]).isEmpty()
    table.replace(create_df(spark, SCHEMA, INITIAL_ROWS[2:]))
    assert_same_rows(collect_tuples(table.read()), INITIAL_ROWS)


def test_finish_rewrite_recovers_from_interrupted_publish(table):
    with inject_failure(DatePartitionedTable, "_publish"), pytest.raises(Stop):
        table.rewrite(
            table.read().selectExpr("stock_id", "data_date", "-value AS value")
        )
    for data_file in list_data_files(f"{table.path}/data_year=2024"):
        data_file.unlink()
    table.finish_rewrite()
    assert sorted(collect_tuples(table.read(), "value")) == [(-3,), (-2,), (-1,)]

    table.rewrite(table.read().selectExpr("stock_id", "data_date", "0 AS value"))
    table.finish_rewrite()
    assert collect_tuples(table.read(), "value") == [(0,)] * 3


def test_append_ignores_task_files_from_killed_job(spark, table):
    (source_file,) = list_data_files(f"{table.path}/data_year=2025")
    orphan_file = Path(
        table.path,
        "_temporary/0/task_1_0001_m_000000",
        source_file.relative_to(table.path),
    ).with_name("part-9")
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(source_file.read_bytes())
    table.append(create_df(spark, SCHEMA, [("B", week_date(20), 4)]))
    assert_same_rows(
        collect_tuples(table.read()), [*INITIAL_ROWS, ("B", week_date(20), 4)]
    )


def test_compaction_leaves_one_file_per_date_sorted_by_code(spark, table):
    new_rows = [(code, week_date(0), 0) for code in "QC0ZD"]
    table.append(create_df(spark, SCHEMA, new_rows))
    table.compact([week_date(0)])
    (file,) = list_data_files(f"{table.path}/data_year=2024")
    assert pq.ParquetFile(file).read()["stock_id"].to_pylist() == list("0ABCDQZ")
    assert_same_rows(collect_tuples(table.read()), INITIAL_ROWS + new_rows)
    assert len(list_data_files(table.path)) == 2


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = create_df(spark, SCHEMA, INITIAL_ROWS)
    with pytest.raises(FileExistsError):
        write_table(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_csv(df, str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_overwrites_previous_output_but_not_stores_or_inputs(
    spark, tmp_path, table
):
    df = create_df(spark, SCHEMA, INITIAL_ROWS)
    df.write.parquet(f"{tmp_path}/input")
    for path in (table.path, f"{tmp_path}/input"):
        with pytest.raises(FileExistsError):
            write_table(df.limit(1), path)
        assert spark.read.parquet(path).count() == 3

    write_table(df, f"{tmp_path}/output")
    assert write_table(df.limit(1), f"{tmp_path}/output/").count() == 1
    (tmp_path / "output/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(df, f"{tmp_path}/output")


@pytest.mark.parametrize(
    "foreign",
    ["notes.txt", "name=500/notes.txt", "name=500/old/deep/part-1", "part-1.csv"],
)
def test_unrelated_file_anywhere_in_large_output_blocks_overwrite(
    spark, tmp_path, foreign
):
    df = create_df(spark, SCHEMA, INITIAL_ROWS)
    output_dir = tmp_path / "output"
    write_csv_per(df, str(output_dir), "stock_id", ["data_date"])
    (part_file,) = list_data_files(output_dir / "name=A")
    for path in [
        *(output_dir / f"name={i}" / part_file.name for i in range(1000)),
        output_dir / foreign,
    ]:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("keep me")
    with pytest.raises(FileExistsError, match=foreign):
        write_csv_per(df, str(output_dir), "stock_id", ["data_date"])
    assert (output_dir / foreign).read_text() == "keep me"


def test_csv_round_trips_in_order_with_bom_in_every_file(spark, tmp_path, as_if_large):
    names = [
        None,
        "",
        " 甲 ",
        '乙, "丙"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "null",
        "#1",
        "0056",
        "𠮷",
        '""',
    ]
    rows = [
        (name, number, 0.1 * number or None) for number, name in enumerate(names * 3)
    ]
    schema = "name string, number int, value double"
    write_csv(create_df(spark, schema, rows[::-1]).orderBy("number"), str(tmp_path))

    assert (
        sorted(
            collect_tuples(read_csv(spark, str(tmp_path), schema)),
            key=lambda row: row[1],
        )
        == rows
    )
    files = sorted(list_data_files(tmp_path))
    assert len(files) > 1 and all(
        file.read_bytes().startswith(b"\xef\xbb\xbfname,") for file in files
    )
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text("utf-8-sig").splitlines(True))
    ]
    assert [int(record["number"]) for record in records] == list(range(len(rows)))


def test_write_csv_per_overwrites_with_one_file_per_arbitrary_key(spark, tmp_path):
    rows = [
        (code, week_date(n), n)
        for code in ["0056", "56", "../up", "甲", "x" * 500, "_a"]
        for n in range(3)
    ]
    write_csv_per(
        create_df(spark, SCHEMA, INITIAL_ROWS), str(tmp_path), "stock_id", ["data_date"]
    )
    write_csv_per(
        create_df(spark, SCHEMA, rows).repartition(4),
        str(tmp_path),
        "stock_id",
        ["data_date"],
    )
    assert (
        len(list_data_files(tmp_path)) == 6
        and len(list_data_files(tmp_path / "name=0056")) == 1
    )
    assert_same_rows(collect_tuples(read_csv(spark, str(tmp_path), SCHEMA)), rows)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
