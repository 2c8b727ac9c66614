"""Tests for repairing snapshots and history stock IDs. All data corruption is synthetic."""

from collections import Counter

from tests.support import messy, samples
from tests.support.frames import add_row_ids, collect_tuples, write_tables
from tests.support.samples import (
    NOON,
    SNAPSHOT_HEADER,
    history,
    render_distributions,
    snapshot,
    week_date,
)
from tierwatch.queries.quality import repair_history_codes, repair_snapshots
from tierwatch.sinks.stores import history_store, snapshot_store


def build_desk_file(desk: str, minute: int, rows: list[tuple]) -> tuple:
    content = "\n".join([SNAPSHOT_HEADER, *map(messy.csv_line, rows)]).encode()
    return (
        f"{desk}/stock_dist_{week_date(0):%Y%m%d}.csv",
        NOON.replace(minute=minute),
        content,
    )


def test_repair_stores_first_valid_copy_in_full_and_quarantines_invalid_rows(
    spark, tmp_path
):
    def build_distribution(render, stock_id: str, percent: int = 10) -> list[tuple]:
        return render_distributions(render, (stock_id, 0, percent))

    snapshot_rows = (
        build_distribution(snapshot, "SOUND") * 2
        + snapshot("ZERO", week_date(0), {})
        + [("ODD", "20240906", "16", *"111")]
    )
    snapshot_rows += [
        row
        for stock_id in ("SCRAPED", "FILED", "LOST")
        for row in build_distribution(snapshot, stock_id)[1:]
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        holding_levels=samples.LEVELS,
        snapshot_rows=add_row_ids([*snapshot_rows, (" ", "20240906", *"1111")]),
        history_rows=add_row_ids(
            render_distributions(
                history, ("SOUND", 0, 2), ("SCRAPED", 0, 2), ("ELSEWHERE", 0, 2)
            )
            + build_distribution(history, "LOST")[:8]
        ),
        archive_files=[
            build_desk_file(
                "a",
                2,
                build_distribution(snapshot, "FILED", 3)[1:]
                + build_distribution(snapshot, "SCRAPED", 3),
            ),
            build_desk_file("b", 1, build_distribution(snapshot, "FILED", 4)),
            build_desk_file("c", 1, build_distribution(snapshot, "FILED", 5)),
            build_desk_file("d", 0, build_distribution(snapshot, "FILED", 6)),
        ],
    )
    for _ in range(2):
        rows = collect_tuples(
            repair_snapshots(spark, input_dir, f"{tmp_path}/out"),
            "stock_id",
            "level_no",
            "pct",
            "origin",
        )
        assert len(rows) == 3 * 16 + 3 and sorted(
            row for row in rows if row[1] in (15, None)
        ) == [
            ("FILED", 15, 5, "file"),
            ("LOST", None, None, "quarantined"),
            ("ODD", None, None, "quarantined"),
            ("SCRAPED", 15, 2, "history"),
            ("SOUND", 15, 10, "snapshot"),
            ("ZERO", None, None, "quarantined"),
        ]
    assert snapshot_store(spark, f"{tmp_path}/out/snapshots").read().count() == 3 * 16
    assert spark.read.parquet(f"{tmp_path}/out/keyless").count() == 1
    assert Counter(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/out/set_aside"), "stock_id", "reasons"
        )
    ) == {
        **{
            (stock_id, "missing_level"): 15 for stock_id in ("SCRAPED", "FILED", "LOST")
        },
        ("ODD", "missing_level"): 1,
        ("ZERO", "no_shares"): 16,
    }


def test_stock_id_is_remapped_only_if_exactly_one_candidate_matches_on_most_dates(
    spark, tmp_path
):
    def build_total_rows(render, totals_by_stock: dict[str, list[int]]) -> list[tuple]:
        weekly_totals = [
            (stock_id, week, total)
            for stock_id, totals in totals_by_stock.items()
            for week, total in enumerate(totals)
        ]
        return add_row_ids(
            render(stock_id, week_date(week), {1: (1, total)})[-1]
            for stock_id, week, total in weekly_totals
        )

    snapshot_totals = {
        "01": [5, 5, 5],
        "001": [9, 9, 9],
        "02": [5, 5],
        "03": [5],
        "003": [5],
        "4": [1],
        "04": [5],
    }
    history_totals = {
        "01": [7, 7, 7, 7],
        "1": [5, 5, 9],
        "2": [5, 9],
        "3": [5],
        "4": [5],
    }
    input_dir = write_tables(
        tmp_path,
        snapshot_rows=build_total_rows(snapshot, snapshot_totals),
        history_rows=build_total_rows(history, history_totals),
    )
    assert Counter(
        collect_tuples(
            repair_history_codes(spark, input_dir, f"{tmp_path}/out"),
            "stock_id",
            "moved_from",
        )
    ) == {
        ("01", "1"): 3,
        ("01", None): 1,
        ("2", None): 2,
        ("3", None): 1,
        ("4", None): 1,
    }
    assert history_store(spark, f"{tmp_path}/out/history").read(codes=["1"]).isEmpty()
    assert sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/out/candidates"))) == [
        ("1", "001", 3, 1, "rejected"),
        ("1", "01", 3, 2, "moved"),
        ("2", "02", 2, 1, "rejected"),
        ("3", "003", 1, 1, "ambiguous"),
        ("3", "03", 1, 1, "ambiguous"),
    ]
