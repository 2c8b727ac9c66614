"""Publish change reports, and read them back for downstream jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch import storage
from tierwatch.levels import SERIES_KEY
from tierwatch.operators import movers
from tierwatch.operators.concentration import Market, market_concentration
from tierwatch.operators.joins import KeyBloomFilter, salted_join
from tierwatch.operators.snapshots import Snapshots
from tierwatch.plans.concurrency import run_concurrently
from tierwatch.sinks.csv import read_csv, write_csv, write_csv_per
from tierwatch.sinks.dated import DatePartitionedTable
from tierwatch.sinks.tables import empty_table, write_table
from tierwatch.sources.files import file_desk, sum_tiers_by_file, snapshot_catalog
from tierwatch.sources.stored import UnreadableSnapshotError, scan_snapshots

log = logging.getLogger(__name__)

_RANKED_SCHEMA = ", ".join(
    [
        "stock_id string, stock_name string, rank_no bigint",
        *(f"{name} double" for name in movers.REPORT_MEASURES),
    ]
)
REPORT_SCHEMA = f"{_RANKED_SCHEMA}, curr_date date, prev_date date"
BACKFILL_SCHEMA = f"data_date date, prev_date date, {_RANKED_SCHEMA}"
_FILE_VERSION = ["file_path", "modified_at"]
_MOVERS_SCHEMA = "rank_no int, stock_id string, stock_name string, pct_prev double, pct_curr double, diff double"


def scan_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the published change report with codes as strings, or return an empty DataFrame if there is none."""
    if storage.exists(spark, report_path):
        return read_csv(spark, report_path, REPORT_SCHEMA)
    log.warning("no change report has been published at %s", report_path)
    return empty_table(spark, REPORT_SCHEMA)


def resolve_codes(
    spark: SparkSession, codes: Sequence[str] | None, report_path: str | None = None
) -> list[str]:
    """Return the given codes, trimmed, or the watchlist codes if the only code is ``all`` (case-insensitive).

    Raises ``ValueError`` with a usage message if there are no codes, or if ``all`` is given without ``report_path``.
    """
    trimmed_codes = [
        code.strip()
        for code in ([codes] if isinstance(codes, str) else codes or [])
        if code.strip()
    ]
    use_watchlist = [code.lower() for code in trimmed_codes] == ["all"]
    if not trimmed_codes or (use_watchlist and not report_path):
        raise ValueError(
            "usage: name one or more security codes, or 'all' and a change report for its watchlist"
        )
    return (
        watchlist_codes(scan_report(spark, report_path))
        if use_watchlist
        else trimmed_codes
    )


def watchlist_codes(report: DataFrame, size: int = movers.WATCHLIST_SIZE) -> list[str]:
    """Collect the report's top codes as a list, so that a history scan can use a filter instead of a join."""
    return [
        row.stock_id for row in report.orderBy("rank_no").select("stock_id").take(size)
    ]


def publish_change_report(
    snapshots: Snapshots, securities: DataFrame | None, report_path: str
) -> DataFrame:
    """Rank securities by their change between the latest two dates, write the report as CSV, and return it.

    Only those two dates are read. If there are fewer than two, or either file is unreadable, this logs a warning,
    returns an empty DataFrame and leaves any existing report unchanged.
    """
    try:
        market = Market.latest(snapshots)
    except UnreadableSnapshotError as error:
        return _empty_report(SparkSession.active(), REPORT_SCHEMA, error)
    spark = market.sums.sparkSession
    if len(market.dates) < 2:
        return _empty_report(
            spark,
            REPORT_SCHEMA,
            f"it needs two snapshot dates, and there are {len(market.dates)}",
        )
    report = movers.change_reports(market, securities)
    write_csv(
        report.selectExpr(
            *movers.REPORT_COLUMNS, "data_date AS curr_date", "prev_date"
        ),
        report_path,
    )
    return scan_report(spark, report_path)


def find_top_movers(
    spark: SparkSession,
    pattern: str,
    securities: DataFrame | None,
    min_level: int = 12,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` gainers at ``min_level`` and above, from the snapshots that ``scan_snapshots`` finds.

    If either of the latest two files is unreadable, this logs a warning naming it and returns an empty DataFrame.
    """
    try:
        return movers.top_movers(
            scan_snapshots(spark, pattern), securities, min_level, top_n
        )
    except UnreadableSnapshotError as error:
        return _empty_report(spark, _MOVERS_SCHEMA, error)


def _empty_report(spark: SparkSession, schema: str, reason: object) -> DataFrame:
    log.warning("no report: %s", reason)
    return empty_table(spark, schema)


def backfill_change_reports(
    market: Market, securities: DataFrame | None, path: str
) -> DatePartitionedTable:
    """Write the report for every stored week, partitioned by date. A rerun overwrites those partitions."""
    reports = DatePartitionedTable(
        market.sums.sparkSession, path, BACKFILL_SCHEMA, sort_by="rank_no"
    )
    reports.replace_dates(movers.change_reports(market, securities), market.dates[1:])
    return reports


def _skipped_desks(files: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Return ``desk, reason, file_path`` for each desk with too few snapshots and each unreadable required file."""
    desks = files.select(file_desk()).distinct()
    incomplete_desks = desks.join(
        latest_files.where("recency = 2"), "desk", "left_anti"
    )
    incomplete_desks = incomplete_desks.withColumn("reason", F.lit("too_few_files"))
    unreadable_files = latest_files.where("status <> 'ok'").selectExpr(
        "desk", "status AS reason", "file_path"
    )
    return incomplete_desks.unionByName(unreadable_files, allowMissingColumns=True)


def desk_reports(
    file_sums: DataFrame, selected_files: DataFrame, securities: DataFrame | None
) -> DataFrame:
    """Build each desk's ranked report from ``sum_tiers_by_file`` and its two ``selected_files`` with ``file_date``."""
    prev_date = F.lag("file_date").over(Window.partitionBy("desk").orderBy("file_date"))
    periods = selected_files.select(
        *_FILE_VERSION, "desk", prev_date.alias("prev_date")
    )
    sums = salted_join(file_sums.dropna(subset="stock_id"), periods, _FILE_VERSION)
    compared = movers.compare_periods(
        market_concentration(sums, keys=["desk", "prev_date", *SERIES_KEY]), by=["desk"]
    )
    changes = movers.attach_names(
        storage.materialize(compared), securities, hot_codes=True
    )
    ranked = movers.rank_by_change(changes, ["desk"], few_groups=False)
    return ranked.selectExpr(
        "desk", "data_date AS curr_date", "prev_date", *movers.REPORT_COLUMNS
    )


def publish_desk_reports(
    files: DataFrame, securities: DataFrame | None, folder: str
) -> DataFrame:
    """Run the change report on each desk's newest two snapshot files, all desks in one job, and return it.

    Reports go to ``<folder>/reports``. A desk without two readable files is listed in ``<folder>/skipped``
    instead; its older files never stand in.
    """
    catalog = storage.materialize(snapshot_catalog(files).where("recency <= 2"))
    file_sums = storage.materialize(
        sum_tiers_by_file(
            KeyBloomFilter(catalog.select("file_path")).possible(files, "file_path")
        )
    )
    latest_files = catalog.join(
        file_sums.where("stock_id IS NULL").select(*_FILE_VERSION, "status"),
        "file_path",
    )
    with_readable_count = latest_files.withColumn(
        "readable", F.count_if(F.col("status") == "ok").over(Window.partitionBy("desk"))
    )
    report, _ = run_concurrently(
        files.sparkSession,
        lambda: desk_reports(
            file_sums, with_readable_count.where("readable = 2"), securities
        ),
        lambda: write_table(
            _skipped_desks(files, latest_files).hint("rebalance"), f"{folder}/skipped"
        ),
    )
    write_csv_per(report, f"{folder}/reports", "desk", ["rank_no"], split=True)
    return report
