"""Update each desk's change report as its files arrive. A corrupt snapshot never overwrites a valid report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwatch.operators.concentration import SUMS_SCHEMA
from tierwatch.operators.joins import KeyBloomFilter
from tierwatch.operators.movers import WATCHLIST_SIZE
from tierwatch.plans.reports import desk_reports
from tierwatch.sinks.csv import write_csv_per
from tierwatch.sinks.partitioned import BucketedTable
from tierwatch.sources.files import file_desk, sum_tiers_by_file
from tierwatch.storage import materialize
from tierwatch.streaming.runner import StreamRun

_FILE_SUMS_SCHEMA = f"desk string, file_path string, modified_at timestamp, status string, {SUMS_SCHEMA}"
_DESK_STATUS_SCHEMA = "desk string, status string, bad_file string, curr_date date, prev_date date, securities bigint, watchlist string"


def get_desk_status_table(
    spark: SparkSession, path: str, buckets: int = BucketedTable.buckets
) -> BucketedTable:
    """Return the output table for ``stream_desk_reports``."""
    return BucketedTable(spark, path, _DESK_STATUS_SCHEMA, buckets, key="desk")


def _compute_desk_status(files: DataFrame) -> DataFrame:
    """Compute each desk's status by replaying its files in order of modification time.

    ``curr`` and ``prev`` are the two latest files as of the last time both were readable. The latest file is a
    running maximum. The second latest is a running maximum over the files superseded by a later date.
    """
    desk_window = Window.partitionBy("desk").orderBy("modified_at", "file_path")
    file = F.struct(
        F.col("data_date").alias("file_date"),
        "file_path",
        "modified_at",
        F.expr("status = 'ok' AS ok"),
    )
    superseded = F.expr(
        "IF(file.file_date <> before.file_date, least(file, before), NULL)"
    )
    return (
        files.withColumn("file", file)
        .withColumn("curr", F.max("file").over(desk_window))
        .withColumn("before", F.lag("curr").over(desk_window))
        .withColumns(
            {
                "prev": F.max(superseded).over(desk_window),
                "next_at": F.lead("modified_at").over(desk_window),
            }
        )
        .where("NOT next_at <=> modified_at")
        .groupBy("desk")
        .agg(
            F.expr(
                "max_by(struct(curr, prev), IF(curr.ok AND prev.ok, modified_at, NULL)) AS good"
            ),
            F.expr("max_by(struct(curr, prev), modified_at) AS now"),
        )
        .selectExpr(
            "desk",
            "CASE WHEN good IS NULL THEN 'none' WHEN good = now THEN 'current' ELSE 'held' END AS status",
            "get(filter(array(now.curr, now.prev), file -> NOT file.ok), 0).file_path AS bad_file",
            "good.*",
        )
    )


def _build_desk_summaries(desk_status: DataFrame, report: DataFrame) -> DataFrame:
    top_ranked = F.collect_list(
        F.when(F.col("rank_no") <= WATCHLIST_SIZE, F.struct("rank_no", "stock_id"))
    )
    watchlist = F.array_join(F.sort_array(top_ranked)["stock_id"], ",")
    report_stats = report.groupBy("desk").agg(
        F.count("*").alias("securities"), watchlist.alias("watchlist")
    )
    return desk_status.join(report_stats, "desk", "left").selectExpr(
        "desk",
        "status",
        "bad_file",
        "curr.file_date AS curr_date",
        "prev.file_date AS prev_date",
        "IF(curr IS NULL, NULL, zeroifnull(securities)) AS securities",
        "IF(curr IS NULL, NULL, coalesce(watchlist, '')) AS watchlist",
    )


def stream_desk_reports(
    files: DataFrame,
    securities: DataFrame | None,
    table: BucketedTable,
    reports_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Write each desk's latest valid report as CSV to ``reports_path`` and upsert its status row into ``table``.

    The status is ``current``, ``held`` while one of the two latest files is unreadable (named in ``bad_file``), or
    ``none``. Files are ordered by modification time, so arrival order and duplicates do not affect the result.
    Each file is stored as its tier sums, and a batch republishes only the desks it contains. An empty report
    contains only the desk name.
    """
    sums_table = BucketedTable(
        table.spark, f"{run.folder}/sums", _FILE_SUMS_SCHEMA, table.buckets, key="desk"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_sums = materialize(
            sum_tiers_by_file(batch, once_each=True).select("*", file_desk())
        )
        sums_table.replace_batch(batch_sums, batch_id)
        sums = sums_table.read(sums_table.buckets_of(batch_sums))
        desk_files = sums.where("stock_id IS NULL").join(
            batch_sums.select("desk").distinct(), "desk", "left_semi"
        )
        desk_status = materialize(_compute_desk_status(desk_files.distinct()))
        selected_files = desk_status.where("curr IS NOT NULL").selectExpr(
            "desk", "inline(array(curr, prev))"
        )
        candidate_sums = KeyBloomFilter(selected_files.select("file_path")).possible(
            sums.drop("desk"), "file_path"
        )
        report = desk_reports(candidate_sums.distinct(), selected_files, securities)
        summaries = materialize(_build_desk_summaries(desk_status, report))
        csv_rows = report.unionByName(
            summaries.where("securities = 0").select("desk"), allowMissingColumns=True
        )
        write_csv_per(
            csv_rows, reports_path, "desk", ["rank_no"], split=True, keep_others=True
        )
        table.upsert(summaries)

    return run.start(files, process_batch)
