"""Data quality checks and repairs for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.levels import MEASURE_COLUMNS, HISTORY_COLUMNS
from tierwatch.operators import history, profile, quality, sketches
from tierwatch.plans import repairs
from tierwatch.sinks.tables import write_table
from tierwatch.sources import securities
from tierwatch.sources.tables import Tables
from tierwatch.storage import resolve_output_folder, work_folder


def security_names(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the security list by code, keeping the name from the last line.

    The counts of lines and distinct names identify conflicting entries.
    """
    return securities.security_names(Tables(spark, folder).scan("security_list"))


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-check codes in the security list, snapshots and history, and return those not in all three.

    ``padded_match`` suggests a matching snapshot code in case a spreadsheet stripped the leading zeros.
    """
    tables = Tables(spark, folder)
    return quality.listing_gaps(
        tables.scan("security_list"),
        tables.scan("snapshot_rows"),
        tables.scan("history_rows"),
    )


def cell_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit how many raw string values parse as their expected numeric or date type.

    Returns one row per snapshot and history column, with counts of valid, blank and malformed cells and the
    most frequent malformed value.
    """
    snapshot_audit, history_audit = (
        quality.cell_parse_audit(
            Tables(spark, folder).scan(table),
            ["data_date", ordinal_col, *MEASURE_COLUMNS],
        ).select(F.lit(table).alias("table_name"), "*")
        for table, ordinal_col in (
            ("snapshot_rows", "level_no"),
            ("history_rows", "seq_no"),
        )
    )
    return snapshot_audit.unionByName(history_audit)


def bucket_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each holding label in history is parsed.

    Returns one row per label, with its kind, lower bound and level. A frequent ``unknown`` label means that the
    source has changed its label format.
    """
    tables = Tables(spark, folder)
    return quality.bucket_labels(
        tables.scan("history_rows"), tables.scan("holding_levels")
    )


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each stored distribution for completeness and internal consistency, and write the failed checks.

    Returns one row per security, date and failed check, with the size of the discrepancy.
    """
    tables = Tables(spark, folder)
    failed_checks = quality.snapshot_reconciliation(
        tables.snapshots().read(), tables.scan("holding_levels")
    )
    return write_table(failed_checks, work_folder(spark, "reconciliation"))


def source_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile snapshots with scraped history.

    Returns one row per level that differs or is missing from one source. Only securities and dates present in
    both sources are compared.
    """
    tables = Tables(spark, folder)
    return quality.source_disagreements(
        tables.snapshots().read(), tables.history(), tables.scan("holding_levels")
    )


def flag_over_100(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table flagging whether any tier percentage in each security's profile was capped at 100.

    This happens when conflicting rows were scraped for the same date. ``dates_over`` counts the affected dates.
    """
    uncapped = profile.reported_concentration(
        profile.dedupe_observations(Tables(spark, folder).history())
    )
    return write_table(profile.flag_over_100(uncapped), work_folder(spark, "flags"))


def flag_no_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each listed security has meaningful history to chart.

    ``status`` is ``no_data`` if it has no profile rows, ``all_zero`` if it never has large holders, and ``ok``
    otherwise.
    """
    tables = Tables(spark, folder)
    return profile.flag_no_signal(
        profile.history_profile(tables.history()), tables.securities()
    )


def history_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of the history rows that differ from their previously scraped version.

    Each row has the old and new values. Duplicates and formatting-only changes are excluded.
    """
    return history.history_revisions(Tables(spark, folder).scan("history_rows"))


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Split each security's history into contiguous date ranges (gaps and islands).

    Returns one row per range, with its length and the number of missing dates before it.
    """
    return history.history_coverage(Tables(spark, folder).keys("history_rows"))


def approx_history_coverage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute approximate distinct counts of securities and rows in history, by month and overall.

    Monthly sketches are persisted so that longer periods can be estimated without rescanning history. They are
    written to ``output``, or to a new folder whose path is logged.
    """
    summaries = sketches.monthly_summaries(Tables(spark, folder).history())
    periods = F.explode(F.array(F.date_format("month_start", "yyyy-MM"), F.lit("all")))
    return sketches.combine_summaries(
        write_table(summaries, resolve_output_folder(spark, "summaries", output)),
        periods,
    )


def repair_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot store of valid distributions, replacing invalid ones from history or the desks' files.

    Returns sixteen rows per security and date with their ``origin``, or a single ``quarantined`` row if no source
    has a valid copy. The store and quarantined data are written to ``output``, or to a folder whose path is logged.
    """
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, "repaired-snapshots", output)
    rows, files, levels = map(
        tables.scan, ("snapshot_rows", "archive_files", "holding_levels")
    )
    return repairs.repair_snapshots(rows, tables.history(), files, levels, path)


def repair_history_codes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a history store in which codes that lost their leading zeros are remapped to the correct security.

    Rows are remapped only if the snapshot totals identify exactly one security. Returns the store, with
    ``moved_from`` set on remapped rows. The store and match evidence are written to ``output``, or to a folder
    whose path is logged.
    """
    tables = Tables(spark, folder)
    path = resolve_output_folder(spark, "repaired-history", output)
    store = repairs.repair_history_codes(
        tables.history(), tables.snapshots().read(), path
    )
    return store.read().select(*HISTORY_COLUMNS, "moved_from")
