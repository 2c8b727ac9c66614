"""Command-line interface: ``python -m tierwatch <command>``. Each command prints the first rows of its result."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierwatch.levels import TIERS
from tierwatch.operators import movers
from tierwatch.operators.history import compact_history
from tierwatch.plans import history, lookups, profiles, reports, snapshots, weekly
from tierwatch.queries import catalog
from tierwatch.session import build_session
from tierwatch.sinks.stores import history_store, snapshot_store
from tierwatch.sinks.tables import write_table
from tierwatch.sources.feed import scan_feed
from tierwatch.sources.files import HISTORY_PREFIX, scan_folder
from tierwatch.sources.securities import scan_securities
from tierwatch.sources.stored import scan_history, scan_snapshots
from tierwatch.sources.tables import SCHEMAS, stream_table
from tierwatch.streaming import desks
from tierwatch.streaming.history import stream_history
from tierwatch.streaming.runner import StreamRun

_OPTIONS = {
    "--feed": {
        "required": True,
        "help": "landed feed files: a CSV file, folder or glob",
    },
    "--pages": {"required": True, "help": "fetched pages, as Parquet"},
    "--files": {
        "required": True,
        "help": "landed desk files, as Parquet of file_path, modified_at and file_bytes",
    },
    "--snapshots": {
        "required": True,
        "help": "snapshot store; to read, also *.parquet of text or CSV files",
    },
    "--history": {
        "required": True,
        "help": "history store; to read, also *.parquet of text or CSV files",
    },
    "--source": {
        "required": True,
        "help": "*.parquet of text, or a folder or glob of CSV files",
    },
    "--securities": {
        "help": "CSV list of codes and names; without it all securities are kept"
    },
    "--report": {"help": "folder of a published change report"},
    "--out": {"required": True, "help": "folder to write to"},
    "--save": {"help": "also write the whole result to this folder"},
    "--output": {
        "help": "folder for the model, sketches or repaired store that the query keeps"
    },
    "--prefix": {
        "default": HISTORY_PREFIX,
        "help": "history files are named <prefix>_<code>_history.csv",
    },
    "--tier": {
        "nargs": 2,
        "type": int,
        "action": "append",
        "metavar": ("LOTS", "LEVEL"),
        "help": "a tier to show",
    },
    "--min-level": {
        "type": int,
        "default": 12,
        "help": "lowest level of a large holder",
    },
    "--top-n": {"type": int, "default": 10, "help": "number of securities to list"},
    "--full": {
        "action": "store_true",
        "help": "load all offered dates again, not only the missing ones",
    },
    "--every": {
        "help": "keep running and look for input this often, such as '10 minutes'"
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first date to take, as yyyy-mm-dd",
    },
    "codes": {"nargs": "*", "help": "security codes"},
    "folder": {"help": "folder to read"},
    "name": {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def _read_securities(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return scan_securities(spark, args.securities) if args.securities else None


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge landed feed files into the snapshot store, and write rejected lines to --out."""
    store = snapshot_store(spark, args.snapshots)
    existing_dates = store.dates()
    return snapshots.describe_dates(
        store,
        existing_dates,
        snapshots.ingest_feed(scan_feed(spark, args.feed), store, args.out),
    )


def _run_load_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load existing snapshots into the snapshot store."""
    return snapshots.load_snapshots(
        scan_snapshots(spark, args.source).read(), args.snapshots
    ).read()


def _run_load_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge existing history for the given codes (default: all securities) into the history store."""
    return history.load_history(
        scan_history(spark, args.source, args.prefix, args.codes or None), args.history
    ).read()


def _run_trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the weekly trend in large-holder ownership."""
    return profiles.trend_requested(
        scan_snapshots(spark, args.snapshots),
        args.codes or None,
        dict(args.tier or TIERS),
    )


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the change report for the two latest snapshots."""
    source = scan_snapshots(spark, args.snapshots)
    return movers.format_for_display(
        reports.publish_change_report(source, _read_securities(spark, args), args.out)
    )


def _run_desk_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a change report for each subfolder of snapshot files."""
    return reports.publish_desk_reports(
        scan_folder(spark, args.folder), _read_securities(spark, args), args.out
    )


def _run_watch_desks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each desk's report in --out with the files that have landed since the last run."""
    files_df = stream_table(spark, "archive_files", args.files)
    status_table = desks.get_desk_status_table(spark, f"{args.out}/standing")
    run = StreamRun(args.out, args.every)
    desks.stream_desk_reports(
        files_df,
        _read_securities(spark, args),
        status_table,
        f"{args.out}/reports",
        run,
    ).awaitTermination()
    return status_table.read()


def _run_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the given codes in each desk's files, and write the list of files that fail to load to --out."""
    codes = reports.resolve_codes(spark, args.codes, args.report)
    return lookups.lookup_in_folders(
        scan_folder(spark, args.folder, codes), codes, args.out
    )


def _run_top_movers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the largest ownership gains at or above --min-level."""
    return reports.find_top_movers(
        spark, args.snapshots, _read_securities(spark, args), args.min_level, args.top_n
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh history for the given codes ('all' uses the report's watchlist), and list the remaining gaps."""
    pages_df = spark.read.schema(SCHEMAS["result_pages"]).parquet(args.pages)
    codes = reports.resolve_codes(spark, args.codes, args.report)
    return history.refresh_history(
        codes, pages_df, history_store(spark, args.history), not args.full
    ).unfilled


def _run_stream_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge all pages that have landed since the last run into the history store, keeping state in --out."""
    store = history_store(spark, args.history)
    pages_df = stream_table(spark, "result_pages", args.pages)
    stream_history(
        pages_df, store, f"{args.out}/empty_pages", StreamRun(args.out, args.every)
    ).awaitTermination()
    return store.read()


def _run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files that refreshes have added to the history store."""
    store = history_store(spark, args.history)
    store.compact(day for day in store.dates() if day >= args.since)
    return store.read()


def _run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a profile for each given code ('all' uses the report's watchlist)."""
    read_history = partial(scan_history, spark, args.history, args.prefix)
    return profiles.write_profiles(
        profiles.profile_requested(spark, args.codes, read_history, args.report),
        args.out,
    )


def _run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export history as one CSV file per security."""
    return history.export_history(
        compact_history(scan_history(spark, args.history, args.prefix)), args.out
    )


def _run_week(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, report, refresh and profile in one job. Rerun with the same --out to resume."""
    pages_df = spark.read.schema(SCHEMAS["result_pages"]).parquet(args.pages)
    stores = snapshot_store(spark, args.snapshots), history_store(spark, args.history)
    return weekly.run_week(
        scan_feed(spark, args.feed),
        pages_df,
        _read_securities(spark, args),
        *stores,
        args.out,
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    query = catalog()[args.name]
    if args.output and "output" not in signature(query).parameters:
        raise ValueError(
            f"{args.name} keeps no model or store; use --save for its rows"
        )
    return query(spark, args.folder, **({"output": args.output} if args.output else {}))


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], DataFrame], str]] = {
    "ingest": (_run_ingest, "--feed --snapshots --out"),
    "load-snapshots": (_run_load_snapshots, "--source --snapshots"),
    "load-history": (_run_load_history, "codes --source --history --prefix"),
    "trend": (_run_trend, "codes --snapshots --tier"),
    "report": (_run_report, "--snapshots --securities --out"),
    "desk-reports": (_run_desk_reports, "folder --securities --out"),
    "watch-desks": (_run_watch_desks, "--files --securities --out --every"),
    "lookup": (_run_lookup, "folder codes --report --out"),
    "top-movers": (_run_top_movers, "--snapshots --securities --min-level --top-n"),
    "refresh": (_run_refresh, "codes --pages --history --report --full"),
    "stream-history": (_run_stream_history, "--pages --history --out --every"),
    "compact": (_run_compact, "--history --since"),
    "profile": (_run_profile, "codes --history --prefix --report --out"),
    "export": (_run_export, "--history --prefix --out"),
    "week": (_run_week, "--feed --pages --securities --snapshots --history --out"),
    "query": (_run_query, "name folder --output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(
        prog="tierwatch",
        description="Who owns listed securities, and how that changes.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in [*options.split(), "--save"]:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=20, help="number of rows to print"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tierwatch").setLevel(logging.INFO)
    try:
        result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
        (write_table(result_df, args.save) if args.save else result_df).show(
            args.rows, truncate=40
        )
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.error(str(error))
