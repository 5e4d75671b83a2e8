"""CLI for daily and streaming runs, lake and database maintenance, and ad hoc queries."""

import argparse
import datetime as dt
import importlib
import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatterlake.bronze import batches
from chatterlake.bronze.hn import read_hn_items
from chatterlake.bronze.x import read_x_rows
from chatterlake.functions.times import yesterday
from chatterlake.gold import export, tables
from chatterlake.plans.backfill import backfill
from chatterlake.plans.daily import Sources, run_day
from chatterlake.plans.journal import Run
from chatterlake.plans.restatement import restate
from chatterlake.session import build_session
from chatterlake.silver.compaction import TARGET_BYTES, compact_lake
from chatterlake.silver.legacy import import_lake
from chatterlake.sources.chunk_files import read_deliveries, read_manifests
from chatterlake.sources.csv_files import DropFolder
from chatterlake.sources.database import Database
from chatterlake.sources.hn_api import PUBLIC_URL, HnApi
from chatterlake.sources.lake import Lake
from chatterlake.streaming.live_lake import follow_landing_folder

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "audits",
    "analytics",
    "learning",
    "streaming",
)

# Read credentials from environment variables to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "CHATTERLAKE_DB_USER",
    "password": "CHATTERLAKE_DB_PASSWORD",
}


def discover_queries() -> dict[str, Query]:
    """Return all snapshot query functions, keyed by name."""
    modules = [
        importlib.import_module(f"chatterlake.{name}.queries")
        for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatterlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_cmd = add_command("daily", _daily)
    backfill_cmd = add_command("backfill", _backfill)
    export_cmd = add_command("export", _export)
    query_cmd = add_command("query", _query)
    chunks_cmd = add_command("chunks", _chunks)
    stale_cmd = add_command("stale", _stale)
    restate_cmd = add_command("restate", _restate)
    import_cmd = add_command("import", _import)
    stream_cmd = add_command("stream", _stream)
    prune_cmd = add_command("prune", _prune)
    compact_cmd = add_command("compact", _compact)
    recover_cmd = add_command("recover", _recover)
    list_cmd = add_command("list", _list)
    for subparser in set(commands.choices.values()) - {query_cmd, list_cmd}:
        subparser.add_argument("--lake", required=True, help="the lake's root folder")
    for subparser in (daily_cmd, export_cmd, stale_cmd, prune_cmd):
        subparser.add_argument(
            "--jdbc-url", required=True, help="the database for dashboards"
        )
    for subparser in (daily_cmd, backfill_cmd, chunks_cmd, stream_cmd):
        subparser.add_argument(
            "--hn-api", default=PUBLIC_URL, help="the HN API's base URL"
        )
    daily_cmd.add_argument(
        "--drop-folder", required=True, help="the folder with the X CSV files"
    )
    daily_cmd.add_argument(
        "--x-file", action="append", help="load only this file; may be repeated"
    )
    daily_cmd.add_argument(
        "--day", type=dt.date.fromisoformat, help="default: yesterday in UTC"
    )
    backfill_cmd.add_argument("first_day", type=dt.date.fromisoformat)
    backfill_cmd.add_argument("last_day", type=dt.date.fromisoformat)
    for subparser in (chunks_cmd, stream_cmd):
        subparser.add_argument(
            "folder", help="the folder to which chunk files are delivered"
        )
    stream_cmd.add_argument(
        "--day", type=dt.date.fromisoformat, help="date of the tables about users"
    )
    stream_cmd.add_argument(
        "--every", help="such as '1 minute'; default: catch up once and end"
    )
    compact_cmd.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="size of a file"
    )
    restate_cmd.add_argument("items", help="a Parquet table of fetched HN items")
    import_cmd.add_argument("old_lake", help="the root folder of the lake to read")
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("snapshot", help="a folder of Parquet extracts")
    for subparser in (query_cmd, stale_cmd):
        subparser.add_argument(
            "--output", help="a new Parquet folder; default: show some rows"
        )
    return parser


def _get_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, credentials)


def _daily(args: argparse.Namespace) -> None:
    """Run the pipeline for one day, or resume the unfinished run."""
    spark = build_session()
    api = HnApi(spark, args.hn_api)
    lake = Lake(spark, args.lake)
    run = Run.open(lake, args.day)
    lookup_profiles = partial(
        api.lookup_profiles, journal=lake.lookups(f"run={run.number}")
    )
    sources = Sources(
        api, lookup_profiles, DropFolder(spark, args.drop_folder, args.x_file)
    )
    counts = run_day(sources, lake, _get_database(spark, args.jdbc_url), run.day)
    counts.orderBy("stage", "measure").show(100, truncate=False)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill the silver and gold tables for a range of already ingested days."""
    spark = build_session()
    lake = Lake(spark, args.lake)
    first_day = args.first_day
    last_day = args.last_day
    days = [
        first_day + dt.timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    hn_items = read_hn_items(lake, *days)
    x_rows = read_x_rows(lake, *days)
    _print_counts(
        backfill(lake, hn_items, x_rows, HnApi(spark, args.hn_api).lookup_profiles)
    )


def _chunks(args: argparse.Namespace) -> None:
    """Compact delivered chunk files and load the complete batches."""
    spark = build_session()
    lake = Lake(spark, args.lake)
    lookup_profiles = HnApi(spark, args.hn_api).lookup_profiles
    manifests = read_manifests(spark, args.folder)
    deliveries = read_deliveries(spark, args.folder)
    report = batches.compact(lake, manifests, deliveries)
    report.groupBy("status").count().show()
    _print_counts(
        backfill(lake, *batches.read_compacted_by_source(lake, report), lookup_profiles)
    )


def _stream(args: argparse.Namespace) -> None:
    """Stream chunk files into all layers of the lake as they arrive."""
    spark = build_session()
    lake = Lake(spark, args.lake)
    lookup_profiles = HnApi(spark, args.hn_api).lookup_profiles
    load_manifests = partial(read_manifests, spark, args.folder)
    day = args.day or yesterday()
    trigger = {"processingTime": args.every} if args.every else {}
    follow_landing_folder(
        args.folder, load_manifests, lookup_profiles, lake, day, **trigger
    ).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the posts and users tables."""
    report = compact_lake(Lake(build_session(), args.lake), args.target_bytes)
    report.groupBy("table_name").sum("files_before", "files_after").show()


def _recover(args: argparse.Namespace) -> None:
    """Finish file swaps left pending by interrupted jobs so their tables are readable again."""
    for table in Lake(build_session(), args.lake).recover():
        print(f"recovered {table}")


def _print_counts(row_counts: Mapping[str, int]) -> None:
    for table, count in row_counts.items():
        print(f"{table}: {count} rows")


def _export(args: argparse.Namespace) -> None:
    """Upsert all gold tables into the database."""
    spark = build_session()
    database = _get_database(spark, args.jdbc_url)
    outcomes = export.export_gold(Lake(spark, args.lake), database)
    export.report(spark, database, outcomes).show(truncate=80)
    export.require_success(outcomes)


def _stale(args: argparse.Namespace) -> None:
    """List database rows whose keys no longer exist in the gold tables."""
    spark = build_session()
    stale_rows = export.stale_rows(
        Lake(spark, args.lake), _get_database(spark, args.jdbc_url)
    )
    _write_or_show(tables.build_overview(stale_rows), args.output)


def _prune(args: argparse.Namespace) -> None:
    """Delete database rows whose keys no longer exist in the gold tables."""
    spark = build_session()
    database = _get_database(spark, args.jdbc_url)
    outcomes = export.prune_stale_rows(Lake(spark, args.lake), database)
    export.report(spark, database, outcomes).show(truncate=80)
    export.require_success(outcomes)


def _restate(args: argparse.Namespace) -> None:
    """Apply HN item deletions and score updates to the posts and gold tables."""
    spark = build_session()
    _print_counts(
        {"corrected": restate(Lake(spark, args.lake), spark.read.parquet(args.items))}
    )


def _import(args: argparse.Namespace) -> None:
    """Import posts and users from a legacy lake written by single-node jobs."""
    _print_counts(import_lake(args.old_lake, Lake(build_session(), args.lake)))


def _query(args: argparse.Namespace) -> None:
    """Run one query on a snapshot folder."""
    _write_or_show(
        discover_queries()[args.name](build_session(), args.snapshot), args.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _list(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")
