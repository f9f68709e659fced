"""Load, refine and analyse a feed of seismic events.

A load exits with status 1 if any of its windows was not fully ingested. The remaining windows are still loaded.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from tremorline.named_queries import discover_named_queries
from tremorline.operators.flatten import flatten_features
from tremorline.operators.geocode import Gazetteer
from tremorline.operators.windows import single_day_windows
from tremorline.plans import backfill, daily, folder_loads, gold, serving, silver
from tremorline.plans.lake import Lake
from tremorline.reports.dashboard import build_dashboard
from tremorline.revisions.current import sync_revisions
from tremorline.schemas import FEED_FEATURES_SCHEMA, PLACES_SCHEMA, RESPONSES_SCHEMA
from tremorline.scratch import discarding_steps
from tremorline.session import build_session
from tremorline.settings import (
    DATA_FILE_SUFFIX,
    GOLD_VIEW,
    LOOKBACK_DAYS,
    REPORT_START,
    REQUEST_LIMIT,
    SEED_DATE,
)
from tremorline.sources.feeds import ArchivedFeed, RecordedFeed
from tremorline.sources.http_feed import HttpFeed
from tremorline.sources.landing import LandingArea
from tremorline.streaming.ingest import ingest_stream

_ONE_DAY = timedelta(days=1)


class IncompleteLoadError(Exception):
    """Raised after a load finishes if some windows could not be fully fetched from the feed."""


def _lake(args: argparse.Namespace) -> Lake:
    spark = build_session()
    existing_silver_df = (
        spark.read.table(args.existing_silver) if args.existing_silver else None
    )
    return Lake(
        spark,
        args.lake,
        existing_silver_df,
        args.silver_table,
        args.gold_table,
        args.view,
    )


def _landing(lake: Lake, args: argparse.Namespace) -> LandingArea:
    return LandingArea(lake.spark, args.landing, args.suffix)


def _gazetteer(lake: Lake, args: argparse.Namespace) -> Gazetteer:
    return Gazetteer(lake.spark.read.schema(PLACES_SCHEMA).parquet(args.places))


def _create_feed(
    lake: Lake, args: argparse.Namespace
) -> HttpFeed | ArchivedFeed | RecordedFeed:
    if args.endpoint:
        return HttpFeed(lake.spark, args.endpoint)
    if args.archive:
        return ArchivedFeed(
            lake.spark.read.schema(FEED_FEATURES_SCHEMA).parquet(args.archive)
        )
    return RecordedFeed(
        lake.spark.read.schema(RESPONSES_SCHEMA).parquet(args.responses)
    )


def _require_complete_windows(lake: Lake, windows_df: DataFrame) -> None:
    incomplete_count, earliest_start = (
        lake.bronze.lacking(windows_df)
        .selectExpr("count(*)", "min(window_start)")
        .first()
    )
    if incomplete_count:
        failures_path = lake.bronze.failures.root
        raise IncompleteLoadError(
            f"{incomplete_count} window(s) did not land whole, the first on {earliest_start}. See {failures_path}."
        )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _daily(args: argparse.Namespace) -> None:
    """Load the day before the run date into bronze and silver, then the lookback window of silver into gold."""
    lake = _lake(args)
    daily.run_daily(
        lake,
        _create_feed(lake, args),
        _gazetteer(lake, args),
        args.run_date,
        args.lookback_days,
    )
    _require_complete_windows(
        lake, single_day_windows(lake.spark, args.run_date - _ONE_DAY, args.run_date)
    )


def _catch_up(args: argparse.Namespace) -> None:
    """Run, in order, the daily loads up to the run date that are unfinished or are missing bronze data."""
    lake = _lake(args)
    daily.catch_up(
        lake,
        _create_feed(lake, args),
        _gazetteer(lake, args),
        args.first,
        args.run_date,
        args.lookback_days,
    )
    _require_complete_windows(
        lake, single_day_windows(lake.spark, args.first - _ONE_DAY, args.run_date)
    )


def _backfill(args: argparse.Namespace) -> None:
    """Backfill from the seed date to the earliest stored day, then load all of silver into gold."""
    lake = _lake(args)
    backfill.run_backfill(
        lake,
        _create_feed(lake, args),
        _gazetteer(lake, args),
        args.run_date,
        args.seed,
        args.limit,
    )
    _require_complete_windows(lake, lake.planned_windows.read())


def _bronze(args: argparse.Namespace) -> None:
    """Ingest one window into bronze, overwriting any data stored under its start date."""
    lake = _lake(args)
    window_df = lake.spark.createDataFrame(
        [(args.start_date, args.end_date)], lake.planned_windows.schema
    )
    _create_feed(lake, args).land(window_df, lake.bronze)
    _require_complete_windows(lake, window_df)


def _bronze_history(args: argparse.Namespace) -> None:
    """Backfill bronze from the seed date to the earliest stored day."""
    lake = _lake(args)
    _require_complete_windows(
        lake,
        backfill.backfill_bronze(
            lake, _create_feed(lake, args), args.run_date, args.seed, args.limit
        ),
    )


def _silver(args: argparse.Namespace) -> None:
    """Insert new events from bronze, or from the collectors' landing folders, into silver."""
    lake = _lake(args)
    if args.landing and args.start_date:
        silver.load_landed_day(lake, _landing(lake, args), args.start_date)
    elif args.landing:
        silver.load_landed_history(lake, _landing(lake, args))
    elif args.start_date:
        silver.load_bronze_day(lake, args.start_date)
    else:
        silver.load_bronze_history(lake)


def _folder(args: argparse.Namespace) -> None:
    """Load yesterday's files, or all files, from a landing folder into silver and gold."""
    lake = _lake(args)
    inputs = (lake, _landing(lake, args), _gazetteer(lake, args), args.run_date)
    if args.all:
        folder_loads.run_folder_history(*inputs)
    else:
        folder_loads.run_folder_daily(*inputs, args.lookback_days)


def _gold(args: argparse.Namespace) -> None:
    """Enrich recent or all silver events with country and significance class, and insert the new ones into gold."""
    lake = _lake(args)
    if args.all:
        gold.load_all_gold(lake, _gazetteer(lake, args), args.run_date)
    else:
        gold.load_recent_gold(
            lake, _gazetteer(lake, args), args.run_date, args.lookback_days
        )
    lake.publish()


def _ingest(args: argparse.Namespace) -> None:
    """Stream the files that have landed since the last run into silver and gold."""
    lake = _lake(args)
    ingest_stream(lake, _landing(lake, args), _gazetteer(lake, args))


def _repair(args: argparse.Namespace) -> None:
    """Rewrite silver, removing duplicate and null ids."""
    silver.repair_silver(_lake(args))


def _revise(args: argparse.Namespace) -> None:
    """Sync silver and gold with a feed export, applying its new events, revisions and deletions."""
    lake = _lake(args)
    features_df = lake.spark.read.schema(FEED_FEATURES_SCHEMA).parquet(args.archive)
    sync_revisions(
        lake,
        flatten_features(features_df, "properties.status"),
        _gazetteer(lake, args),
        args.run_date,
    )


def _serve(args: argparse.Namespace) -> None:
    """Refresh the gold snapshot and its calendar tables, and register catalog views for gold and the snapshot."""
    lake = _lake(args)
    model = serving.ImportedModel(lake.spark, f"{lake.root}/model")
    model.reload(lake.gold.read())
    lake.publish()
    serving.create_gold_view(model.snapshot, f"{args.view}_snapshot", temporary=False)


def _report(args: argparse.Namespace) -> None:
    """Report the event count and maximum magnitude, overall and by country and significance class."""
    dashboard_df = build_dashboard(
        _lake(args).gold.read(), args.since, args.until, args.classes
    )
    _write_or_show(
        dashboard_df.orderBy("visual", "event_count", ascending=[True, False]), args
    )


def _query(args: argparse.Namespace) -> None:
    """Run a named query over a dataset."""
    _write_or_show(
        discover_named_queries()[args.name](build_session(), args.data), args
    )


def _list(_: argparse.Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query in sorted(discover_named_queries().items()):
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    options = {
        "--lake": {"required": True, "help": "root folder of the tables"},
        "--existing-silver": {
            "metavar": "TABLE",
            "help": "catalog table that silver starts out as; it is only read",
        },
        "--silver-table": {
            "metavar": "TABLE",
            "help": "catalog table to append silver to; created if absent",
        },
        "--gold-table": {"metavar": "TABLE", "help": "the same for gold"},
        "--view": {
            "default": GOLD_VIEW,
            "help": "catalog view of a gold that is no such table; default: %(default)s",
        },
        "--places": {
            "required": True,
            "help": "Parquet gazetteer with place_id, latitude, longitude and cc",
        },
        "--endpoint": {"metavar": "URL", "help": "the remote feed"},
        "--archive": {"help": "a bulk export of the feed, as Parquet"},
        "--responses": {"help": "answers that collectors have recorded, as Parquet"},
        "--landing": {"help": "folder of JSON files, or of the collectors' folders"},
        "--suffix": {
            "default": DATA_FILE_SUFFIX,
            "help": "ending of their data files; default: %(default)s",
        },
        "--run-date": {
            **date_kwargs,
            "default": datetime.now(UTC).date(),
            "help": "default: today in UTC",
        },
        "--lookback-days": {
            "type": int,
            "default": LOOKBACK_DAYS,
            "help": "default: %(default)s",
        },
        "--seed": {
            **date_kwargs,
            "default": SEED_DATE,
            "help": "first day to load; default: %(default)s",
        },
        "--limit": {
            "type": int,
            "default": REQUEST_LIMIT,
            "help": "a window holds fewer features than this",
        },
        "--output": {
            "help": "new folder to write the result to, instead of showing it"
        },
        "--show": {
            "type": int,
            "default": 50,
            "metavar": "ROWS",
            "help": "default: %(default)s",
        },
    }
    parser = argparse.ArgumentParser(prog="tremorline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *flags: str, one_of: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, silver_table=None, gold_table=None)
        for flag in flags:
            command.add_argument(flag, **options[flag])
        if one_of:
            exclusive_group = command.add_mutually_exclusive_group(required=True)
            for flag in one_of:
                exclusive_group.add_argument(flag, **options[flag])
        return command

    # Commands that rewrite a layer only accept path-based tables, so a catalog table is never overwritten.
    folder_flags = ("--lake", "--existing-silver", "--view")
    output_flags = ("--output", "--show")
    lake_flags = (*folder_flags, "--silver-table", "--gold-table")
    incremental_flags = ("--places", "--run-date", "--lookback-days")
    backfill_flags = ("--run-date", "--seed", "--limit")
    countable_feed_flags = ("--endpoint", "--archive")
    feed_flags = (*countable_feed_flags, "--responses")

    add_command("daily", _daily, *lake_flags, *incremental_flags, one_of=feed_flags)
    command = add_command(
        "catch-up", _catch_up, *lake_flags, *incremental_flags, one_of=feed_flags
    )
    command.add_argument(
        "--first", **date_kwargs, required=True, help="the earliest run date"
    )
    add_command(
        "backfill",
        _backfill,
        *lake_flags,
        "--places",
        *backfill_flags,
        one_of=countable_feed_flags,
    )
    command = add_command("bronze", _bronze, *lake_flags, one_of=feed_flags)
    command.add_argument("--start-date", **date_kwargs, required=True, help="included")
    command.add_argument("--end-date", **date_kwargs, required=True, help="excluded")
    add_command(
        "bronze-history",
        _bronze_history,
        *lake_flags,
        *backfill_flags,
        one_of=countable_feed_flags,
    )
    command = add_command("silver", _silver, *lake_flags, "--landing", "--suffix")
    command.add_argument(
        "--start-date",
        **date_kwargs,
        help="load only the windows that start on this day",
    )
    command = add_command("gold", _gold, *lake_flags, *incremental_flags)
    command.add_argument("--all", action="store_true", help="take all of silver")
    add_command(
        "ingest", _ingest, *lake_flags, "--places", "--suffix", one_of=["--landing"]
    )
    command = add_command(
        "folder",
        _folder,
        *lake_flags,
        *incremental_flags,
        "--suffix",
        one_of=["--landing"],
    )
    command.add_argument(
        "--all", action="store_true", help="take all files and all of silver"
    )
    add_command("repair", _repair, *folder_flags)
    add_command(
        "revise", _revise, *folder_flags, "--places", "--run-date", one_of=["--archive"]
    )
    add_command("serve", _serve, *lake_flags)
    command = add_command("report", _report, *lake_flags, *output_flags)
    command.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=REPORT_START,
        help="default: %(default)s UTC",
    )
    command.add_argument(
        "--until", type=datetime.fromisoformat, help="included; default: no bound"
    )
    command.add_argument("--classes", nargs="+", choices=("Low", "Moderate", "High"))
    command = add_command("query", _query, *output_flags)
    command.add_argument(
        "name",
        choices=discover_named_queries(),
        metavar="NAME",
        help="see the command list",
    )
    command.add_argument(
        "--data",
        required=True,
        help="folder that holds each input table as <name>.parquet",
    )
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        with discarding_steps():
            args.run(args)
    except IncompleteLoadError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
