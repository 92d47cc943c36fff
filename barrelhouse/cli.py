"""Command-line interface. See ``python -m barrelhouse --help`` for usage."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from barrelhouse.feeds import FEEDS, PATH_PATTERN, SPANISH_HEADERS, Feed
from barrelhouse.operators.manifest import (
    LEASE_MINUTES,
    audit_manifest,
    get_pending_files,
)
from barrelhouse.operators.marts import SUMS
from barrelhouse.plans import layers, maintenance
from barrelhouse.plans.catch_up import rebuild_changed
from barrelhouse.plans.incremental import refresh_monthly_mart
from barrelhouse.plans.ingest import LoadOptions, ingest
from barrelhouse.plans.intake import BadRows
from barrelhouse.plans.quality import check_lake, reconcile_landing, reconcile_marts
from barrelhouse.runs import Run
from barrelhouse.session import build_session
from barrelhouse.sources.extract import Extract
from barrelhouse.sources.lake import Lake
from barrelhouse.sources.landing import FolderLanding
from barrelhouse.sources.layout import GRAINS
from barrelhouse.streaming.batches import await_all
from barrelhouse.streaming.ingest import stream_ingest

Arguments = argparse.Namespace

_SHOWN_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barrelhouse").setLevel(logging.INFO)
    lake = Lake(build_session(), arguments.lake, arguments.grain, arguments.buckets)
    return (
        arguments.command(
            lake, Run.start(arguments.run_id, arguments.run_time), arguments
        )
        or 0
    )


def _run(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Load pending files, then rebuild all silver tables and marts."""
    if arguments.incremental:
        _load(lake, run, arguments)
        rebuild_changed(lake)
    else:
        landing = _build_landing(lake, arguments)
        layers.landing_to_marts(
            lake, landing, run, _select_feeds(arguments), _build_load_options(arguments)
        )


def _load(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Load pending files into bronze."""
    ingest(
        lake,
        _build_landing(lake, arguments),
        run,
        _select_feeds(arguments),
        _build_load_options(arguments),
    )


def _due(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Show pending file counts by feed and reason."""
    pending_df = get_pending_files(
        lake.manifest().read(), _listing(lake, arguments), run.at
    )
    pending_df.groupBy("domain", "reason").count().orderBy("domain", "reason").show(
        truncate=False
    )


def _stream(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Stream new files into bronze, bypassing the manifest."""
    landing = _build_landing(lake, arguments)
    streams = []
    for feed in _select_feeds(arguments):
        checkpoint = lake.checkpoint(f"{feed.domain}_files")
        streams.append(
            stream_ingest(
                lake, feed, landing, checkpoint, arguments.interval, arguments.bad_rows
            )
        )
    await_all(streams)


def _rebuild(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Rebuild the silver tables, dimensions and marts from bronze."""
    if arguments.curated:
        layers.build_curated_unified(lake, lake.catalog().read())
    else:
        layers.build_silver(lake)
        layers.build_dimensions(lake)
    layers.build_marts(lake, arguments.curated)


def _refresh(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Incrementally refresh the monthly mart with rows ingested since a timestamp."""
    refresh_monthly_mart(lake, arguments.since)


def _catalog(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Overwrite the field catalog from CSV files."""
    layers.load_catalog(lake, arguments.paths, SPANISH_HEADERS)


def _check(lake: Lake, run: Run, arguments: Arguments) -> int:
    """Run all data quality checks and exit with code 1 if any fail."""
    result = check_lake(lake, run, freshness=arguments.freshness)
    result.report.orderBy("passed", "table_name", "check_name").show(
        _SHOWN_ROWS, truncate=False
    )
    return 0 if result.passed else 1


def _reconcile(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Reconcile the landing directory with bronze, and bronze with the marts."""
    landing = FolderLanding(
        lake.spark, arguments.landing, SPANISH_HEADERS, checksums=False
    )
    reconcile_landing(lake, landing, _select_feeds(arguments)).show(truncate=False)
    mismatches_df = reconcile_marts(lake).filter(
        "NOT (silver_sum = daily_sum AND daily_sum = monthly_sum AND monthly_sum = annual_sum)"
    )
    mismatches_df.orderBy("year", "measure").show(
        len(SUMS) * date.max.year, truncate=False
    )


def _report(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Run a read-only query against the lake and write the result to the gold layer."""
    table = lake.table("gold", f"reports/{arguments.query.__name__}")
    table.replace(arguments.query(lake.spark, lake.root))
    table.read().show()


def _sql(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Run a SQL query against the lake's views and show the first rows."""
    lake.publish_views()
    lake.spark.sql(arguments.statement).show(_SHOWN_ROWS, truncate=False)


def _inventory(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Write a landing file inventory with recomputed checksums for the drift report."""
    landing = FolderLanding(lake.spark, arguments.landing)
    lake.inventory().replace(landing.inventory(_select_feeds(arguments)))


def _status(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Show counts of files, loaded rows and expired claims by feed and status."""
    audit_df = audit_manifest(lake.manifest().read(), run.at)
    audit_df.orderBy("domain", "status").show(_SHOWN_ROWS, truncate=False)


def _replay(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Mark files with rows in a date range for reprocessing on the next load."""
    inventory_df = _listing(lake, arguments)
    maintenance.replay_dates(
        lake, inventory_df, arguments.first_day, arguments.last_day
    )


def _recover(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Commit expired claims from interrupted runs using the rows already written."""
    maintenance.commit_expired_claims(lake, run.at)


def _purge(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Delete superseded rows from bronze, keeping the latest load of each file."""
    for feed in FEEDS:
        maintenance.purge_superseded(lake, feed)


def _compact(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Compact the directories appended to the bronze tables and the run log."""
    for table in (*map(lake.bronze, FEEDS), lake.run_log()):
        table.compact()


def _attach(lake: Lake, run: Run, arguments: Arguments) -> None:
    """Initialize a lake from an exported manifest, run log and bronze tables without copying."""
    Extract(lake.spark, arguments.extract).attach_to(lake)


def _build_landing(lake: Lake, arguments: Arguments) -> FolderLanding:
    return FolderLanding(
        lake.spark, arguments.landing, SPANISH_HEADERS, not arguments.no_checksums
    )


def _listing(lake: Lake, arguments: Arguments) -> DataFrame:
    landing = FolderLanding(lake.spark, arguments.landing, checksums=False)
    return landing.inventory(_select_feeds(arguments))


def _select_feeds(arguments: Arguments) -> list[Feed]:
    return [
        feed.located_at(arguments.path_pattern)
        for feed in FEEDS
        if arguments.feed in (None, feed.domain)
    ]


def _build_load_options(arguments: Arguments) -> LoadOptions:
    return LoadOptions(
        replace_reloads=arguments.replace_reloads,
        full_refresh=arguments.full_refresh,
        bad_rows=arguments.bad_rows,
        lease_minutes=arguments.lease_minutes,
    )


def _query(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"barrelhouse.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"barrelhouse.queries has no {name}") from None


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--lake", required=True, help="the root folder of the tables"
    )
    common_parser.add_argument(
        "--grain", choices=GRAINS, default="year", help="of date partitions"
    )
    common_parser.add_argument(
        "--buckets", type=int, default=1, help="parts of each, by field"
    )
    common_parser.add_argument(
        "--run-id", help="give the id of a stopped run to finish it"
    )
    common_parser.add_argument(
        "--run-time", type=_instant, help="ISO time, UTC unless stated"
    )

    file_parser = argparse.ArgumentParser(add_help=False)
    file_parser.add_argument(
        "--landing", required=True, help="the root folder of delivered files"
    )
    file_parser.add_argument(
        "--feed", choices=[feed.domain for feed in FEEDS], help="only this feed"
    )
    file_parser.add_argument(
        "--path-pattern",
        default=PATH_PATTERN,
        help="LIKE pattern with a {domain} placeholder",
    )

    read_parser = argparse.ArgumentParser(add_help=False)
    read_parser.add_argument(
        "--bad-rows", type=BadRows, choices=list(BadRows), default=BadRows.DROP
    )
    read_parser.add_argument(
        "--no-checksums", action="store_true", help="record no MD5 of files"
    )

    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--full-refresh", action="store_true", help="discard and load everything"
    )
    load_parser.add_argument(
        "--replace-reloads", action="store_true", help="drop a file's older rows"
    )
    load_parser.add_argument("--lease-minutes", type=int, default=LEASE_MINUTES)

    parser = argparse.ArgumentParser(
        prog="barrelhouse", description="Oil and gas production data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, *parents],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, file_parser, read_parser, load_parser).add_argument(
        "--incremental",
        action="store_true",
        help="rebuild only the partitions that changed",
    )
    add_command("load", _load, file_parser, read_parser, load_parser)
    add_command("due", _due, file_parser)
    add_command("stream", _stream, file_parser, read_parser).add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    add_command("rebuild", _rebuild).add_argument(
        "--curated", action="store_true", help="build the curated tables instead"
    )
    add_command("refresh", _refresh).add_argument("since", type=_instant)
    add_command("catalog", _catalog).add_argument(
        "paths", nargs="+", help="CSV files or folders of them"
    )
    add_command("check", _check).add_argument(
        "--freshness", action="store_true", help="also compare the marts with bronze"
    )
    add_command("sql", _sql).add_argument(
        "statement", help="such as SELECT * FROM gold_annual"
    )
    add_command("reconcile", _reconcile, file_parser)
    add_command("report", _report).add_argument(
        "query", type=_query, help="such as analytics.top_fields_by_year"
    )
    add_command("inventory", _inventory, file_parser)
    add_command("status", _status)
    replay_parser = add_command("replay", _replay, file_parser)
    replay_parser.add_argument("first_day", type=date.fromisoformat)
    replay_parser.add_argument("last_day", type=date.fromisoformat)
    add_command("recover", _recover)
    add_command("purge", _purge)
    add_command("compact", _compact)
    add_command("attach", _attach).add_argument(
        "extract", help="a folder of <table>.parquet exports"
    )
    return parser
