"""The command line: ``python -m shelfsignal --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.feeds import FEEDS, FEEDS_BY_CODE, STORE_LIST_FEEDS, Feed
from shelfsignal.models import queries as models
from shelfsignal.plans import extracts
from shelfsignal.plans import queries as marts
from shelfsignal.plans.build import (
    backfill,
    full_build,
    incremental_build,
    summarize_release,
    reload_stores,
    run_weekly_pipeline,
)
from shelfsignal.plans.catalog import DEFAULT_PREFIX
from shelfsignal.plans.loads import load_lookups, load_sales, load_stores
from shelfsignal.plans.marts import CALENDAR_SPAN
from shelfsignal.quality import deliveries
from shelfsignal.quality import queries as audits
from shelfsignal.quality.accounting import audit_landing
from shelfsignal.reports import queries as reports
from shelfsignal.session import build_session
from shelfsignal.sources.inputs import Inputs
from shelfsignal.sources.schemas import LOOKUP_SCHEMAS
from shelfsignal.storage.warehouse import Warehouse
from shelfsignal.streaming.batches import Pace
from shelfsignal.streaming.ingest import ingest_sales

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Every function that runs on a session and a data folder alone, by name."""
    return {
        name: function
        for module in (marts, extracts, deliveries, audits, reports, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _select_feeds(codes: list[str] | None, default: Sequence[Feed]) -> Sequence[Feed]:
    return [FEEDS_BY_CODE[code] for code in codes] if codes else default


def _load_sales(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append every sales file in the feeds' folders to the raw tables."""
    load_sales(warehouse, args.landing, _select_feeds(args.feed, FEEDS))


def _load_stores(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the raw store tables with the lists in the feeds' folders."""
    load_stores(warehouse, args.landing, _select_feeds(args.feed, STORE_LIST_FEEDS))


def _load_lookup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace a lookup table with a CSV file."""
    load_lookups(warehouse, {args.name: args.file})


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep loading new sales files, each exactly once."""
    ingest_sales(
        warehouse, args.landing, pace=Pace(interval=args.interval)
    ).awaitTermination()


def _audit_deliveries(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Account for every delivered sales file, without loading any."""
    report = warehouse.audit("sales_deliveries")
    report.overwrite(audit_landing(Inputs.of(warehouse), args.landing))
    report.read().orderBy("feed", "file_name").show(100, truncate=False)


def _reload_stores(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load new store lists and restate the promotions of the banners that changed."""
    changes = reload_stores(
        warehouse, args.landing, _select_feeds(args.feed, STORE_LIST_FEEDS)
    )
    changes.groupBy("change_type").count().show()


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build, publish and test all marts."""
    build = incremental_build if args.incremental else full_build
    build(
        warehouse, args.history, args.strict, tuple(args.calendar), args.catalog_prefix
    )
    summarize_release(warehouse).show(truncate=False)
    warehouse.audit("test_results").read().filter("NOT passed").show(
        100, truncate=False
    )


def _weekly(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load new sales files, rebuild sales and stores, and refresh the promotions."""
    run_weekly_pipeline(
        warehouse,
        args.landing,
        catch_up=args.catch_up,
        catalog_prefix=args.catalog_prefix,
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repair the promotions after late sales of any age."""
    backfill(warehouse, args.loaded_from).groupBy("change_type").count().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = available_queries()[args.name]
    options = {"now": args.now} if "now" in inspect.signature(query).parameters else {}
    result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfsignal", description="Retail promotion analytics."
    )
    parser.add_argument(
        "--master", help="for example local[8]; leave out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def job(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=run.__doc__
        )
        command.set_defaults(run=run)
        for name in ("warehouse", *positionals):
            command.add_argument(name)
        return command

    job(_audit_deliveries, "landing")
    for load in (
        job(run, "landing") for run in (_load_sales, _load_stores, _reload_stores)
    ):
        load.add_argument(
            "--feed", action="append", choices=FEEDS_BY_CODE, help="default: all"
        )
    lookup = job(_load_lookup)
    lookup.add_argument("name", choices=LOOKUP_SCHEMAS)
    lookup.add_argument("file")
    job(_watch, "landing").add_argument("--interval", default="10 minutes")

    build = job(_build)
    weekly = job(_weekly, "landing")
    build.add_argument(
        "--history", help="a folder of earlier raw tables to read in place"
    )
    build.add_argument(
        "--incremental", action="store_true", help="keep older promotion weeks"
    )
    build.add_argument("--strict", action="store_true", help="fail on unreadable sales")
    build.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=CALENDAR_SPAN,
        metavar="DAY",
    )
    weekly.add_argument(
        "--catch-up", action="store_true", help="also cover missed refreshes"
    )
    for command in (build, weekly):
        command.add_argument("--catalog-prefix", default=DEFAULT_PREFIX)
    job(_backfill).add_argument(
        "loaded_from", type=datetime.fromisoformat, help="with a zone"
    )

    commands.add_parser("list", help="List the queries.")
    query = commands.add_parser(
        "query", help="Run a query on a warehouse or a folder of tables."
    )
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    query.add_argument(
        "--now", type=datetime.fromisoformat, help="default: the current time"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query":
        _run_query(build_session(args.master), args)
    else:
        args.run(Warehouse.at(build_session(args.master), args.warehouse), args)
