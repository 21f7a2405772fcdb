"""Railway punctuality jobs on Spark: load a warehouse, refresh its reports and query it."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopclock import rules
from stopclock.operators.checks import QualityError
from stopclock.operators.journeys import convert_to_archive
from stopclock.plans import bronze, fetch, landing, layers, live, overview, reports
from stopclock.plans.landing import FeedError
from stopclock.plans.refresh import STAGES, refresh
from stopclock.queries import catalog
from stopclock.schemas import INPUT_TABLES
from stopclock.session import build_session
from stopclock.sources import layout
from stopclock.sources.inputs import has_table, read_table
from stopclock.sources.push import stream_messages
from stopclock.sources.service import FeedService, RecordedService
from stopclock.sources.staging import read_staging_folders, stream_staging_folders
from stopclock.sources.transport import LANDED, HttpTransport, RequestPolicy
from stopclock.sources.warehouse import MissingTableError, Warehouse
from stopclock.streaming.history import ingest_files
from stopclock.streaming.positions import store_pushed_reports

log = logging.getLogger(__name__)

SUCCESS, FAILURE = 0, 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    try:
        return args.run(args)
    except (FeedError, MissingTableError, QualityError) as exc:
        log.error("%s", exc)
        return FAILURE


def run_refresh(args: argparse.Namespace) -> int:
    """Fetch recent days and rebuild every layer. Fails on connection or data quality errors."""
    warehouse = _open_warehouse(args)
    service, feeds = _build_feed_service(warehouse.spark, args)
    options = {
        "only": args.only,
        "start_at": args.start_at,
        "recent_only": args.recent_only,
    }
    stations = _read_recorded_stations(warehouse.spark, args.recorded)
    result = refresh(
        warehouse, service, feeds, args.as_of, args.days_back, stations, **options
    )
    return SUCCESS if result.passed else FAILURE


def run_refetch(args: argparse.Namespace) -> int:
    """Refetch one day regardless of freshness and load it into bronze. Fails if any feed fails."""
    warehouse = _open_warehouse(args)
    day = args.day or fetch.yesterday(args.as_of)
    report = fetch.fetch_days(
        warehouse, *_build_feed_service(warehouse.spark, args), [day], args.as_of
    )
    bronze.convert_journey_files(warehouse, warehouse[layout.STAGED_FILES].read([day]))
    return _exit_code_from_report(report)


def run_backfill(args: argparse.Namespace) -> int:
    """Backfill the unstaged days of a date range into bronze. Fails if any remain missing."""
    warehouse = _open_warehouse(args)
    service, feeds = _build_feed_service(warehouse.spark, args)
    days = fetch.day_range(args.first_day, args.last_day or fetch.yesterday(args.as_of))
    report = fetch.backfill(warehouse, service, feeds, days, args.as_of)
    bronze.convert_new_files(warehouse)
    return _exit_code_from_report(report)


def run_import(args: argparse.Namespace) -> int:
    """Import externally fetched JSON files, one folder per feed, and load them into bronze."""
    warehouse = _open_warehouse(args)
    fetch.import_files(warehouse, read_staging_folders(warehouse.spark, args.folder))
    bronze.convert_new_files(warehouse)
    return SUCCESS


def run_watch(args: argparse.Namespace) -> int:
    """Watch one folder per feed and append each new journey file to streaming bronze once."""
    warehouse = _open_warehouse(args)
    files = stream_staging_folders(warehouse.spark, args.folder)
    ingest_files(warehouse, files, args.every).awaitTermination()
    return SUCCESS


def run_subscribe(args: argparse.Namespace) -> int:
    """Ingest position reports from the push feed, reconnecting if the connection drops."""
    warehouse = _open_warehouse(args)
    messages = stream_messages(warehouse.spark, pkgutil.resolve_name(args.client)())
    store_pushed_reports(warehouse, messages, args.every).awaitTermination()
    return SUCCESS


def run_export(args: argparse.Namespace) -> int:
    """Export bronze to a data folder as the stop_events table, for the predefined queries."""
    bronze_stops = _open_warehouse(args)[layout.BRONZE_STOPS].read()
    archive = convert_to_archive(bronze_stops).to(INPUT_TABLES["stop_events"])
    archive.write.parquet(f"{args.folder}/stop_events.parquet", compression="zstd")
    return SUCCESS


def run_snapshots(args: argparse.Namespace) -> int:
    """Fetch the five undated feeds and land their current snapshots."""
    warehouse = _open_warehouse(args)
    landing.land_snapshots(
        warehouse, landing.fetch_snapshots(*_build_feed_service(warehouse.spark, args))
    )
    return SUCCESS


def run_reports(args: argparse.Namespace) -> int:
    """Refresh the dashboard datasets from the silver fact table and show their totals."""
    warehouse = _open_warehouse(args)
    fact = warehouse[layout.SILVER_FACT].read()
    stations = warehouse[layout.RAW_STATIONS].read()
    reports.refresh_reports(
        warehouse, fact, stations, args.min_stops, args.ranking_length
    )
    return _output_result(reports.summarize_reports(warehouse), args)


def run_live(args: argparse.Namespace) -> int:
    """Poll the service, refresh the live views and show the board. Fails on any failed response."""
    warehouse = _open_warehouse(args)
    service, feeds = _build_feed_service(warehouse.spark, args)
    polls = feeds.select("feed_id", lit(args.as_of).alias("polled_at"))
    views = live.refresh_live_views(warehouse, service, polls, fetch.today(args.as_of))
    _output_result(views["board"].orderBy("board_rank", "feed_id"), args)
    if failures := dict(views["failures"].groupBy("endpoint").count().collect()):
        raise FeedError(f"failed answers: {failures}; live_failures lists them")
    return SUCCESS


def run_status(args: argparse.Namespace) -> int:
    """Show row counts for each layer."""
    warehouse = _open_warehouse(args)
    return _output_result(overview.count_layer_rows(warehouse), args)


def run_sql(args: argparse.Namespace) -> int:
    """Run Spark SQL with each warehouse table registered as a view of the same name."""
    warehouse = _open_warehouse(args)
    layers.publish_views(warehouse)
    return _output_result(warehouse.spark.sql(args.statement), args)


def run_query(args: argparse.Namespace) -> int:
    """Run a predefined query over a folder of input tables."""
    query = catalog.QUERIES[args.name]
    try:
        options = catalog.parse_options(query, dict(args.set))
    except ValueError as exc:
        raise SystemExit(f"{args.name}: {exc}") from exc
    if args.warehouse and catalog.stores_tables(query):
        options["warehouse"] = _open_warehouse(args)
    return _output_result(query(_get_session(args), args.data, **options), args)


def run_list(args: argparse.Namespace) -> int:
    """List the predefined queries."""
    width = max(map(len, catalog.QUERIES))
    for name, query in catalog.QUERIES.items():
        print(f"{name:{width}}  {catalog.get_query_summary(query)}")
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stopclock", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    command = add_command(
        "refresh", run_refresh, _add_warehouse_option, _add_service_options
    )
    command.add_argument(
        "--days-back", type=int, default=rules.DAYS_BACK, help="days to fetch"
    )
    command.add_argument(
        "--recent-only", action="store_true", help="redo only what has changed"
    )
    stage_group = command.add_mutually_exclusive_group()
    stage_group.add_argument("--only", choices=STAGES, help="run this stage alone")
    stage_group.add_argument(
        "--start-at", choices=STAGES, default=STAGES[0], help="skip earlier stages"
    )

    command = add_command(
        "refetch", run_refetch, _add_warehouse_option, _add_service_options
    )
    command.add_argument("--day", type=date.fromisoformat, help="by default yesterday")

    command = add_command(
        "backfill", run_backfill, _add_warehouse_option, _add_service_options
    )
    command.add_argument("--first-day", type=date.fromisoformat, required=True)
    command.add_argument(
        "--last-day", type=date.fromisoformat, help="by default yesterday"
    )

    command = add_command("import", run_import, _add_warehouse_option)
    command.add_argument(
        "folder", help="holds <feed id>/trains_<date>.json and stations.json"
    )

    command = add_command("watch", run_watch, _add_warehouse_option, _add_stream_option)
    command.add_argument("folder", help="receives <feed id>/trains_<date>.json")

    command = add_command(
        "subscribe", run_subscribe, _add_warehouse_option, _add_stream_option
    )
    command.add_argument(
        "client", help="module:name of what makes your broker's PushFeed"
    )

    add_command("export", run_export, _add_warehouse_option).add_argument(
        "folder", help="a data folder"
    )
    add_command("snapshots", run_snapshots, _add_warehouse_option, _add_service_options)

    command = add_command(
        "reports", run_reports, _add_warehouse_option, _add_output_options
    )
    command.add_argument("--min-stops", type=int, default=rules.REPORT_MIN_STOPS)
    command.add_argument("--ranking-length", type=int, default=rules.RANKING_LENGTH)

    add_command(
        "live",
        run_live,
        _add_warehouse_option,
        _add_service_options,
        _add_output_options,
    )
    add_command("status", run_status, _add_warehouse_option, _add_output_options)
    add_command(
        "sql", run_sql, _add_warehouse_option, _add_output_options
    ).add_argument("statement")

    command = add_command("query", run_query, _add_output_options)
    command.add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="see 'list'"
    )
    command.add_argument("--data", required=True, help="the folder of input tables")
    command.add_argument(
        "--warehouse", help="keeps the query's tables; by default a new folder"
    )
    _add_pair_option(
        command, "--set", "gives one of the query's options, such as service_date"
    )

    add_command("list", run_list)
    return parser


def _add_warehouse_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the folder that holds all layers"
    )


def _add_stream_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", help="such as '5 seconds'; by default take what is there"
    )


def _add_service_options(command: argparse.ArgumentParser) -> None:
    defaults = RequestPolicy()
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="the service's base address, which may hold {feed_id}"
    )
    source_group.add_argument(
        "--recorded", metavar="DATA", help="replay this folder's feed_responses"
    )
    command.add_argument(
        "--feeds", type=int, nargs="+", default=[1], help="the ids behind --url"
    )
    _add_pair_option(command, "--header", "identifies this client to the service")
    command.add_argument(
        "--requests-per-second",
        type=float,
        default=defaults.requests_per_second,
        help="the limit for the whole cluster",
    )
    command.add_argument(
        "--lanes", type=int, default=defaults.lanes, help="tasks that request"
    )
    command.add_argument(
        "--as-of",
        type=catalog.parse_instant,
        default=datetime.now(timezone.utc),
        help="an ISO 8601 date or time, UTC unless it has an offset; by default now",
    )


def _add_output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _add_pair_option(
    command: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    metavar = ("NAME", "VALUE")
    command.add_argument(
        flag, nargs=2, action="append", default=[], metavar=metavar, help=help_text
    )


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse)


def _build_feed_service(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[FeedService, DataFrame]:
    if args.recorded:
        responses = read_table(spark, args.recorded, "feed_responses")
        return RecordedService(responses), responses
    policy = RequestPolicy(
        identity={**RequestPolicy().identity, **dict(args.header)},
        requests_per_second=args.requests_per_second,
        lanes=args.lanes,
    )
    feeds = spark.createDataFrame(
        [(feed_id,) for feed_id in args.feeds], "feed_id long"
    )
    return FeedService(HttpTransport(args.url), policy), feeds


def _read_recorded_stations(
    spark: SparkSession, data_dir: str | None
) -> DataFrame | None:
    """Read the stations table in ``data_dir``, if any, as a recorded service serves no stations."""
    if data_dir and has_table(spark, data_dir, "stations"):
        return read_table(spark, data_dir, "stations")
    return None


def _exit_code_from_report(report: DataFrame) -> int:
    return SUCCESS if report.filter(report.outcome != LANDED).isEmpty() else FAILURE


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show(args.show, truncate=False)
    return SUCCESS
