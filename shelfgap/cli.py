"""The command line: `python -m shelfgap <command> --help`."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfgap.catalog import get_named_queries
from shelfgap.dashboard.drilldown import LEVEL_KEYS
from shelfgap.dashboard.requests import drill_request, leaf_request
from shelfgap.detectors.base import Detector
from shelfgap.detectors.registry import DETECTORS, build_detectors
from shelfgap.diagnostics.articles import compute_article_fill
from shelfgap.marts import serving
from shelfgap.marts.daily import build_refresh_summary
from shelfgap.marts.reach import SPAN_DAYS, refresh_daily_bitmaps, compute_reach_by_span
from shelfgap.plans import jobs
from shelfgap.plans.reports import (
    build_mart_report,
    build_rule_report,
    build_view_report,
)
from shelfgap.plans.warehouse import Warehouse
from shelfgap.runtime import build_session, utc_now
from shelfgap.silver.scope import Scope
from shelfgap.silver.views import VIEWS, conform_sessions
from shelfgap.sources.colocated import ColocatedHistories
from shelfgap.sources.keyed_sync import sync_by_key
from shelfgap.sources.landing import conform_to_schema
from shelfgap.sources.readers import FolderSource, JdbcSource, Source
from shelfgap.sources.repair import SLICE_KEYS, reconcile_raw_tables
from shelfgap.sources.replication import Mode, build_load_report, replicate
from shelfgap.sources.schemas import (
    FULL_MANIFEST,
    LISTING_SESSIONS,
    MANIFEST,
    PENDING_ALLOCS,
    TableSpec,
)
from shelfgap.sources.session_reload import reload_sessions
from shelfgap.sources.stored_table import ConcurrentWrite
from shelfgap.streaming.registry import STREAMS


def load(spark: SparkSession, args: Namespace) -> None:
    """Mirror source tables into the warehouse's raw layer."""
    warehouse = Warehouse(
        spark, args.warehouse, FULL_MANIFEST if args.extra_tables else MANIFEST
    )
    results = replicate(
        _create_source(spark, args), warehouse.raw, args.mode, args.tables
    )
    warehouse.views.publish()
    _deliver(build_load_report(warehouse.raw, results).orderBy("table_name"), args)
    jobs.raise_on_load_failure(results)


def reload_allocations(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored allocations of the last days' sessions only."""
    scope = Scope.trailing(
        _read_source_table(spark, args, LISTING_SESSIONS),
        args.as_of,
        args.days,
        status=None,
    )
    report = reload_sessions(
        _create_source(spark, args), Warehouse(spark, args.warehouse).raw, scope
    )
    _deliver(scope.rows_of(report).orderBy("session_id"), args)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Find the sessions and days in which the copies differ from their sources, and reload those."""
    report = reconcile_raw_tables(
        _create_source(spark, args), Warehouse(spark, args.warehouse).raw, args.tables
    )
    _deliver(report.orderBy(report.action.desc(), "table_name", "slice_key"), args)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Make one copy equal to its source key by key, and list the keys that were inserted, updated or deleted."""
    raw = Warehouse(spark, args.warehouse, FULL_MANIFEST).raw
    _deliver(
        sync_by_key(_create_source(spark, args), raw, {args.table: args.keys}), args
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that loads and refreshes have left in the copies and the alerts."""
    _deliver(_load_warehouse(spark, args).compact(), args)


def merge_despatch_lines(spark: SparkSession, args: Namespace) -> None:
    """Bring the table with one current row per despatch line up to date."""
    lines = Warehouse(spark, args.warehouse).despatch_lines()
    lines.catch_up(_read_source_table(spark, args, PENDING_ALLOCS))
    _deliver(lines.read(), args)


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse, load it in full, run the detectors and publish the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    jobs.bootstrap(
        warehouse, _create_source(spark, args), args.as_of, _build_detectors(args)
    )
    _deliver(warehouse.inventory().orderBy("layer", "name"), args)


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Load the sessions and days that have changed, then refresh the alerts and marts."""
    warehouse = Warehouse(spark, args.warehouse)
    jobs.run_cycle(
        warehouse,
        _create_source(spark, args),
        args.as_of,
        _build_detectors(args),
        args.mode,
        args.reload_days,
    )
    _output_refresh_check(warehouse, args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the detectors over the raw layer and republish the marts."""
    warehouse = _load_warehouse(spark, args)
    jobs.refresh(warehouse, warehouse.audit(args.as_of), _build_detectors(args))
    _output_refresh_check(warehouse, args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay the refresh for past audit days, and leave the marts as of the audit day."""
    warehouse = _load_warehouse(spark, args)
    audit = warehouse.audit(args.as_of)
    jobs.backfill(warehouse, audit, args.days, _build_detectors(args))
    if max(args.days) != args.as_of:
        warehouse.publish_marts(args.as_of)
    _output_refresh_check(warehouse, args)


def run_rules(spark: SparkSession, args: Namespace) -> None:
    """Run rules given as SQL files into the alert table, and republish the marts."""
    warehouse = _load_warehouse(spark, args)
    errors = jobs.run_rule_files(
        warehouse, warehouse.audit(args.as_of), args.files, args.keep_going
    )
    _deliver(
        build_rule_report(warehouse.alerts.read(), errors).orderBy("rule_id"), args
    )
    if failed := [rule_id for rule_id, error in errors.items() if error]:
        raise ValueError(f"rules failed: {', '.join(failed)}")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Work off the files in a landing folder, once or continuously."""
    job = STREAMS[args.name](Warehouse(spark, args.warehouse), args.landing)
    job.start(args.every, args.max_files).awaitTermination()
    _deliver(job.result(), args)


def top(spark: SparkSession, args: Namespace) -> None:
    """Show the most pressing alerts."""
    mart = Warehouse(spark, args.warehouse).marts["mart_alerts_top"].read()
    _deliver(serving.most_pressing(mart, args.limit, args.run_date), args)


def trends(spark: SparkSession, args: Namespace) -> None:
    """Show the recent days of the daily rollup."""
    alerts = Warehouse(spark, args.warehouse).alerts.read()
    _deliver(serving.recent_days(alerts, args.as_of, args.days), args)


def sessions(spark: SparkSession, args: Namespace) -> None:
    """Show the allocator runs, newest first."""
    runs = conform_sessions(
        _load_warehouse(spark, args).raw.read(LISTING_SESSIONS.name)
    )
    _deliver(serving.newest_sessions(runs, args.run_date), args)


def drill(spark: SparkSession, args: Namespace) -> None:
    """Show one session's rows of the drill mart."""
    mart = Warehouse(spark, args.warehouse).marts["mart_drill_session"].read()
    _deliver(
        serving.session_drill(mart, args.session_id, args.store, args.maj_cat), args
    )


def gaps(spark: SparkSession, args: Namespace) -> None:
    """Show required against allocated units at one level of a session's drill-down."""
    path = [None if step == args.null else step for step in args.path]
    answer = drill_request(
        _load_warehouse(spark, args).tables(),
        args.session_id,
        args.level,
        path,
        args.store,
    )
    _deliver(answer.orderBy("position"), args)


def leaf(spark: SparkSession, args: Namespace) -> None:
    """Show the listing and allocation rows of one session, store and article."""
    _deliver(
        leaf_request(
            _load_warehouse(spark, args).tables(),
            args.session_id,
            args.store,
            args.article,
        ),
        args,
    )


def views(spark: SparkSession, args: Namespace) -> None:
    """Show the size and the latest time of each published view."""
    _deliver(build_view_report(spark, args.warehouse), args)


def define_view(spark: SparkSession, args: Namespace) -> None:
    """Replace a view's definition with the query in a file, or without a file go back to the built-in one."""
    definitions = _load_warehouse(spark, args).views
    if args.file:
        definitions.replace(args.name, args.file.read_text(encoding="utf-8"))
    else:
        definitions.restore(args.name)


def marts(spark: SparkSession, args: Namespace) -> None:
    """Show what each mart holds per day, after moving all readers to another audit day if one is given."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.move_to:
        warehouse.audit_day.set(args.move_to)
    _deliver(build_mart_report(warehouse).orderBy("mart_name", "run_date"), args)


def reach(spark: SparkSession, args: Namespace) -> None:
    """Show exactly how many stores, categories and articles the alerts of some trailing spans name."""
    alerts = Warehouse(spark, args.warehouse).alerts
    bitmaps = refresh_daily_bitmaps(
        alerts, f"{args.warehouse}/summaries", args.as_of, max(*args.spans, *SPAN_DAYS)
    )
    _deliver(
        compute_reach_by_span(bitmaps, args.as_of, args.spans).orderBy(
            "span_days", "rule_id"
        ),
        args,
    )


def colocate(spark: SparkSession, args: Namespace) -> None:
    """Store the listing and the allocations bucketed by session and article, for analyses that join them."""
    tables = _load_warehouse(spark, args).tables()
    ColocatedHistories(spark, f"{args.warehouse}/colocated").write(tables, args.buckets)


def articles(spark: SparkSession, args: Namespace) -> None:
    """Show each article's requirement against its shipments, from the copies that `colocate` stored."""
    _deliver(
        compute_article_fill(
            *ColocatedHistories(spark, f"{args.warehouse}/colocated").read()
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the conformed views, the alerts and the marts."""
    _deliver(Warehouse(spark, args.warehouse).sql(args.text), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    function = get_named_queries()[args.name]
    options = {"as_of": args.as_of} if "as_of" in signature(function).parameters else {}
    _deliver(function(spark, args.folder, **options), args)


def retired(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table of the warehouse uses any more. Nothing is removed."""
    for folder in Warehouse(spark, args.warehouse).retired_folders():
        print(folder)


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    return (
        FolderSource(spark, args.source_folder)
        if args.source_folder
        else JdbcSource.from_settings(spark)
    )


def _read_source_table(
    spark: SparkSession, args: Namespace, spec: TableSpec
) -> DataFrame:
    return conform_to_schema(
        _create_source(spark, args).read(spec), spec.schema, utc_now(), spec.times
    ).select(*spec.schema.names)


def _build_detectors(args: Namespace) -> list[Detector]:
    return build_detectors(args.rules, args.settings)


def _load_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.raw.copies[LISTING_SESSIONS.name].version():
        raise FileNotFoundError(f"nothing has been loaded into {args.warehouse}")
    return warehouse


def _deliver(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=60)


def _output_refresh_check(warehouse: Warehouse, args: Namespace) -> None:
    _deliver(
        build_refresh_summary(warehouse.alerts.read(), args.as_of).orderBy("rule_id"),
        args,
    )


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    groups = {
        name: ArgumentParser(add_help=False)
        for name in ("warehouse", "source", "day", "rules", "output")
    }
    groups["warehouse"].add_argument(
        "--warehouse", required=True, help="root folder of all stored tables"
    )
    groups["source"].add_argument(
        "--source-folder",
        help="folder of Parquet exports; default: the database in spark.shelfgap.source.*",
    )
    groups["day"].add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="audit day; default: today in UTC",
    )
    groups["rules"].add_argument(
        "--rules", nargs="+", choices=DETECTORS, help="default: all"
    )
    groups["rules"].add_argument(
        "--settings", type=json.loads, help='JSON such as {"R7": {"threshold": 0.4}}'
    )
    groups["output"].add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    groups["output"].add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    return groups


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="shelfgap", description="Audit a retail stock allocator with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_parent_parsers()

    def command(run: Callable, *options: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        parents = [shared[option] for option in options]
        added = commands.add_parser(
            name, parents=parents, help=getdoc(run), description=getdoc(run)
        )
        added.set_defaults(run=run)
        return added

    command(bootstrap, "warehouse", "source", "day", "rules", "output")
    command(refresh, "warehouse", "day", "rules", "output")

    added = command(cycle, "warehouse", "source", "day", "rules", "output")
    added.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        default=Mode.CHANGED,
        help="default: %(default)s",
    )
    added.add_argument(
        "--reload-days",
        type=int,
        help="follow watermarks, and copy recent and incomplete allocations",
    )

    added = command(backfill, "warehouse", "day", "rules", "output")
    added.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        required=True,
        help="audit days to replay",
    )

    added = command(load, "warehouse", "source", "output")
    modes = added.add_mutually_exclusive_group(required=True)
    modes.add_argument("--full", dest="mode", action="store_const", const=Mode.FULL)
    modes.add_argument(
        "--incremental", dest="mode", action="store_const", const=Mode.INCREMENTAL
    )
    modes.add_argument(
        "--changed", dest="mode", action="store_const", const=Mode.CHANGED
    )
    added.add_argument("--tables", nargs="+", help="default: the whole manifest")
    added.add_argument(
        "--extra-tables",
        action="store_true",
        help="add the despatch log and the attribute plans",
    )

    added = command(reload_allocations, "warehouse", "source", "day", "output")
    added.add_argument("--days", type=int, default=7)

    command(merge_despatch_lines, "warehouse", "source", "output")
    command(repair, "warehouse", "source", "output").add_argument(
        "--tables", nargs="+", choices=SLICE_KEYS
    )
    command(compact, "warehouse", "output")

    added = command(sync, "warehouse", "source", "output")
    added.add_argument("table")
    added.add_argument("--keys", nargs="+", required=True)

    added = command(run_rules, "warehouse", "day", "output")
    added.add_argument(
        "files",
        nargs="+",
        help="SQL files named after their rules, such as R6_no_demand.sql",
    )
    added.add_argument(
        "--keep-going", action="store_true", help="go on after a rule that fails"
    )

    added = command(stream, "warehouse", "output")
    added.add_argument("name", choices=STREAMS)
    added.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    added.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    added.add_argument("--max-files", type=int, help="most files in one delivery")

    added = command(top, "warehouse", "output")
    added.add_argument("--limit")
    added.add_argument("--run-date")

    command(trends, "warehouse", "day", "output").add_argument("--days")
    command(sessions, "warehouse", "output").add_argument("--run-date")

    added = command(drill, "warehouse", "output")
    added.add_argument("--session-id", required=True)
    added.add_argument("--store")
    added.add_argument("--maj-cat")

    added = command(gaps, "warehouse", "output")
    added.add_argument("--session-id", required=True)
    added.add_argument("--level", choices=LEVEL_KEYS, default="majcat")
    added.add_argument(
        "--path",
        nargs="+",
        default=(),
        help="category, dimension, value and size, as far as needed",
    )
    added.add_argument(
        "--null", default="NULL", help="the word that stands for a null in the path"
    )
    added.add_argument("--store")

    added = command(leaf, "warehouse", "output")
    for option in ("--session-id", "--store", "--article"):
        added.add_argument(option, required=True)

    added = command(define_view, "warehouse")
    added.add_argument("name", choices=VIEWS)
    added.add_argument("file", nargs="?", type=Path)

    command(views, "warehouse", "output")
    command(marts, "warehouse", "output").add_argument(
        "--move-to", type=date.fromisoformat, metavar="DAY"
    )
    command(reach, "warehouse", "day", "output").add_argument(
        "--spans", nargs="+", type=int, default=SPAN_DAYS
    )
    command(colocate, "warehouse").add_argument(
        "--buckets", type=int, help="default: the shuffle partitions"
    )
    command(articles, "warehouse", "output")
    command(sql, "warehouse", "output").add_argument("text")

    added = command(query, "day", "output")
    added.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    added.add_argument(
        "--folder",
        required=True,
        help="folder of <table>.parquet files, or a warehouse",
    )

    command(retired, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfgap").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (ValueError, FileNotFoundError, ConcurrentWrite, jobs.LoadFailed) as error:
        print(f"shelfgap: {error}", file=sys.stderr)
        return 1
    return 0
