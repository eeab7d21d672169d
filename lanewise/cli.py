"""The command line: one sub-command for each job that a scheduler would call."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise import views
from lanewise.functions.dates import DEFAULT_WINDOW_DAYS, Calendar
from lanewise.models import risk, transit
from lanewise.operators.codes import with_codes_corrected
from lanewise.plans.catalog import PLANS
from lanewise.schema import EVENTS, ORDERS
from lanewise.session import build_session
from lanewise.sources.feeds import FORMAT_OPTIONS, FeedFolder
from lanewise.sources.records import (
    LoadedRecords,
    Records,
    StagedRecords,
    read_staged_records,
    read_calendar,
)
from lanewise.sources.store import Store
from lanewise.streaming import deliveries, events, jobs, loads, stalls
from lanewise.warehouse import (
    build,
    integrity,
    load,
    lookalikes,
    publish,
    refresh,
    repair,
    screening,
    setup,
    staging,
)
from lanewise.warehouse.options import LoadOptions

REFRESHERS = {
    "otif": refresh.refresh_daily_otif,
    "promises": refresh.refresh_promise_history,
}
MODELS = {"risk": risk.train_and_score, "transit": transit.train_and_score}
STREAMS = {
    "ingest": (EVENTS, events.ingest_events),
    "deduplicate": (EVENTS, events.deduplicate_events),
    "count": (EVENTS, events.count_events),
    "events": (EVENTS, loads.load_events),
    "orders": (ORDERS, loads.load_orders),
    "deliveries": (EVENTS, deliveries.track_first_deliveries),
    "otif": (
        EVENTS,
        lambda rows, store: deliveries.refresh_live_otif(
            rows, store, LoadedRecords(store)
        ),
    ),
    "stalls": (EVENTS, stalls.watch_for_stalls),
}


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse and seed its dimensions from the input folder."""
    seeds = read_staged_records(spark, args.input, args.format)
    calendar = args.calendar and Calendar(*args.calendar)
    setup.bootstrap(
        Store(spark, args.warehouse), seeds, reset=args.reset, calendar=calendar
    )


def _extend(spark: SparkSession, args: Namespace) -> None:
    """Add days to the calendar, and load the rows that were rejected for the lack of them."""
    repair.extend_calendar(
        Store(spark, args.warehouse),
        Calendar(*args.calendar),
        _build_load_options(args),
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Validate the input folder's feeds and land them in staging."""
    staging.land_drops(
        Store(spark, args.warehouse),
        FeedFolder(spark, args.input, args.format),
        args.date,
    )


def _screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows that loading the input folder would reject, without loading it."""
    store = Store(spark, args.warehouse)
    rejected = screening.screen_drops(
        store, _read_drops(store, args), _build_load_options(args)
    )
    return (
        rejected.groupBy("table_name", "reason").count().orderBy("table_name", "reason")
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one day's drop, from staging or from the input folder."""
    store = Store(spark, args.warehouse)
    load.daily_load(
        store, _prepare_drops(store, args), args.date, _build_load_options(args)
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Load every drop in a range that is new, or has changed since it was loaded."""
    store = Store(spark, args.warehouse)
    load.replay(
        store,
        _prepare_drops(store, args),
        args.first,
        args.last,
        _build_load_options(args),
    )


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set up the warehouse, load all outstanding drops and show daily OTIF."""
    drops = read_staged_records(spark, args.input, args.format)
    return build.build_warehouse(
        Store(spark, args.warehouse), drops, _build_load_options(args), args.since
    ).orderBy(1)


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the quarantined events that a wider window lets in."""
    return repair.recover_late_events(Store(spark, args.warehouse), args.window_days)


def _adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the quarantined lines, promises and legs whose parent has arrived since."""
    return repair.recover_orphans(
        Store(spark, args.warehouse), _build_load_options(args)
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge members whose codes differ only in case or outer spaces into those of the input folder."""
    return lookalikes.merge_duplicate_members(
        Store(spark, args.warehouse),
        read_staged_records(spark, args.input, args.format),
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add estimated events for the milestones that loaded shipments never reported."""
    return repair.backfill_milestones(Store(spark, args.warehouse))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Store reports on the loaded facts, or on everything in the input folder."""
    store = Store(spark, args.warehouse)
    publish.publish_reports(store, _read_records(store, args), args.reports)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Bring the running OTIF table or the promise history up to a drop."""
    store = Store(spark, args.warehouse)
    return REFRESHERS[args.table](store, _read_drops(store, args), args.date)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on what happened before a day, and score the shipments that left since."""
    store = Store(spark, args.warehouse)
    return MODELS[args.model](store, _read_records(store, args), args.date)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in the input folder."""
    feed, job = STREAMS[args.job]
    rows = FeedFolder(spark, args.input, args.format).stream(feed, args.files_per_batch)
    jobs.run(job(rows, Store(spark, args.warehouse)), args.every)


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the closing report of a load, and fail if the warehouse breaks a constraint."""
    store = Store(spark, args.warehouse)
    broken = integrity.constraint_violations(store).where("violations > 0").collect()
    if broken:
        raise SystemExit("\n".join(f"broken: {row.asDict()}" for row in broken))
    return publish.publish_load_report(store).orderBy("report", "name")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Gather small files, and list the folders that are no longer in use."""
    store = Store(spark, args.warehouse)
    setup.compact(store)
    for folder in store.unused_folders():
        print(folder)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the warehouse's tables and report views."""
    return views.query(Store(spark, args.warehouse), args.statement)


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any report or job straight on a folder of Parquet feeds."""
    return PLANS[args.name](spark, args.input)


def _read_drops(store: Store, args: Namespace) -> StagedRecords:
    if args.input:
        return read_staged_records(
            store.spark, args.input, args.format, read_calendar(store)
        )
    return staging.read_landed_drops(store)


def _prepare_drops(store: Store, args: Namespace) -> StagedRecords:
    drops = _read_drops(store, args)
    return (
        with_codes_corrected(drops, LoadedRecords(store))
        if args.correct_codes
        else drops
    )


def _read_records(store: Store, args: Namespace) -> Records:
    return _read_drops(store, args) if args.input else LoadedRecords(store)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        args.window_days, args.strict, args.keep_names, args.keep_newest_promise
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands. Each sets ``handler`` to the function that runs it."""
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    warehouse, source, optional_source, loading, correcting, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    for group in (source, optional_source):
        group.add_argument(
            "--input",
            required=group is source,
            help="the folder of feed and dimension files",
        )
        group.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="the input's file format",
        )
    loading.add_argument(
        "--window-days",
        type=int,
        default=DEFAULT_WINDOW_DAYS,
        help="how late an event may arrive",
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="fail on a broken reference instead of quarantining",
    )
    loading.add_argument(
        "--keep-names",
        action="store_true",
        help="do not replace listed names with their codes",
    )
    loading.add_argument(
        "--keep-newest-promise",
        action="store_true",
        help="ignore old promises that are sent again",
    )
    correcting.add_argument(
        "--correct-codes",
        action="store_true",
        help="forgive case and outer spaces in codes",
    )
    output.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    output.add_argument(
        "--rows", type=int, default=100, help="how many rows of the result to show"
    )

    parser = argparse.ArgumentParser(
        prog="lanewise", description="On-time, in-full delivery analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = handler.__doc__
        added = commands.add_parser(
            handler.__name__.lstrip("_"), parents=groups, help=about, description=about
        )
        added.set_defaults(handler=handler)
        return added

    days = {"nargs": 2, "help": "the calendar's first and last day", **day}
    init = command(_init, warehouse, source)
    init.add_argument(
        "--reset", action="store_true", help="empty all but staging first"
    )
    init.add_argument("--calendar", **days)
    command(_extend, warehouse, loading).add_argument(
        "--calendar", required=True, **days
    )
    command(_land, warehouse, source).add_argument(
        "--date", action="append", help="only this drop", **day
    )
    command(_screen, warehouse, source, loading, output)
    command(_load, warehouse, optional_source, loading, correcting).add_argument(
        "--date", required=True, **day
    )
    replay = command(_replay, warehouse, optional_source, loading, correcting)
    replay.add_argument("--first", default=date.min, **day)
    replay.add_argument("--last", default=date.max, **day)
    building = command(_build, warehouse, source, loading, output)
    building.add_argument(
        "--since", default=date.min, help="do not look at earlier drops", **day
    )
    command(_recover, warehouse, output).add_argument(
        "--window-days", type=int, default=repair.RECOVERY_WINDOW_DAYS
    )
    command(_adopt, warehouse, loading, output)
    command(_merge, warehouse, source, output)
    command(_backfill, warehouse, output)
    command(_publish, warehouse, optional_source).add_argument(
        "reports", nargs="+", choices=publish.REPORT_KINDS
    )
    refreshing = command(_refresh, warehouse, optional_source, output)
    refreshing.add_argument("table", choices=REFRESHERS)
    refreshing.add_argument("--date", required=True, **day)
    train = command(_train, warehouse, optional_source, output)
    train.add_argument("model", choices=MODELS)
    train.add_argument("--date", required=True, **day)
    stream = command(_stream, warehouse, source)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    stream.add_argument("--files-per-batch", type=int)
    command(_verify, warehouse, output)
    command(_compact, warehouse)
    command(_sql, warehouse, output).add_argument("statement")
    plan = command(_plan, output)
    plan.add_argument("name", choices=PLANS, metavar="name", help="one of: %(choices)s")
    plan.add_argument(
        "--input", required=True, help="the folder of feed and dimension files"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one sub-command, and show or write its result if it has one."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    result = args.handler(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
