"""Repair gaps left by loads: recover late-arriving and orphaned rows, and backfill missing milestones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import Calendar
from lanewise.operators.frames import union_by_name
from lanewise.operators.journeys import estimate_missing_milestones
from lanewise.operators.status import shipment_headers
from lanewise.schema import (
    EVENTS,
    FACT_EVENTS,
    FACT_ORDER_LINES,
    FACT_PROMISES,
    FACT_SHIPMENT_LINES,
    LOAD_QUARANTINE,
    RECOVERED_ROWS,
    Feed,
)
from lanewise.sources.records import LoadedRecords, Records, read_calendar
from lanewise.sources.store import Store
from lanewise.warehouse.facts import with_calendar_ids
from lanewise.warehouse.load import audited_repair, retry_quarantined
from lanewise.warehouse.options import DEFAULT_OPTIONS, LoadOptions
from lanewise.warehouse.setup import fill_calendar

RECOVERY_WINDOW_DAYS = 14


def recover_late_events(
    store: Store,
    window_days: int = RECOVERY_WINDOW_DAYS,
    outside_parents: Mapping[Feed, DataFrame] | None = None,
) -> DataFrame:
    """Load quarantined events that are now valid because of a wider window or a late-arriving shipment.

    Returns the events added to the fact table. The run is audited even if no events are recovered.
    """
    options = LoadOptions(window_days=window_days, accept_late_parents=True)
    with audited_repair(store, "late_event_recovery", options) as (txn, run):
        initial_snapshot = txn.snapshot()
        retry_quarantined(
            txn, run, options, [FACT_EVENTS], outside_parents=outside_parents
        )
    return store.added_since(initial_snapshot, FACT_EVENTS)


def recover_orphans(store: Store, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Load quarantined order lines, promises and shipment lines that arrived before their parent records.

    Returns each retried row with its ``outcome``: 'inserted', 'superseded' by a later version, or
    'waiting' for a parent that is still missing. Only 'waiting' rows remain in quarantine.
    """
    facts = [FACT_ORDER_LINES, FACT_PROMISES, FACT_SHIPMENT_LINES]
    options = replace(options, accept_late_parents=True)
    with audited_repair(store, "late_parent_recovery", options) as (txn, run):
        initial_snapshot = txn.snapshot()
        retry_quarantined(txn, run, options, facts)
    quarantined_df = store.read(LOAD_QUARANTINE).where(
        F.col("table_name").isin([fact.feed.name for fact in facts])
    )
    waiting_df = (
        quarantined_df.where("reason = 'missing_parent'")
        .withColumn("outcome", F.lit("waiting"))
        .drop("reason")
    )
    return union_by_name(
        [store.added_since(initial_snapshot, RECOVERED_ROWS), waiting_df]
    )


def extend_calendar(
    store: Store, calendar: Calendar, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Extend the warehouse calendar and load the rows that were rejected for falling outside it.

    The fact tables end up as if the calendar had always covered this range. No-op if it already does.
    """
    store.refresh()
    if read_calendar(store).including(calendar) != read_calendar(store):
        with audited_repair(store, "calendar_extension", options) as (txn, run):
            fill_calendar(txn, calendar)
            retry_quarantined(txn, run, options)


def import_events(store: Store, records: Records) -> None:
    """Overwrite the event fact table with the first version of each event, bypassing load validation."""
    events_df = records.current(EVENTS).selectExpr(
        "*", "run_date AS first_run_date", "run_date AS last_run_date"
    )
    with store.transaction() as txn:
        txn.clear(FACT_EVENTS)
        txn.append(FACT_EVENTS, with_calendar_ids(events_df, FACT_EVENTS))


def backfill_milestones(store: Store, shipments: Records | None = None) -> DataFrame:
    """Append and return an estimated event for each standard milestone missing from a departed shipment.

    ``shipments`` defaults to the loaded records. Estimated events are identified by their null run
    dates. Existing events are not modified.
    """
    with store.transaction() as txn:
        loaded_records = LoadedRecords(txn)
        estimated_df = estimate_missing_milestones(
            shipment_headers(shipments or loaded_records),
            loaded_records.versions(EVENTS),
        )
        return txn.append(FACT_EVENTS, with_calendar_ids(estimated_df, FACT_EVENTS))
