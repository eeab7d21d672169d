"""Alerts for in-transit shipments with long gaps between tracking events.

Raw events are not stored. A gap of over two days cannot fall within a single day, so each shipment's
first and last event per day are sufficient. A day is *finalized* once no later feed drop can add to it,
and only a shipment's last finalized day is retained. Both tables are partitioned by shipment ID range.
A micro-batch reads only its own partitions, plus those with recent events when the drop date advances.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lanewise.functions.dates import DEFAULT_WINDOW_DAYS, in_event_window
from lanewise.functions.otif import IS_DELIVERY
from lanewise.operators.frames import aggregate, over, union_by_name, with_columns
from lanewise.schema import BIGINT, BOOLEAN, DATE, EVENTS, TIMESTAMP, Table, columns
from lanewise.session import concurrently
from lanewise.sources.store import Store, Transaction
from lanewise.streaming.jobs import DropOutOfOrder, create_transactional_writer

STALL_THRESHOLD_HOURS = 48

STALLED_SHIPMENTS = Table(
    "stalled_shipments",
    columns(
        shipment_id=BIGINT,
        silent_since=TIMESTAMP,
        resumed_at=TIMESTAMP,
        optional=["resumed_at"],
    ),
    id_range="shipment_id",
)
ACTIVITY = Table(
    "stalled_shipments_activity",
    columns(
        shipment_id=BIGINT,
        day=DATE,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        is_delivered=BOOLEAN,
    ),
    id_range="shipment_id",
)

# State keys for the latest drop date and the ID ranges with open gaps that have not yet exceeded the threshold.
CLOCK_KEY = "stalled_shipments_clock"
WATCHED_RANGES_KEY = "stalled_shipments_watched_ranges"


def watch_for_stalls(
    events: DataFrame, store: Store, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataStreamWriter:
    """Maintain ``STALLED_SHIPMENTS``, with one row per pre-delivery event gap over ``STALL_THRESHOLD_HOURS``.

    An open gap has a null ``resumed_at`` and is measured to the end of the latest drop date.
    A late-arriving event inside a gap splits or removes it. Drops must arrive in order: a micro-batch
    fails if it contains an event for a finalized day.
    """
    return create_transactional_writer(
        events.select(*EVENTS.key, "run_date"),
        store,
        STALLED_SHIPMENTS.name,
        lambda txn, batch: _update_alerts(txn, batch, window_days),
    )


def _update_alerts(txn: Transaction, batch: DataFrame, window_days: int) -> None:
    valid_event_date = F.when(in_event_window(window_days), F.expr("date(event_time)"))
    max_run_date, min_event_date = batch.agg(
        F.max("run_date"), F.min(valid_event_date)
    ).first()
    if max_run_date is None:
        return
    txn.create(ACTIVITY, STALLED_SHIPMENTS)
    lookback = timedelta(window_days - 1)
    previous_date = (
        date.fromisoformat(txn.notes[CLOCK_KEY])
        if CLOCK_KEY in txn.notes
        else date.min + lookback
    )
    if min_event_date and min_event_date < previous_date - lookback:
        raise DropOutOfOrder(
            f"events of {min_event_date} came after the drop of {previous_date}"
        )
    as_of_date = max(previous_date, max_run_date)
    watched_ranges = set(txn.notes.get(WATCHED_RANGES_KEY, []))

    valid_events = batch.where(in_event_window(window_days))
    id_ranges = set(txn.partitions_of(ACTIVITY, valid_events)) | (
        watched_ranges if as_of_date > previous_date else set()
    )
    activity = txn.keep(
        _aggregate_daily_activity(
            union_by_name(
                [txn.read(ACTIVITY, id_ranges), _events_to_activity(valid_events)]
            )
        )
    )
    end_of_day = f"TIMESTAMP_NTZ '{as_of_date}' + INTERVAL '1' DAY"
    is_stalled = f"coalesce(resumed_at, {end_of_day}) - silent_since > INTERVAL '{STALL_THRESHOLD_HOURS}' HOUR"
    gaps = activity.where("NOT is_delivered").selectExpr(
        "shipment_id", "last_at AS silent_since", "resumed_at"
    )
    finalized_stalls = txn.read(STALLED_SHIPMENTS, id_ranges).where(
        f"date(resumed_at) < DATE '{previous_date - lookback}'"
    )
    retained_activity = activity.where(
        f"resumed_at IS NULL OR date(resumed_at) >= DATE '{as_of_date - lookback}'"
    )
    with concurrently(txn.spark) as submit:
        submit(
            txn.overwrite,
            STALLED_SHIPMENTS,
            id_ranges,
            finalized_stalls.union(gaps.where(is_stalled)).distinct(),
        )
        submit(txn.overwrite, ACTIVITY, id_ranges, retained_activity)
        pending_ranges = txn.partitions_of(
            ACTIVITY, gaps.where(f"resumed_at IS NULL AND NOT {is_stalled}")
        )
    txn.notes |= {
        CLOCK_KEY: str(as_of_date),
        WATCHED_RANGES_KEY: sorted(watched_ranges - id_ranges | set(pending_ranges)),
    }


def _events_to_activity(events: DataFrame) -> DataFrame:
    time_exprs = [
        "date(event_time) AS day",
        "event_time AS first_at",
        "event_time AS last_at",
    ]
    return events.selectExpr(
        "shipment_id", *time_exprs, f"{IS_DELIVERY} AS is_delivered"
    )


def _aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    """Aggregate by shipment and day, with a cumulative delivery flag and the next active day's first event time."""
    aggregations = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        "is_delivered": "max(is_delivered)",
    }
    daily_activity = aggregate(activity, ["shipment_id", "day"], **aggregations)
    window = over(["shipment_id"], "day")
    return with_columns(
        daily_activity,
        is_delivered=f"max(is_delivered) {window}",
        resumed_at=f"lead(first_at) {window}",
    )
