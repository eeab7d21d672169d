"""Streaming jobs that ingest, deduplicate and count tracking events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lanewise.functions.dates import DEFAULT_WINDOW_DAYS, in_event_window
from lanewise.operators.frames import aggregate
from lanewise.schema import BIGINT, DATE, EVENTS, TEXT, Table, columns
from lanewise.sources.store import Store
from lanewise.streaming.jobs import create_transactional_writer, create_event_log_writer

RAW_EVENTS = "stg_tracking_events_streamed"
UNIQUE_EVENTS = "tracking_events_unique"
EVENT_COUNTS = Table(
    "event_counts",
    columns(event_date=DATE, event_type=TEXT, event_count=BIGINT),
    key=["event_date", "event_type"],
)

SECONDS_PER_DAY = 86_400

# The initial watermark drops rows at or before the Unix epoch, so count days from before year 1 instead.
EPOCH_OFFSET_DAYS = 720_000


def ingest_events(events: DataFrame, store: Store) -> DataStreamWriter:
    """Append all rows unchanged to the ``RAW_EVENTS`` event log, partitioned by run date."""
    return create_event_log_writer(events, store, RAW_EVENTS).partitionBy("run_date")


def deduplicate_events(
    events: DataFrame, store: Store, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataStreamWriter:
    """Deduplicate events that arrive within the window and append them to the ``UNIQUE_EVENTS`` event log."""
    return create_event_log_writer(
        unique_events(events, window_days).select(*EVENTS.columns), store, UNIQUE_EVENTS
    )


def count_events(
    events: DataFrame, store: Store, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataStreamWriter:
    """Upsert counts of :func:`unique_events` by day and type into ``EVENT_COUNTS`` after each micro-batch."""
    deduplicated = unique_events(events.select(*EVENTS.key, "run_date"), window_days)
    counts = aggregate(
        deduplicated,
        ["event_day", "event_type"],
        event_date="min(date(event_time))",
        event_count="count(*)",
    )
    writer = create_transactional_writer(
        counts,
        store,
        EVENT_COUNTS.name,
        lambda txn, batch: txn.upsert(EVENT_COUNTS, batch),
    )
    return writer.outputMode("update")


def unique_events(events: DataFrame, window_days: int) -> DataFrame:
    """Return deduplicated events dated within the window of their feed drop. Drops must arrive in order.

    The window filter runs before the watermark, so a bad timestamp cannot advance it into the future.
    The watermark lags the latest event day by a full window: no valid row is discarded, and an event's
    state is evicted as soon as no later drop can contain a duplicate. ``jobs.catch_up`` sorts a backlog
    by drop, and ``jobs.run`` fails if a drop arrives out of order.
    """
    day_number = f"unix_date(date(event_time)) + {EPOCH_OFFSET_DAYS}"
    event_day = f"timestamp_seconds({SECONDS_PER_DAY}L * ({day_number})) AS event_day"
    valid_events = events.where(in_event_window(window_days)).selectExpr("*", event_day)
    return valid_events.withWatermark(
        "event_day", f"{window_days} days"
    ).dropDuplicates([*EVENTS.key, "event_day"])
