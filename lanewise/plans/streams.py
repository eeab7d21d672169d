"""Streaming jobs. Each runs until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.frames import aggregate
from lanewise.schema import (
    EVENT_DETAILS,
    EVENTS,
    FACT_ORDERS,
    FACT_SHIPMENTS,
    ORDERS,
    SHIPMENTS,
)
from lanewise.sources.feeds import FeedFolder
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from lanewise.streaming import deliveries, events, loads, stalls
from lanewise.streaming.jobs import catch_up, read_event_log, run
from lanewise.warehouse.load import load_drops
from lanewise.warehouse.setup import bootstrap


def stream_event_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append tracking files to staging exactly once, and summarise the ingested rows per run date and event type."""
    store = Store(spark)
    run(events.ingest_events(FeedFolder(spark, input_dir).stream(EVENTS), store))
    return aggregate(
        read_event_log(store, events.RAW_EVENTS),
        ["run_date", "event_type"],
        landed_rows="count(*)",
        rows_without_city="count_if(event_city IS NULL)",
        first_event_time="min(event_time)",
        last_event_time="max(event_time)",
    )


def stream_event_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate tracking events and drop rows outside the three-day lookback window."""
    store = Store(spark)
    catch_up(events.deduplicate_events, FeedFolder(spark, input_dir), EVENTS, store)
    return read_event_log(store, events.UNIQUE_EVENTS).select(
        *EVENTS.key, *EVENT_DETAILS, "run_date"
    )


def stream_event_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally count distinct tracking events per day and event type."""
    store = Store(spark)
    catch_up(events.count_events, FeedFolder(spark, input_dir), EVENTS, store)
    return store.read(events.EVENT_COUNTS)


def stream_event_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream events into the event fact table using the daily load's rules, and return row counts per batch."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    load_drops(
        store,
        records,
        records.drop_dates([SHIPMENTS]),
        facts=[FACT_SHIPMENTS],
        job=f"load_{FACT_SHIPMENTS}",
    )
    catch_up(loads.load_events, FeedFolder(spark, input_dir), EVENTS, store)
    return loads.event_load_counts(store)


def stream_order_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert changes into the order fact table, tolerating out-of-order arrival, and return the current orders."""
    store = Store(spark)
    bootstrap(store, read_staged_records(spark, input_dir), FACT_ORDERS.dimensions)
    run(loads.load_orders(FeedFolder(spark, input_dir).stream(ORDERS), store))
    orders = store.read(FACT_ORDERS).withColumnRenamed("last_run_date", "run_date")
    return orders.select(*ORDERS.columns, "first_run_date")


def stream_first_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each shipment's earliest delivery time, regardless of how late the event arrives."""
    store = Store(spark)
    run(
        deliveries.track_first_deliveries(
            FeedFolder(spark, input_dir).stream(EVENTS), store
        )
    )
    return store.read(deliveries.FIRST_DELIVERIES)


def stream_otif_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh the dashboard's daily OTIF metrics as delivery events arrive."""
    store = Store(spark)
    run(
        deliveries.refresh_live_otif(
            FeedFolder(spark, input_dir).stream(EVENTS),
            store,
            read_staged_records(spark, input_dir),
        )
    )
    return store.read(deliveries.LIVE_OTIF)


def stream_stalled_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emit an alert whenever an in-transit shipment has no tracking events for more than two days."""
    store = Store(spark)
    catch_up(stalls.watch_for_stalls, FeedFolder(spark, input_dir), EVENTS, store)
    return store.read(stalls.STALLED_SHIPMENTS)
