"""Streaming fact loads. Each micro-batch goes through the batch loader, so both follow the same rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lanewise.operators.frames import aggregate, union_by_name
from lanewise.schema import (
    BIGINT,
    DATE,
    EVENTS,
    FACT_EVENTS,
    FACT_ORDERS,
    LOAD_QUARANTINE,
    RECOVERED_ROWS,
    TEXT,
    TIMESTAMP,
    Fact,
    Feed,
    Table,
    columns,
)
from lanewise.sources.records import StagedRecords
from lanewise.sources.store import Store, Snapshot, Transaction
from lanewise.streaming.jobs import for_each_batch
from lanewise.warehouse.load import load_drops
from lanewise.warehouse.options import DEFAULT_OPTIONS, LoadOptions

# Accepted rows that duplicate an event already loaded from another feed drop.
DUPLICATE_EVENTS = Table(
    "etl_repeated_events",
    columns(shipment_id=BIGINT, event_type=TEXT, event_time=TIMESTAMP, run_date=DATE),
    key=[*EVENTS.key, "run_date"],
    partition="run_date",
)


def load_orders(
    orders: DataFrame, store: Store, options: LoadOptions = DEFAULT_OPTIONS
) -> DataStreamWriter:
    """Upsert into the order fact table, keeping the latest drop's version regardless of arrival order."""
    return _load(orders, store, FACT_ORDERS, options)


def load_events(
    events: DataFrame,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
    outside_parents: Mapping[Feed, DataFrame] | None = None,
) -> DataStreamWriter:
    """Append new events for known shipments to the event fact table, and record duplicates.

    If the stream uses a separate store, pass the shipments in ``outside_parents``.
    """

    def record_duplicates(txn: Transaction, _: Fact, outcomes: DataFrame) -> None:
        txn.upsert(
            DUPLICATE_EVENTS,
            outcomes.where("outcome = 'unchanged' AND NOT run_date <=> first_run_date"),
        )

    return _load(
        events,
        store,
        FACT_EVENTS,
        options,
        outside_parents=outside_parents,
        after_merge=record_duplicates,
    )


def event_load_counts(snapshot: Snapshot) -> DataFrame:
    """Count appended, duplicate and rejected event rows per feed drop.

    Counts come from the tables that store the rows. The audit counts per batch, so it would
    double-count a row that is redelivered in a later batch.
    """
    superseded = snapshot.read(RECOVERED_ROWS).where(
        f"table_name = '{EVENTS}' AND outcome = 'superseded'"
    )
    outcome_dfs = [
        superseded.selectExpr("run_date", "1 AS repeated"),
        snapshot.read(FACT_EVENTS).selectExpr(
            "first_run_date AS run_date", "1 AS appended"
        ),
        snapshot.read(DUPLICATE_EVENTS).selectExpr("run_date", "1 AS repeated"),
        snapshot.read(LOAD_QUARANTINE)
        .where(f"table_name = '{EVENTS}'")
        .selectExpr("run_date", "1 AS rejected"),
    ]
    return aggregate(
        union_by_name(outcome_dfs).where("run_date IS NOT NULL"),
        ["run_date"],
        appended_rows="count(appended)",
        duplicate_rows="count(repeated)",
        rejected_rows="count(rejected)",
    )


def _load(
    stream: DataFrame, store: Store, fact: Fact, options: LoadOptions, **load_kwargs
) -> DataStreamWriter:
    job = f"stream_{fact}"

    def load_batch(batch: DataFrame) -> None:
        staged = StagedRecords(store.spark, {fact.feed: batch}.__getitem__)
        run_dates = staged.drop_dates([fact.feed])
        load_drops(
            store,
            staged,
            run_dates,
            options,
            facts=[fact],
            job=job,
            are_whole=False,
            **load_kwargs,
        )

    return for_each_batch(stream, store, job, load_batch)
