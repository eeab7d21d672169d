"""Maintain the daily OTIF table incrementally, so cost scales with a load's changes rather than the full history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lanewise.functions.measures import rate
from lanewise.functions.otif import IS_DELIVERY
from lanewise.operators.frames import aggregate, union_by_name
from lanewise.operators.kpis import daily_otif
from lanewise.operators.sizes import prefilter_by_id
from lanewise.operators.skew import Salt
from lanewise.operators.status import line_status
from lanewise.schema import (
    BIGINT,
    EVENTS,
    FACT_EVENTS,
    FACT_ORDER_LINES,
    FACT_PROMISES,
    FACT_SHIPMENT_LINES,
    LINE_KEY,
    SHIPMENT_LINES,
    TEXT,
    TIMESTAMP,
    Table,
    columns,
)
from lanewise.sources.records import (
    CALENDAR,
    LoadedRecords,
    StagedRecords,
    read_calendar,
)
from lanewise.sources.store import Store, Snapshot, Transaction

DAILY_OTIF = "otif_daily"
LINE_FACTS = (FACT_ORDER_LINES, FACT_PROMISES, FACT_SHIPMENT_LINES)

# Earliest delivery event per shipment. Unlike the event fact, this table can be read by shipment ID range.
EARLIEST_DELIVERIES = Table(
    "otif_daily_deliveries",
    columns(shipment_id=BIGINT, event_type=TEXT, event_time=TIMESTAMP),
    key=["shipment_id"],
    id_range="shipment_id",
)


def get_current_otif(store: Store) -> DataFrame:
    """Return the ``DAILY_OTIF`` table, fully recomputing it from the facts only if it is missing or stale."""
    with store.transaction() as changes:
        if not _is_current(changes, DAILY_OTIF):
            records = LoadedRecords(changes)
            changes.replace(
                DAILY_OTIF, daily_otif(line_status(records), records.calendar)
            )
            _mark_current(changes, DAILY_OTIF)
    return store.read(DAILY_OTIF)


def update_otif_incrementally(
    store: Store, previous_snapshot: Snapshot, since: date
) -> None:
    """Update the daily OTIF with the fact changes from drops dated ``since`` or later.

    Does nothing unless the table was up to date in ``previous_snapshot``.
    """
    if not _is_current(previous_snapshot, DAILY_OTIF):
        return
    with store.transaction() as changes:
        if not _is_current(previous_snapshot, EARLIEST_DELIVERIES):
            changes.replace(
                EARLIEST_DELIVERIES,
                _get_earliest_deliveries(previous_snapshot.read(FACT_EVENTS)),
            )
        previous_deliveries = changes.snapshot()
        changed_shipments_df = changes.upsert(
            EARLIEST_DELIVERIES, _find_earlier_deliveries(changes, previous_snapshot)
        ).select("shipment_id")
        changed_dfs = [
            changes.added_since(previous_snapshot, fact).where(
                f"last_run_date >= DATE '{since}'"
            )
            for fact in LINE_FACTS
        ]
        shipment_lines_df = _read_rows_by_keys(
            changes, FACT_SHIPMENT_LINES, changed_shipments_df
        )
        affected_keys_df = changes.keep(
            union_by_name(
                df.select(*LINE_KEY) for df in [*changed_dfs, shipment_lines_df]
            ).distinct()
        )

        retractions_df = _compute_otif_for_lines(
            affected_keys_df, previous_snapshot, previous_deliveries, changes
        ).selectExpr(
            "promised_delivery_date",
            "-order_lines AS order_lines",
            "-otif_lines AS otif_lines",
        )
        daily_df = aggregate(
            union_by_name(
                [
                    previous_snapshot.read(DAILY_OTIF),
                    retractions_df,
                    _compute_otif_for_lines(
                        affected_keys_df, changes, changes, changes
                    ),
                ]
            ),
            ["promised_delivery_date"],
            order_lines="sum(order_lines)",
            otif_lines="sum(otif_lines)",
            otif_rate=rate("sum(otif_lines)", "sum(order_lines)"),
        )
        changes.replace(DAILY_OTIF, daily_df.where("order_lines > 0"))
        _mark_current(changes, DAILY_OTIF, EARLIEST_DELIVERIES)


def _get_earliest_deliveries(events_df: DataFrame) -> DataFrame:
    return aggregate(
        events_df.where(IS_DELIVERY),
        ["shipment_id", "event_type"],
        event_time="min(event_time)",
    )


def _find_earlier_deliveries(
    snapshot: Snapshot, previous_snapshot: Snapshot
) -> DataFrame:
    """Return new deliveries that are a shipment's first or precede its earliest known delivery.

    Later deliveries do not affect OTIF, and skipping them avoids recomputing the catch-all shipment's lines.
    """
    new_df = snapshot.added_since(previous_snapshot, FACT_EVENTS).where(IS_DELIVERY)
    existing_df = snapshot.read_around(EARLIEST_DELIVERIES, new_df).selectExpr(
        "shipment_id", "event_time AS known_time"
    )
    return (
        _get_earliest_deliveries(new_df)
        .join(existing_df, "shipment_id", "left")
        .where("known_time IS NULL OR event_time < known_time")
    )


def _compute_otif_for_lines(
    line_keys_df: DataFrame,
    fact_snapshot: Snapshot,
    delivery_snapshot: Snapshot,
    changes: Transaction,
) -> DataFrame:
    """Compute the daily OTIF for the given order lines from the given fact and delivery snapshots."""
    feed_dfs = {
        fact.feed: _read_rows_by_keys(fact_snapshot, fact, line_keys_df).selectExpr(
            "*", "last_run_date AS run_date"
        )
        for fact in LINE_FACTS
    }
    feed_dfs[SHIPMENT_LINES] = changes.keep(feed_dfs[SHIPMENT_LINES])
    feed_dfs[EVENTS] = _read_rows_by_keys(
        delivery_snapshot,
        EARLIEST_DELIVERIES,
        feed_dfs[SHIPMENT_LINES].select("shipment_id").distinct(),
    )
    return daily_otif(
        line_status(StagedRecords(fact_snapshot.spark, feed_dfs.__getitem__)),
        read_calendar(fact_snapshot),
    )


def _read_rows_by_keys(
    snapshot: Snapshot, table: Table, keys_df: DataFrame
) -> DataFrame:
    df = (
        snapshot.read_around(table, keys_df)
        if table.id_range in keys_df.columns
        else snapshot.read(table)
    )
    df = prefilter_by_id(df, keys_df, keys_df.columns[0])
    return Salt.measure(df, keys_df.columns, table.key).join(
        df, keys_df, "left_semi", may_be_small=True
    )


def _get_lineage_versions(snapshot: Snapshot, table: Table | str) -> list:
    """Return the version markers of a derived table and its upstream sources, used to detect staleness."""
    table_names = map(str, (table, *LINE_FACTS, FACT_EVENTS))
    return [
        snapshot.notes.get(CALENDAR),
        *(
            snapshot.has(name) and snapshot.tables[name].last_write_id
            for name in table_names
        ),
    ]


def _is_current(snapshot: Snapshot, table: Table | str) -> bool:
    return snapshot.notes.get(str(table)) == _get_lineage_versions(snapshot, table)


def _mark_current(changes: Transaction, *tables: Table | str) -> None:
    changes.notes |= {
        str(table): _get_lineage_versions(changes, table) for table in tables
    }
