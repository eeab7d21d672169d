"""Incrementally refresh the derived tables: daily OTIF and the promise history.

Each table's high-water mark (the last processed drop date) is saved in the store's metadata and committed
atomically with its rows. Drops up to that date are not reprocessed, so refreshes are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.measures import rate
from lanewise.functions.otif import IS_DELIVERY
from lanewise.operators.frames import aggregate, empty_frame, union_by_name
from lanewise.operators.kpis import daily_otif
from lanewise.operators.promises import build_promise_periods
from lanewise.operators.sizes import filter_by_keys, prefilter_by_id
from lanewise.operators.status import line_status
from lanewise.operators.timeline import otif_changes_since
from lanewise.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    EVENTS,
    INT,
    LINE_KEY,
    ORDER_LINES,
    PROMISES,
    SHIPMENT_LINES,
    Feed,
    Table,
    columns,
)
from lanewise.sources.folders import Materializer
from lanewise.sources.records import StagedRecords
from lanewise.sources.store import Store, Snapshot

OTIF_FEEDS = (ORDER_LINES, PROMISES, SHIPMENT_LINES, EVENTS)

RUNNING_OTIF = Table(
    "otif_daily_running",
    columns(
        promised_delivery_date=DATE,
        order_lines=BIGINT,
        otif_lines=BIGINT,
        otif_rate=DOUBLE,
    ),
)
OTIF_CHANGES = Table(
    "otif_daily_changes",
    columns(
        promised_delivery_date=DATE,
        old_order_lines=BIGINT,
        old_otif_lines=BIGINT,
        new_order_lines=BIGINT,
        new_otif_lines=BIGINT,
    ),
)
PROMISE_HISTORY = Table(
    "promise_history",
    columns(
        order_id=BIGINT,
        line_number=INT,
        version=INT,
        promised_ship_date=DATE,
        promised_delivery_date=DATE,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        optional=["valid_to"],
    ),
    key=[*LINE_KEY, "version"],
    id_range="order_id",
)


def refresh_daily_otif(store: Store, drops: StagedRecords, through: date) -> DataFrame:
    """Refresh ``RUNNING_OTIF`` up to and including ``through``, and return the days whose counts changed.

    The first call does a full build. Later calls recompute only the order lines affected by new drops.
    """
    with store.transaction() as txn:
        high_water_mark = _get_high_water_mark(txn, RUNNING_OTIF)
        if high_water_mark and through <= high_water_mark:
            return empty_frame(store.spark, OTIF_CHANGES.schema)
        available_drops = drops.where(f"run_date <= DATE '{through}'")
        if high_water_mark:
            delta_df = otif_changes_since(
                _get_affected_line_history(available_drops, high_water_mark, txn.keep),
                high_water_mark,
            )
        else:
            delta_df = daily_otif(
                line_status(available_drops), available_drops.calendar
            )
        stored_df = txn.read(RUNNING_OTIF)
        changed_df = txn.replace(
            OTIF_CHANGES, _compute_changed_days(stored_df, delta_df)
        )
        updated_df = changed_df.where("new_order_lines > 0").select(
            "promised_delivery_date",
            F.expr("new_order_lines AS order_lines"),
            F.expr("new_otif_lines AS otif_lines"),
            rate("new_otif_lines", "new_order_lines").alias("otif_rate"),
        )
        txn.replace(
            RUNNING_OTIF,
            union_by_name(
                [
                    stored_df.join(changed_df, "promised_delivery_date", "left_anti"),
                    updated_df,
                ]
            ),
        )
        txn.notes[RUNNING_OTIF.name] = str(through)
    return changed_df


def refresh_promise_history(store: Store, drops: StagedRecords, through: date) -> None:
    """Refresh ``PROMISE_HISTORY`` up to and including ``through``, upserting only newly opened or closed periods."""
    with store.transaction() as txn:
        high_water_mark = _get_high_water_mark(txn, PROMISE_HISTORY)
        if high_water_mark and through <= high_water_mark:
            return
        new_drops, stored_df = drops.where(f"run_date <= DATE '{through}'"), txn.read(
            PROMISE_HISTORY
        )
        if high_water_mark:
            new_drops = new_drops.where(f"run_date > DATE '{high_water_mark}'")
            stored_df = filter_by_keys(
                txn.read_around(PROMISE_HISTORY, new_drops.versions(PROMISES)),
                new_drops.keys(PROMISES),
            )
        txn.upsert(
            PROMISE_HISTORY,
            build_promise_periods(new_drops, stored_df.where("is_current")),
        )
        txn.notes[PROMISE_HISTORY.name] = str(through)


def _get_high_water_mark(snapshot: Snapshot, table: Table) -> date | None:
    return (
        date.fromisoformat(snapshot.notes[table.name])
        if table.name in snapshot.notes
        else None
    )


def _get_affected_line_history(
    drops: StagedRecords, since: date, materialize: Materializer
) -> StagedRecords:
    """Return the full history of the order lines whose status may have been changed by a drop after ``since``."""

    def get_matching_rows(feed: Feed, keys_df: DataFrame) -> DataFrame:
        salt = drops.salt(keys_df.columns, feed)
        candidates_df = salt.without_hot_copies(
            prefilter_by_id(drops.versions(feed), keys_df, keys_df.columns[0])
        )
        return salt.join(candidates_df, keys_df, "left_semi", may_be_small=True)

    new_drops = drops.where(f"run_date > DATE '{since}'")
    delivered_ids_df = (
        new_drops.versions(EVENTS).where(IS_DELIVERY).select("shipment_id").distinct()
    )
    affected_dfs = [
        new_drops.versions(feed) for feed in (ORDER_LINES, PROMISES, SHIPMENT_LINES)
    ]
    affected_dfs.append(get_matching_rows(SHIPMENT_LINES, delivered_ids_df))
    line_keys_df = materialize(
        union_by_name(df.select(*LINE_KEY) for df in affected_dfs).distinct()
    )
    history = {
        feed: get_matching_rows(feed, line_keys_df) for feed in (ORDER_LINES, PROMISES)
    }
    history[SHIPMENT_LINES] = materialize(
        get_matching_rows(SHIPMENT_LINES, line_keys_df)
    )
    history[EVENTS] = prefilter_by_id(
        drops.versions(EVENTS), history[SHIPMENT_LINES], "shipment_id"
    )
    return StagedRecords(drops.spark, history.__getitem__, drops.calendar)


def _compute_changed_days(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Add ``delta_df`` to the stored counts and return the old and new counts for each day that changed."""
    daily_counts_df = aggregate(
        union_by_name([stored_df.selectExpr("*", "true AS is_stored"), delta_df]),
        ["promised_delivery_date"],
        old_order_lines="sum(if(is_stored, order_lines, 0))",
        old_otif_lines="sum(if(is_stored, otif_lines, 0))",
        new_order_lines="sum(order_lines)",
        new_otif_lines="sum(otif_lines)",
    )
    return daily_counts_df.where(
        "new_order_lines != old_order_lines OR new_otif_lines != old_otif_lines"
    )
