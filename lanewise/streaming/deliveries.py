"""Incrementally update first delivery times and the derived OTIF metrics from streaming events.

Delivery events can arrive arbitrarily late, so a watermark could never evict streaming aggregation state.
State is instead stored in tables partitioned by ID range. Each micro-batch reads and rewrites only the
partitions containing its shipments and order lines, regardless of the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lanewise.functions.measures import rate
from lanewise.functions.otif import IN_FULL, IS_DELIVERY, ON_TIME
from lanewise.operators import status
from lanewise.operators.frames import aggregate, union_by_name
from lanewise.operators.sizes import prefilter_by_id
from lanewise.operators.skew import Salt
from lanewise.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LINE_KEY,
    SHIPMENT_LINES,
    TIMESTAMP,
    Table,
    columns,
)
from lanewise.sources.records import Records
from lanewise.sources.store import Store, Transaction
from lanewise.streaming.jobs import create_transactional_writer

FIRST_DELIVERIES = Table(
    "first_deliveries",
    columns(shipment_id=BIGINT, delivered_at=TIMESTAMP, first_reported_at=TIMESTAMP),
    key=["shipment_id"],
    id_range="shipment_id",
)
LIVE_OTIF = Table(
    "otif_daily_live",
    columns(
        promised_delivery_date=DATE,
        order_lines=BIGINT,
        delivered_lines=BIGINT,
        otif_lines=BIGINT,
        otif_rate=DOUBLE,
    ),
)

# State tables for LIVE_OTIF: the delivery promise for each leg's order line, and each line's earliest
# known delivery with the deltas it contributed to the metrics.
PROMISED_LEGS = Table(
    "otif_live_legs",
    columns(
        shipment_id=BIGINT,
        order_id=BIGINT,
        line_number=INT,
        promised_delivery_date=DATE,
        in_full=BOOLEAN,
    ),
    id_range="shipment_id",
)
LINE_DELIVERIES = Table(
    "otif_live_lines",
    columns(
        order_id=BIGINT,
        line_number=INT,
        promised_delivery_date=DATE,
        actual_delivery_at=TIMESTAMP,
        is_otif=INT,
        delivered_lines=INT,
        otif_lines=INT,
    ),
    key=LINE_KEY,
    id_range="order_id",
)


def track_first_deliveries(events: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each shipment's earliest delivery time and earliest delivery report time in ``FIRST_DELIVERIES``."""

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        aggregations = {
            "delivered_at": "min(delivered_at)",
            "first_reported_at": "min(first_reported_at)",
        }
        stored = prefilter_by_id(
            txn.read_around(FIRST_DELIVERIES, batch), batch, "shipment_id"
        )
        existing = stored.selectExpr(
            "shipment_id", f"struct({', '.join(aggregations)}) AS known"
        )
        is_earlier = " OR ".join(f"{name} < known.{name}" for name in aggregations)
        updates = (
            aggregate(batch, ["shipment_id"], **aggregations)
            .join(existing, "shipment_id", "left")
            .where(f"known IS NULL OR {is_earlier}")
            .selectExpr(
                "shipment_id",
                *(f"least({name}, known.{name}) AS {name}" for name in aggregations),
            )
        )
        txn.upsert(FIRST_DELIVERIES, updates)

    return create_transactional_writer(
        _select_deliveries(events), store, FIRST_DELIVERIES.name, upsert_batch
    )


def refresh_live_otif(
    events: DataFrame, store: Store, orders: Records
) -> DataStreamWriter:
    """Maintain ``LIVE_OTIF`` for the lines, promises and legs in ``orders`` when the job first starts.

    Each micro-batch applies deltas for its own lines; the metrics are never fully recomputed.
    """

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        _apply_otif_deltas(
            txn, txn.upsert(LINE_DELIVERIES, _compute_delivery_deltas(batch, txn, salt))
        )

    with store.transaction() as txn:
        if not txn.has(PROMISED_LEGS):
            _initialize_live_otif(txn, orders)
    salt = Salt.measure(store.read(PROMISED_LEGS), ["shipment_id"], SHIPMENT_LINES.key)
    return create_transactional_writer(
        _select_deliveries(events).drop("first_reported_at"),
        store,
        LIVE_OTIF.name,
        upsert_batch,
    )


def _select_deliveries(events: DataFrame) -> DataFrame:
    return events.where(IS_DELIVERY).selectExpr(
        "shipment_id", "event_time AS delivered_at", "ingested_at AS first_reported_at"
    )


def _initialize_live_otif(txn: Transaction, orders: Records) -> None:
    """Precompute the event-independent state and initialize each promised date with zero deliveries."""
    salt = orders.salt(LINE_KEY, SHIPMENT_LINES)
    lines = (
        status.promised_lines(orders)
        .where(orders.calendar.holds("promised_delivery_date"))
        .drop("run_date")
    )
    legs = orders.joined(SHIPMENT_LINES, LINE_KEY, lines, how="inner")
    legs = salt.with_totals(legs, total_shipped_qty="sum(shipped_qty)")
    txn.replace(PROMISED_LEGS, legs.selectExpr("*", f"{IN_FULL} AS in_full"))
    _apply_otif_deltas(
        txn, lines.selectExpr("promised_delivery_date", "1 AS order_lines")
    )


def _compute_delivery_deltas(
    deliveries: DataFrame, txn: Transaction, salt: Salt
) -> DataFrame:
    """Return lines that are newly delivered or delivered earlier than recorded, with their metric deltas."""
    legs = prefilter_by_id(
        txn.read_around(PROMISED_LEGS, deliveries), deliveries, "shipment_id"
    )
    delivered_legs = salt.join(
        legs, aggregate(deliveries, ["shipment_id"], delivered_at="min(delivered_at)")
    )
    group_columns = [*LINE_KEY, "promised_delivery_date", "in_full"]
    lines = txn.keep(
        aggregate(delivered_legs, group_columns, actual_delivery_at="min(delivered_at)")
    )
    stored = prefilter_by_id(txn.read_around(LINE_DELIVERIES, lines), lines, "order_id")
    existing = stored.selectExpr(
        *LINE_KEY, "struct(actual_delivery_at, is_otif) AS known"
    )
    return (
        lines.join(existing, LINE_KEY, "left")
        .where("known IS NULL OR actual_delivery_at < known.actual_delivery_at")
        .selectExpr("*", f"int(in_full AND {ON_TIME}) AS is_otif")
        .selectExpr(
            "*",
            "int(known IS NULL) AS delivered_lines",
            "is_otif - coalesce(known.is_otif, 0) AS otif_lines",
        )
    )


def _apply_otif_deltas(txn: Transaction, deltas: DataFrame) -> None:
    """Add ``deltas`` to ``LIVE_OTIF`` by rewriting the table, which has at most one row per calendar day."""
    counts = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("order_lines", "delivered_lines", "otif_lines")
    }
    daily_totals = aggregate(
        union_by_name([txn.read(LIVE_OTIF), deltas]),
        ["promised_delivery_date"],
        **counts,
    )
    txn.replace(
        LIVE_OTIF,
        daily_totals.withColumn("otif_rate", rate("otif_lines", "order_lines")),
    )
