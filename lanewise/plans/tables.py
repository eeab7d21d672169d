"""Load a single dimension or fact table with only its dependencies, and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.dates import DEFAULT_CALENDAR
from lanewise.operators.calendar import order_volume
from lanewise.operators.frames import union_by_name
from lanewise.schema import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LANE,
    DIM_PRODUCT,
    DIM_WAREHOUSE,
    EVENT_DETAILS,
    EVENTS,
    FACT_EVENTS,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    FACT_PROMISES,
    FACT_SHIPMENT_LINES,
    FACT_SHIPMENTS,
    FACTS,
    LANE_DETAILS,
    LANE_KEY,
    LINE_KEY,
    SHIPMENTS,
    Dimension,
    Fact,
)
from lanewise.session import concurrently
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from lanewise.warehouse import dimensions, repair
from lanewise.warehouse.load import load_drops
from lanewise.warehouse.lookalikes import merge_duplicate_members
from lanewise.warehouse.screening import get_first_accepted_dates
from lanewise.warehouse.setup import bootstrap, fill_calendar


def calendar_order_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Populate the date dimension and return daily order volume, including days with no orders."""
    store = Store(spark)
    with store.transaction() as txn:
        fill_calendar(txn, DEFAULT_CALENDAR)
    return order_volume(store.read(DIM_DATE), read_staged_records(spark, input_dir))


def seed_lane_network(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a lane from every warehouse city to every destination served, with a placeholder for unknown distances."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    bootstrap(store, records, [DIM_WAREHOUSE, DIM_LANE])
    return dimensions.seed_lane_network(store, records).select(
        *LANE_KEY, "distance_km", "is_new", "is_placeholder"
    )


def load_dim_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the customer dimension from all order batches. Existing customers keep their IDs; new ones get unused IDs."""
    (customers,) = _load_dimensions(spark, input_dir, DIM_CUSTOMER)
    return customers.select(
        "customer_code",
        "customer_id",
        "customer_name",
        "customer_segment",
        "country",
        "region",
        "is_new",
    )


def load_dim_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the product dimension from all order-line batches, flagging newly inserted products."""
    (products,) = _load_dimensions(spark, input_dir, DIM_PRODUCT)
    return products.select(
        "sku", "product_id", "product_name", "product_category", "uom", "is_new"
    )


def load_dim_carrier_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the carrier and warehouse dimensions from all shipment batches and return their union."""

    def to_common_schema(members: DataFrame, dim_name: str) -> DataFrame:
        column_mapping = {
            f"{dim_name}_code": "code",
            f"{dim_name}_id": "member_id",
            f"{dim_name}_name": "name",
        }
        return members.withColumnsRenamed(column_mapping).selectExpr(
            "*", f"'{dim_name}' AS dimension"
        )

    carriers, warehouses = _load_dimensions(
        spark, input_dir, DIM_CARRIER, DIM_WAREHOUSE
    )
    return union_by_name(
        [
            to_common_schema(carriers, "carrier"),
            to_common_schema(warehouses, "warehouse"),
        ]
    ).select(
        "dimension",
        "code",
        "member_id",
        "name",
        "carrier_type",
        "country",
        "region",
        "city",
        "is_new",
    )


def load_dim_lane(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the lane dimension from all shipment batches. A lane's latest shipment sets its regions and distance."""
    (lanes,) = _load_dimensions(spark, input_dir, DIM_LANE)
    return lanes.select(*LANE_KEY, "lane_id", *LANE_DETAILS, "is_new")


def load_fact_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the order fact table: each order's latest accepted version, with customer and service level foreign keys."""
    orders = _load_facts(spark, input_dir, FACT_ORDERS).read(FACT_ORDERS)
    dimension_keys = ["customer_code", "customer_id", "service_level_id"]
    return orders.select(
        "order_id",
        *dimension_keys,
        "order_created_at",
        "order_status",
        "created_date_id",
    )


def load_fact_order_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the order-line fact table with product foreign keys. Surrogate keys stay stable across updates."""
    lines = _load_facts(spark, input_dir, FACT_ORDER_LINES).read(FACT_ORDER_LINES)
    value_cols = [
        "ordered_qty",
        "line_status",
        "order_line_created_at",
        "created_date_id",
    ]
    return lines.select(*LINE_KEY, "order_line_id", "sku", "product_id", *value_cols)


def load_fact_promises(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the promise fact table, keeping the most recently received promise for each loaded order line."""
    promises = _load_facts(spark, input_dir, FACT_ORDER_LINES, FACT_PROMISES).read(
        FACT_PROMISES
    )
    return promises.select(*LINE_KEY, *FACT_PROMISES.tracked, *FACT_PROMISES.date_ids)


def load_fact_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the shipment fact table with carrier, warehouse and lane foreign keys."""
    shipments = _load_facts(spark, input_dir, FACT_SHIPMENTS).read(FACT_SHIPMENTS)
    dimension_keys = [
        "carrier_code",
        "warehouse_code",
        *LANE_KEY,
        "carrier_id",
        "warehouse_id",
        "lane_id",
    ]
    return shipments.select(
        "shipment_id",
        *dimension_keys,
        "shipment_created_at",
        "actual_ship_at",
        "created_date_id",
    )


def load_fact_shipment_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load shipped quantities per accepted shipment and loaded order line. Corrections overwrite earlier values."""
    store = _load_facts(spark, input_dir, FACT_ORDER_LINES, FACT_SHIPMENT_LINES)
    return store.read(FACT_SHIPMENT_LINES).select(
        *FACT_SHIPMENT_LINES.key, "shipment_line_id", "shipped_qty"
    )


def load_fact_tracking_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the event fact table, deduplicated to each event's first arrival within the three-day lookback window."""
    events = _load_facts(spark, input_dir, FACT_EVENTS).read(FACT_EVENTS)
    return events.select(*EVENTS.key, "event_id", *EVENT_DETAILS, "event_date_id")


def late_event_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load events, then recover and return those that qualify given a two-week window and late-arriving shipments."""
    parent_keys = {
        SHIPMENTS: get_first_accepted_dates(
            read_staged_records(spark, input_dir), SHIPMENTS
        )
    }
    recovered = repair.recover_late_events(
        _load_facts(spark, input_dir, FACT_EVENTS), outside_parents=parent_keys
    )
    arrival_exprs = [
        "first_run_date AS run_date",
        "datediff(first_run_date, date(event_time)) AS days_behind",
    ]
    return recovered.selectExpr(*EVENTS.key, *arrival_exprs, *EVENT_DETAILS)


def late_parent_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all facts except events, then retry rows that arrived before their parent and return each row's outcome."""
    store = _load_facts(
        spark, input_dir, *(fact for fact in FACTS if fact is not FACT_EVENTS)
    )
    return repair.recover_orphans(store).select(
        "table_name", *LINE_KEY, "shipment_id", "run_date", "outcome"
    )


def lookalike_member_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load orders, lines and shipments, then merge dimension members duplicated by typos and remap their facts."""
    store = _load_facts(spark, input_dir, FACT_ORDERS, FACT_ORDER_LINES, FACT_SHIPMENTS)
    return merge_duplicate_members(store, read_staged_records(spark, input_dir))


def milestone_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Import the reported events, then backfill and return an estimated event for each missing shipment milestone."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    repair.import_events(store, records)
    backfilled = repair.backfill_milestones(store, records)
    return backfilled.select(*EVENTS.key, *EVENT_DETAILS, "event_date_id")


def _load_dimensions(
    spark: SparkSession, input_dir: str, *wanted: Dimension
) -> list[DataFrame]:
    """Seed the given dimensions, upsert all batches and return each dimension's members with an ``is_new`` flag."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    bootstrap(store, records, wanted)
    seed_snapshot = store.snapshot()
    with store.transaction() as txn, concurrently(spark) as submit:
        for dimension in wanted:
            submit(dimensions.upsert_members, txn, dimension, records)
    return [
        store.read(table).selectExpr(
            "*", f"{table.surrogate} > {seed_snapshot.last_surrogate(table)} AS is_new"
        )
        for table in wanted
    ]


def _load_facts(spark: SparkSession, input_dir: str, *facts: Fact) -> Store:
    """Return a new store loaded with all batches of ``facts``. For parents outside ``facts``, compute only the keys."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    feeds = [fact.feed for fact in facts]
    parent_keys = {
        parent: get_first_accepted_dates(records, parent)
        for feed in feeds
        for parent in feed.parents
        if parent not in feeds
    }
    bootstrap(
        store, records, [dimension for fact in facts for dimension in fact.dimensions]
    )
    load_drops(
        store,
        records,
        records.drop_dates(feeds),
        facts=facts,
        job=f"load_{facts[-1]}",
        outside_parents=parent_keys,
    )
    return store
