"""Central definitions of all warehouse tables: schemas, keys and relationships.

Parquet does not enforce these constraints. The readers, the load and the data quality checks all
derive their rules from these definitions, which keeps them consistent.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
KILOMETRES = DecimalType(8, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

LINE_KEY = ["order_id", "line_number"]
LANE_KEY = ["origin_country", "origin_city", "dest_country", "dest_city"]
LANE_DETAILS = ["origin_region", "dest_region", "distance_km"]
EVENT_DETAILS = ["ingested_at", "event_city", "event_country"]


def columns(optional: Collection[str] = (), **types: DataType) -> StructType:
    """Build a schema in which only the columns listed in ``optional`` are nullable."""
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in types.items()
        ]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with an optional natural ``key``, ``surrogate`` key and partitioning scheme.

    A table is partitioned by the ``partition`` column, by the SQL expression ``partition_value`` aliased to
    that name, or by ranges of the id column ``id_range``. A record's partition value must never change.
    """

    name: str
    schema: StructType = field(repr=False)
    key: list[str] = field(default_factory=list)
    surrogate: str | None = None
    partition: str | None = None
    partition_value: str | None = None
    id_range: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def id_columns(self) -> list[str]:
        return [self.surrogate] if self.surrogate else []

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed(Table):
    """A daily feed. ``key`` identifies a record, and each drop may contain a new version of it.

    ``dates`` must fall within the calendar, each of the ``parents`` is referenced by its own key columns,
    and ``value_lists`` defines the allowed values per column. Deduplication keeps the latest version
    of a record, or the earliest for an ``immutable`` feed, whose records never change.
    """

    partition: str | None = "run_date"
    dates: tuple[str, ...] = ()
    parents: tuple[Feed, ...] = ()
    value_lists: dict[str, tuple[str, ...]] = field(default_factory=dict)
    immutable: bool = False


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension that feeds reference by ``key``. ``label`` is the column with a member's display name."""

    label: str | None = None


@dataclass(frozen=True, eq=False, kw_only=True)
class Fact(Table):
    """The fact table for a feed: one row per record, with foreign keys to its ``dimensions``.

    ``tracked`` lists the columns that a new version overwrites. ``date_ids`` maps each yyyymmdd
    column to its source date or timestamp column.
    """

    feed: Feed
    tracked: list[str]
    dimensions: tuple[Dimension, ...]
    date_ids: dict[str, str]


ORDERS = Feed(
    "stg_orders",
    columns(
        order_id=BIGINT,
        customer_code=TEXT,
        service_level_code=TEXT,
        order_created_at=TIMESTAMP,
        order_status=TEXT,
        run_date=DATE,
    ),
    key=["order_id"],
    dates=("order_created_at",),
    value_lists={"order_status": ("CREATED", "CANCELLED", "CLOSED")},
)
ORDER_LINES = Feed(
    "stg_order_lines",
    columns(
        order_id=BIGINT,
        line_number=INT,
        sku=TEXT,
        ordered_qty=INT,
        line_status=TEXT,
        order_line_created_at=TIMESTAMP,
        run_date=DATE,
    ),
    key=LINE_KEY,
    dates=("order_line_created_at",),
    parents=(ORDERS,),
    value_lists={"line_status": ("OPEN", "CANCELLED", "CLOSED")},
)
PROMISES = Feed(
    "stg_promises",
    columns(
        order_id=BIGINT,
        line_number=INT,
        promised_ship_date=DATE,
        promised_delivery_date=DATE,
        promise_updated_at=TIMESTAMP,
        run_date=DATE,
    ),
    key=LINE_KEY,
    dates=("promised_ship_date", "promised_delivery_date"),
    parents=(ORDER_LINES,),
)
SHIPMENTS = Feed(
    "stg_shipments",
    columns(
        shipment_id=BIGINT,
        carrier_code=TEXT,
        warehouse_code=TEXT,
        origin_country=TEXT,
        origin_region=TEXT,
        origin_city=TEXT,
        dest_country=TEXT,
        dest_region=TEXT,
        dest_city=TEXT,
        distance_km=KILOMETRES,
        shipment_created_at=TIMESTAMP,
        actual_ship_at=TIMESTAMP,
        run_date=DATE,
        optional=[*LANE_DETAILS, "actual_ship_at"],
    ),
    key=["shipment_id"],
    dates=("shipment_created_at",),
)
SHIPMENT_LINES = Feed(
    "stg_shipment_lines",
    columns(
        shipment_id=BIGINT,
        order_id=BIGINT,
        line_number=INT,
        shipped_qty=INT,
        run_date=DATE,
    ),
    key=["shipment_id", *LINE_KEY],
    parents=(SHIPMENTS, ORDER_LINES),
)
EVENTS = Feed(
    "stg_tracking_events",
    columns(
        shipment_id=BIGINT,
        event_type=TEXT,
        event_time=TIMESTAMP,
        event_city=TEXT,
        event_country=TEXT,
        ingested_at=TIMESTAMP,
        run_date=DATE,
        optional=["event_city", "event_country"],
    ),
    key=["shipment_id", "event_type", "event_time"],
    dates=("event_time",),
    parents=(SHIPMENTS,),
    immutable=True,
)
FEEDS = (ORDERS, ORDER_LINES, PROMISES, SHIPMENTS, SHIPMENT_LINES, EVENTS)

# Maximum string length, in characters, that staging accepts for each feed column.
TEXT_WIDTHS = {
    "customer_code": 20,
    "service_level_code": 20,
    "order_status": 30,
    "sku": 30,
    "line_status": 30,
    "carrier_code": 20,
    "warehouse_code": 20,
    "origin_country": 60,
    "origin_region": 60,
    "origin_city": 80,
    "dest_country": 60,
    "dest_region": 60,
    "dest_city": 80,
    "event_type": 40,
    "event_city": 80,
    "event_country": 60,
}

# The standard tracking milestones, in shipment lifecycle order.
MILESTONES = ("PICKED_UP", "IN_TRANSIT", "AT_HUB", "OUT_FOR_DELIVERY", "DELIVERED")

DIM_DATE = Table(
    "dim_date",
    columns(
        date_id=INT,
        calendar_date=DATE,
        year=INT,
        month=INT,
        month_name=TEXT,
        week_of_year=INT,
        day_of_month=INT,
        day_of_week=INT,
        is_weekend=BOOLEAN,
    ),
    key=["date_id"],
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    columns(
        customer_id=BIGINT,
        customer_code=TEXT,
        customer_name=TEXT,
        customer_segment=TEXT,
        country=TEXT,
        region=TEXT,
        optional=["customer_segment", "country", "region"],
    ),
    key=["customer_code"],
    surrogate="customer_id",
    id_range="customer_id",
    label="customer_name",
)
DIM_PRODUCT = Dimension(
    "dim_product",
    columns(
        product_id=BIGINT,
        sku=TEXT,
        product_name=TEXT,
        product_category=TEXT,
        uom=TEXT,
        optional=["product_category", "uom"],
    ),
    key=["sku"],
    surrogate="product_id",
    label="product_name",
)
DIM_WAREHOUSE = Dimension(
    "dim_warehouse",
    columns(
        warehouse_id=BIGINT,
        warehouse_code=TEXT,
        warehouse_name=TEXT,
        country=TEXT,
        region=TEXT,
        city=TEXT,
        optional=["country", "region", "city"],
    ),
    key=["warehouse_code"],
    surrogate="warehouse_id",
    label="warehouse_name",
)
DIM_CARRIER = Dimension(
    "dim_carrier",
    columns(
        carrier_id=BIGINT,
        carrier_code=TEXT,
        carrier_name=TEXT,
        carrier_type=TEXT,
        optional=["carrier_type"],
    ),
    key=["carrier_code"],
    surrogate="carrier_id",
    label="carrier_name",
)
DIM_SERVICE_LEVEL = Dimension(
    "dim_service_level",
    columns(
        service_level_id=BIGINT,
        service_level_code=TEXT,
        service_level_name=TEXT,
        promised_days=INT,
    ),
    key=["service_level_code"],
    surrogate="service_level_id",
    label="service_level_name",
)
DIM_LANE = Dimension(
    "dim_lane",
    columns(
        lane_id=BIGINT,
        origin_country=TEXT,
        origin_region=TEXT,
        origin_city=TEXT,
        dest_country=TEXT,
        dest_region=TEXT,
        dest_city=TEXT,
        distance_km=KILOMETRES,
        optional=LANE_DETAILS,
    ),
    key=LANE_KEY,
    surrogate="lane_id",
)
DIMENSIONS = (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_WAREHOUSE,
    DIM_CARRIER,
    DIM_SERVICE_LEVEL,
    DIM_LANE,
)


def _fact(
    feed: Feed,
    surrogate: str | None = None,
    dimensions: tuple[Dimension, ...] = (),
    month_id: str | None = None,
    **date_ids: str,
) -> Fact:
    """Define the fact table for ``feed``. ``month_id`` names a yyyymm partition column derived from its only date.

    Without ``month_id``, the fact is range-partitioned by its first key column. Sources assign increasing ids
    and update only recent records, so a drop touches few partitions regardless of history size.

    A fact stores the feed's natural keys alongside their surrogate keys. They add little storage in
    Parquet and avoid a join in most reports. ``first_run_date`` and ``last_run_date`` are the
    earliest and latest drops that the row was loaded from; both are null for a backfilled event.
    """
    source_fields = [
        column
        for column in feed.schema
        if column.name not in ("run_date", *LANE_DETAILS)
    ]
    id_columns = [surrogate] if surrogate else []
    id_columns += ["order_line_id"] if ORDER_LINES in feed.parents else []
    id_columns += [dimension.surrogate for dimension in dimensions]
    run_dates = dict.fromkeys(["first_run_date", "last_run_date"], DATE)
    date_key_types = dict.fromkeys([*date_ids, month_id] if month_id else date_ids, INT)
    derived_fields = columns(
        **dict.fromkeys(id_columns, BIGINT),
        **date_key_types,
        **run_dates,
        optional=run_dates,
    )
    return Fact(
        feed.name.replace("stg_", "fact_"),
        StructType([*source_fields, *derived_fields]),
        key=feed.key,
        surrogate=surrogate,
        partition=month_id,
        id_range=None if month_id else feed.key[0],
        feed=feed,
        tracked=[
            column.name for column in source_fields if column.name not in feed.key
        ],
        dimensions=dimensions,
        date_ids=date_ids,
    )


FACT_ORDERS = _fact(
    ORDERS,
    dimensions=(DIM_CUSTOMER, DIM_SERVICE_LEVEL),
    created_date_id="order_created_at",
)
FACT_ORDER_LINES = _fact(
    ORDER_LINES,
    "order_line_id",
    dimensions=(DIM_PRODUCT,),
    created_date_id="order_line_created_at",
)
FACT_PROMISES = _fact(
    PROMISES,
    "promise_id",
    promised_ship_date_id="promised_ship_date",
    promised_delivery_date_id="promised_delivery_date",
)
FACT_SHIPMENTS = _fact(
    SHIPMENTS,
    dimensions=(DIM_CARRIER, DIM_WAREHOUSE, DIM_LANE),
    created_date_id="shipment_created_at",
)
FACT_SHIPMENT_LINES = _fact(SHIPMENT_LINES, "shipment_line_id")
FACT_EVENTS = _fact(
    EVENTS, "event_id", month_id="event_month_id", event_date_id="event_time"
)

# In dependency order: parent tables come before their children.
FACTS = (
    FACT_ORDERS,
    FACT_ORDER_LINES,
    FACT_PROMISES,
    FACT_SHIPMENTS,
    FACT_SHIPMENT_LINES,
    FACT_EVENTS,
)
FACT_BY_FEED = {fact.feed: fact for fact in FACTS}

# Runs per partition of the run audit table, so that a status update does not rewrite the full history.
RUNS_PER_RANGE = 1024

RUN_AUDIT = Table(
    "etl_run_audit",
    columns(
        run_id=BIGINT,
        job=TEXT,
        run_date=DATE,
        reprocess_days=INT,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        status=TEXT,
        error_message=TEXT,
        optional=["finished_at", "error_message"],
    ),
    key=["run_id"],
    partition="run_range",
    partition_value=f"run_id DIV {RUNS_PER_RANGE}",
)
TABLE_AUDIT = Table(
    "etl_table_audit",
    columns(
        run_id=BIGINT,
        run_date=DATE,
        table_name=TEXT,
        inserted_rows=BIGINT,
        updated_rows=BIGINT,
        unchanged_rows=BIGINT,
        rejected_rows=BIGINT,
        affected_rows=BIGINT,
        notes=TEXT,
        created_at=TIMESTAMP,
    ),
    key=["run_id", "table_name"],
)
LANDING_AUDIT = Table(
    "stg_landing_audit",
    columns(
        table_name=TEXT,
        run_date=DATE,
        received_rows=BIGINT,
        copy_rows=BIGINT,
        rejected_rows=BIGINT,
        staged_rows=BIGINT,
    ),
    key=["table_name", "run_date"],
)

# The union of all feeds' key columns. Each feed populates its own and leaves the others null.
ALL_KEY_COLUMNS = [*LINE_KEY, *EVENTS.key]
FEED_COLUMN_TYPES = {
    column.name: column.dataType for feed in FEEDS for column in feed.schema
}

# Full rows from any feed that were rejected during staging, a dry run or the load.
QUARANTINE_SCHEMA = columns(
    table_name=TEXT, reason=TEXT, **FEED_COLUMN_TYPES, optional=FEED_COLUMN_TYPES
)
RUN_MONTH_PARTITIONING = {
    "partition": "run_month",
    "partition_value": "trunc(run_date, 'month')",
}
STAGING_QUARANTINE = Table(
    "stg_quarantine", QUARANTINE_SCHEMA, **RUN_MONTH_PARTITIONING
)
SCREENING_QUARANTINE = Table("screening_quarantine", QUARANTINE_SCHEMA)
LOAD_QUARANTINE = Table("etl_quarantine", QUARANTINE_SCHEMA, **RUN_MONTH_PARTITIONING)

# Rows that a retry removed from the load quarantine: either 'inserted', or 'superseded' by another version.
RECOVERED_ROWS = Table(
    "etl_recovered_rows",
    columns(
        table_name=TEXT, outcome=TEXT, **FEED_COLUMN_TYPES, optional=FEED_COLUMN_TYPES
    ),
    **RUN_MONTH_PARTITIONING,
)
MEMBER_MERGES = Table(
    "etl_member_merges",
    columns(dimension=TEXT, merged_code=TEXT, surviving_code=TEXT, moved_rows=BIGINT),
)
