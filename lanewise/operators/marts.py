"""Row-level marts for dashboards: order lines with their shipments, and tracking events.

*Mart rows* have a grain of one row per order line and shipment. A split line has one row per shipment
and an unshipped line has a single row. A line is included only if it was created within the calendar
range, its order exists, and the order's service level is in the service level dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import date_parts, days_between, whole_hours_between
from lanewise.functions.otif import delivery_status, lane_name, lateness_bucket
from lanewise.operators import status
from lanewise.operators.attributes import with_dimension_attributes, join_service_level
from lanewise.operators.frames import existing_columns, with_columns
from lanewise.operators.sizes import is_small, estimate_num_partitions
from lanewise.schema import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_LANE,
    DIM_PRODUCT,
    DIM_WAREHOUSE,
    EVENTS,
    LANE_DETAILS,
    LANE_KEY,
    LINE_KEY,
    ORDER_LINES,
    ORDERS,
    SHIPMENT_LINES,
    SHIPMENTS,
)
from lanewise.sources.records import Records

MART_KEY = [*LINE_KEY, "shipment_id"]

DELIVERY_COLUMNS = """
    customer_code sku service_level_code carrier_code warehouse_code ordered_qty line_status
    shipment_created_at actual_ship_at shipped_qty actual_delivery_at actual_delivery_date
    promised_ship_date promised_date days_late ship_days_late transit_days
    is_on_time is_in_full is_otif delivery_status lateness_bucket
""".split()

ATTRIBUTE_COLUMNS = """
    order_date order_year order_month order_month_name order_week order_day_of_week order_is_weekend
    promised_delivery_date promise_year promise_month promise_month_name
    customer_code customer_name customer_segment customer_country customer_region
    sku product_name product_category
    service_level_code service_level_name service_level_days
    carrier_code carrier_name carrier_type
    warehouse_code warehouse_name warehouse_country warehouse_region warehouse_city
    origin_country origin_region origin_city dest_country dest_region dest_city distance_km lane_name
""".split()

SURROGATE_IDS = [
    "order_line_id",
    "customer_id",
    "product_id",
    "carrier_id",
    "warehouse_id",
    "lane_id",
]

# Target input file bytes per partition for events and lines, sized so each task can sort in memory.
EVENT_BYTES_PER_TASK = 6 * 2**20
LINE_BYTES_PER_PARTITION = 3 * 2**19


def build_mart_rows(
    records: Records, *, shipments: bool = True, customers: bool = False
) -> DataFrame:
    """Build mart rows with the measures used by the rollups and dashboards.

    ``shipments`` joins shipment headers and ``customers`` joins customer attributes.
    Disable either to skip its join when a report does not need those columns.
    """
    headers = [status.shipment_headers(records)] if shipments else []
    rows = status.compute_leg_status(records, *headers, keep_unshipped=True)
    return _with_lateness(_join_eligible_orders(rows, records, customers), shipments)


def order_delivery(records: Records) -> DataFrame:
    """Build mart rows with their codes, quantities, dates, lateness, OTIF flags and status labels."""
    return _with_labels(build_mart_rows(records)).selectExpr(
        *MART_KEY, *DELIVERY_COLUMNS
    )


def build_order_attributes(records: Records) -> DataFrame:
    """Build mart rows with their dimension attributes, without reading tracking events."""
    legs = status.build_legs(records, status.shipments_with_lanes(records))
    rows = records.salt(LINE_KEY, SHIPMENT_LINES).join(
        legs, status.promised_lines(records), "right"
    )
    rows = _with_line_attributes(
        _join_eligible_orders(rows, records, customers=True), records
    )
    return rows.selectExpr(*MART_KEY, *ATTRIBUTE_COLUMNS)


def wide_mart(records: Records) -> DataFrame:
    """Combine the columns of :func:`build_order_attributes` and :func:`order_delivery` with any surrogate keys."""
    shipments = status.shipments_with_lanes(records)
    lanes = records.lanes()
    lane_columns = LANE_KEY + LANE_DETAILS
    lane_struct = f"struct({', '.join(lane_columns)})"
    # If the lane dimension can be broadcast, shuffle only lane_id and look up the attributes afterwards.
    defer_lane_lookup = records.id_columns(DIM_LANE) and is_small(lanes)
    if defer_lane_lookup:
        shipments = with_columns(
            shipments, unlisted_lane=f"if(lane_id IS NULL, {lane_struct}, NULL)"
        ).drop(*lane_columns)
    orders = _get_eligible_orders(records, customers=True).drop(
        "order_created_at", "order_status", "service_level_id"
    )
    num_partitions = estimate_num_partitions(
        records.versions(ORDER_LINES), LINE_BYTES_PER_PARTITION
    )
    rows = status.compute_leg_status_by_order(
        records, orders, shipments, num_partitions
    )
    rows = _with_lateness(
        rows.where(records.calendar.holds("order_line_created_at")), shipments=True
    )
    if defer_lane_lookup:
        rows = records.look_up(
            rows,
            lanes.selectExpr("lane_id", f"{lane_struct} AS lane"),
            ["lane_id"],
            None,
        )
        rows = with_columns(rows, lane="coalesce(lane, unlisted_lane)").select(
            "*", "lane.*"
        )
    rows = _with_line_attributes(_with_labels(rows), records)
    return rows.selectExpr(
        *existing_columns(
            rows, [*MART_KEY, *SURROGATE_IDS, *ATTRIBUTE_COLUMNS, *DELIVERY_COLUMNS]
        )
    )


def tracking_events(records: Records) -> DataFrame:
    """Return events for known shipments within the calendar range, enriched with shipment attributes."""
    detail_columns = [
        "shipment_created_at",
        "actual_ship_at",
        "carrier_name",
        "warehouse_name",
        "origin_city",
        "dest_city",
    ]
    shipments = status.get_enriched_shipments(records).select(
        "shipment_id", *detail_columns
    )
    num_partitions = estimate_num_partitions(
        records.versions(EVENTS), EVENT_BYTES_PER_TASK
    )
    events = records.joined_in_ranges(
        EVENTS, ["shipment_id"], shipments, num_partitions
    )
    return events.where(records.calendar.holds("event_time")).select(
        *existing_columns(
            events, ["event_id", *EVENTS.key, "event_city", "event_country"]
        ),
        F.expr("date(event_time) AS event_date"),
        *date_parts(
            "event_time",
            event_year="year",
            event_month="month",
            event_day_of_week="day_of_week",
        ),
        F.expr("hour(event_time) AS event_hour"),
        *detail_columns,
        lane_name().alias("lane_name"),
        whole_hours_between("actual_ship_at", "event_time").alias("hours_since_ship"),
    )


def _join_eligible_orders(
    rows: DataFrame, records: Records, customers: bool
) -> DataFrame:
    """Filter to the rows eligible for the mart and join their order columns.

    This join runs last so that the output is partitioned by order and the rollups can count distinct
    orders without another shuffle.
    """
    rows = rows.where(records.calendar.holds("order_line_created_at"))
    return records.salt(["order_id"], ORDER_LINES, SHIPMENT_LINES).join(
        rows, _get_eligible_orders(records, customers)
    )


def _get_eligible_orders(records: Records, customers: bool) -> DataFrame:
    orders = join_service_level(status.get_order_headers(records), records)
    return (
        with_dimension_attributes(orders, records, DIM_CUSTOMER, feed=ORDERS)
        if customers
        else orders
    )


def _with_lateness(rows: DataFrame, shipments: bool) -> DataFrame:
    measures = {
        "days_late": days_between("promised_delivery_date", "actual_delivery_at")
    }
    if shipments:
        measures["ship_days_late"] = days_between(
            "promised_ship_date", "actual_ship_at"
        )
        measures["transit_days"] = days_between("actual_ship_at", "actual_delivery_at")
    return rows.withColumns(measures)


def _with_labels(rows: DataFrame) -> DataFrame:
    return with_columns(
        rows,
        promised_date="promised_delivery_date",
        actual_delivery_date="date(actual_delivery_at)",
        delivery_status=delivery_status(),
        lateness_bucket=lateness_bucket(),
    )


def _with_line_attributes(rows: DataFrame, records: Records) -> DataFrame:
    """Add attributes deferred to reduce shuffle size. Promised delivery dates outside the calendar become null."""
    promised_date = F.when(
        records.calendar.holds("promised_delivery_date"),
        F.expr("promised_delivery_date"),
    )
    rows = with_dimension_attributes(rows, records, DIM_PRODUCT, feed=ORDER_LINES)
    rows = with_dimension_attributes(
        rows, records, DIM_CARRIER, DIM_WAREHOUSE, feed=SHIPMENTS
    )
    return rows.withColumn("promised_delivery_date", promised_date).select(
        "*",
        lane_name().alias("lane_name"),
        F.expr("date(order_line_created_at) AS order_date"),
        *date_parts(
            "order_line_created_at",
            order_year="year",
            order_month="month",
            order_month_name="month_name",
            order_week="week_of_year",
            order_day_of_week="day_of_week",
            order_is_weekend="is_weekend",
        ),
        *date_parts(
            "promised_delivery_date",
            promise_year="year",
            promise_month="month",
            promise_month_name="month_name",
        ),
    )
