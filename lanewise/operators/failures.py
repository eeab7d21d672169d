"""OTIF failure analysis: late delivery exceptions, failure causes and split line completion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.measures import first_matching_label, rate
from lanewise.functions.otif import IS_CANCELLED, IS_DELIVERY, otif_flags
from lanewise.operators import status
from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import aggregate, over
from lanewise.schema import DIM_PRODUCT, EVENTS, LINE_KEY, SHIPMENT_LINES
from lanewise.sources.records import Records

# A failed line is assigned the first matching cause, defaulting to late transit.
FAILURE_CAUSES = {
    "cancelled": IS_CANCELLED,
    "no_promise": "promised_delivery_date IS NULL",
    "not_shipped": "total_shipped_qty IS NULL",
    "not_delivered": "actual_delivery_at IS NULL",
    "short": "is_on_time = 1",
    "late_dispatch": "date(first_dispatch_at) > promised_ship_date",
}


def late_delivery_exceptions(records: Records) -> DataFrame:
    """Return promised, uncancelled lines that are late or overdue, with their latest tracking event.

    Overdue status is evaluated as of the latest ``run_date`` of the tracking events.
    """
    events = records.versions(EVENTS)
    tracking = aggregate(
        events,
        ["shipment_id"],
        delivered_at=f"min(if({IS_DELIVERY}, event_time, NULL))",
        last_event="max(struct(event_time, event_type))",
    )
    lines = status.line_status(
        records, status.build_legs(records, tracking), last_event="max(last_event)"
    )
    as_of_date = events.selectExpr("max(run_date)").scalar()
    days_late = F.datediff(
        F.coalesce(F.expr("date(actual_delivery_at)"), as_of_date),
        "promised_delivery_date",
    )
    return (
        lines.withColumn("days_late", days_late)
        .where(f"days_late > 0 AND NOT {IS_CANCELLED}")
        .selectExpr(
            *LINE_KEY,
            "if(actual_delivery_at IS NULL, 'overdue', 'late') AS exception_type",
            "promised_delivery_date",
            "days_late",
            "last_event.event_type AS last_event_type",
            "last_event.event_time AS last_event_time",
        )
    )


def failure_causes(records: Records) -> DataFrame:
    """Count non-OTIF lines and their missing units per product category and failure cause."""
    legs = status.build_legs(
        records, status.first_deliveries(records), status.shipment_headers(records)
    )
    failed = status.line_status(
        records, legs, first_dispatch_at="min(actual_ship_at)"
    ).where("is_otif = 0")
    per_product = aggregate(
        failed,
        [
            "sku",
            first_matching_label(FAILURE_CAUSES, otherwise="late_transit").alias(
                "cause"
            ),
        ],
        failed_lines="count(*)",
        missing_units="sum(greatest(ordered_qty - coalesce(total_shipped_qty, 0), 0))",
    )
    causes = aggregate(
        with_dimension_attributes(per_product, records, DIM_PRODUCT),
        ["product_category", "cause"],
        failed_lines="sum(failed_lines)",
        missing_units="sum(missing_units)",
    )
    return causes.withColumn(
        "failure_share",
        rate("failed_lines", f"sum(failed_lines) {over(['product_category'])}"),
    )


def split_line_completion(records: Records) -> DataFrame:
    """For each line split across shipments, return its first delivery time and when it was delivered in full."""
    salt = records.salt(LINE_KEY, SHIPMENT_LINES)
    legs = status.build_legs(records, status.first_deliveries(records))
    split_legs = salt.with_totals(
        legs, shipments="count(*)", **status.LINE_TOTALS
    ).where("shipments > 1")
    split_legs = salt.join(split_legs, status.promised_lines(records)).withColumns(
        otif_flags()
    )
    line_columns = [
        *LINE_KEY,
        "shipments",
        "actual_delivery_at",
        "is_otif",
        "ordered_qty",
        "promised_delivery_date",
    ]
    deliveries = aggregate(
        split_legs,
        [*line_columns, "delivered_at"],
        units="sum(if(delivered_at IS NULL, 0, shipped_qty))",
    )
    deliveries = salt.with_running_sum(
        deliveries, "units_so_far", "units", "delivered_at"
    )
    lines = aggregate(
        deliveries,
        line_columns,
        completed_at="min(if(units_so_far >= ordered_qty, delivered_at, NULL))",
    )
    return lines.selectExpr(
        *LINE_KEY,
        "shipments",
        "actual_delivery_at AS first_delivery_at",
        "completed_at",
        "is_otif",
        "if(date(completed_at) <= promised_delivery_date, 1, 0) AS is_complete_on_time",
    )
