"""On-time, in-full (OTIF) definitions and the status labels used in reports.

The expressions expect the standard order line columns: ``ordered_qty``,
``total_shipped_qty``, ``promised_delivery_date`` and ``actual_delivery_at``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.measures import first_matching_label

# Dashboard thresholds: the target OTIF rate, the rate below which the status is red, and the
# number of late deliveries to stay under.
OTIF_TARGET = 0.90
OTIF_ALARM = 0.85
LATE_DELIVERY_LIMIT = 125

IS_DELIVERY = "event_type = 'DELIVERED'"
IS_CANCELLED = "line_status = 'CANCELLED'"

# The delivery's time of day is ignored, and shipped units count whether or not they arrived.
ON_TIME = "date(actual_delivery_at) <= promised_delivery_date"
IN_FULL = "total_shipped_qty >= ordered_qty"


def otif_flags() -> dict[str, Column]:
    """Return the 0/1 on-time, in-full and OTIF flags for an order line. A null condition gives 0."""
    conditions = {
        "is_on_time": ON_TIME,
        "is_in_full": IN_FULL,
        "is_otif": f"{ON_TIME} AND {IN_FULL}",
    }
    return {name: F.expr(f"if({cond}, 1, 0)") for name, cond in conditions.items()}


def delivery_status() -> Column:
    """Map the flags from :func:`otif_flags` to a delivery status label."""
    return first_matching_label(
        {
            "Not Delivered": "actual_delivery_at IS NULL",
            "OTIF": "is_otif = 1",
            "On Time - Short Ship": "is_on_time = 1",
            "Late - Full": "is_in_full = 1",
        },
        otherwise="Late - Short Ship",
    )


def lateness_bucket() -> Column:
    """Bucket ``days_late``. A delivery with no promised date falls into the worst bucket."""
    return first_matching_label(
        {
            "Pending": "actual_delivery_at IS NULL",
            "On Time": "days_late <= 0",
            "1 Day Late": "days_late = 1",
            "2-3 Days Late": "days_late <= 3",
        },
        otherwise="4+ Days Late",
    )


def performance_band() -> Column:
    """Map ``otif_rate`` to its dashboard colour."""
    return first_matching_label(
        {
            "Green": f"otif_rate >= {OTIF_TARGET}",
            "Orange": f"otif_rate >= {OTIF_ALARM}",
        },
        otherwise="Red",
    )


def lane_name() -> Column:
    """Return a route's display name: the origin and destination cities joined by an arrow."""
    return F.expr("origin_city || ' → ' || dest_city")
