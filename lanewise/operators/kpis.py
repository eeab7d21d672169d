"""OTIF KPIs by order line, promised date, order, carrier, warehouse and lane."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.functions.dates import DEFAULT_CALENDAR, Calendar
from lanewise.functions.measures import rate
from lanewise.functions.otif import lane_name
from lanewise.operators.frames import aggregate
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.operators.status import line_status
from lanewise.schema import FACT_ORDER_LINES, LINE_KEY, ORDERS
from lanewise.sources.records import Records

LINE_STATUS_COLUMNS = [
    *LINE_KEY,
    "ordered_qty",
    "total_shipped_qty",
    "actual_delivery_at",
    "promised_delivery_date",
    "is_on_time",
    "is_in_full",
    "is_otif",
]


def line_status_report(records: Records) -> DataFrame:
    """Return each order line with its quantities, actual and promised delivery, and OTIF flags."""
    return line_status(records).select(
        *records.id_columns(FACT_ORDER_LINES), *LINE_STATUS_COLUMNS
    )


def daily_otif(
    line_status: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute line counts and the OTIF rate per promised date, excluding dates outside the calendar range."""
    return aggregate(
        line_status.where(calendar.holds("promised_delivery_date")),
        ["promised_delivery_date"],
        order_lines="count(*)",
        otif_lines="sum(is_otif)",
        otif_rate=rate("sum(is_otif)", "count(*)"),
    )


def order_otif(line_status: DataFrame, records: Records) -> DataFrame:
    """Compute order-level OTIF per order date. An order is OTIF only if all of its lines are."""
    order_flags = aggregate(
        line_status, ["order_id"], is_on_time="min(is_on_time)", is_otif="min(is_otif)"
    )
    orders = records.current(ORDERS).selectExpr(
        "order_id", "date(order_created_at) AS order_date"
    )
    return aggregate(
        order_flags.join(
            hint_shuffle_join(orders.where(records.calendar.holds("order_date"))),
            "order_id",
        ),
        ["order_date"],
        total_orders="count(*)",
        on_time_orders="sum(is_on_time)",
        otif_orders="sum(is_otif)",
        otif_rate=rate("sum(is_otif)", "count(*)"),
    )


def _aggregate_otif(shipped_legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute OTIF over shipped legs grouped by ``keys``.

    ``order_lines`` counts distinct lines but ``otif_lines`` counts legs, so a group with split lines
    can have a rate above 1. ``trends.carrier_weekly_trend`` counts both at the same grain.
    If the input has a ``line_legs`` column, only the keys of split lines are shuffled.
    """
    is_split = "line_legs > 1" if "line_legs" in shipped_legs.columns else "true"
    split_key = ", ".join(f"if({is_split}, {name}, NULL)" for name in LINE_KEY)
    line_count_expr = f"count_if(NOT {is_split}) + count(DISTINCT {split_key})"
    counts = aggregate(
        shipped_legs, keys, order_lines=line_count_expr, otif_lines="sum(is_otif)"
    )
    return counts.withColumn("otif_rate", rate("otif_lines", "order_lines"))


def carrier_performance(shipped_legs: DataFrame) -> DataFrame:
    """Compute OTIF per carrier from ``status.compute_shipped_leg_status``, merging those that share a name."""
    return _aggregate_otif(shipped_legs, ["carrier_name"])


def warehouse_performance(shipped_legs: DataFrame) -> DataFrame:
    """Compute OTIF per warehouse from ``status.compute_shipped_leg_status``, merging those that share a name."""
    return _aggregate_otif(shipped_legs, ["warehouse_name"])


def lane_performance(shipped_legs: DataFrame) -> DataFrame:
    """Compute OTIF per city pair from ``status.compute_shipped_leg_status``, ignoring country."""
    city_columns = ["origin_city", "dest_city"]
    return _aggregate_otif(shipped_legs, city_columns).select(
        *city_columns,
        lane_name().alias("lane"),
        "order_lines",
        "otif_lines",
        "otif_rate",
    )
