"""Rollups of the mart per promised delivery date: overall, and by carrier, warehouse, lane, etc.

Each takes the output of ``marts.build_mart_rows`` or the stored wide mart. Except for ``total_orders`` and
``unique_customers``, measures are computed at mart row grain, so a split line counts once per shipment. Rows
are grouped by dimension code only; names and calendar attributes are added to the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from lanewise.functions.dates import DEFAULT_CALENDAR, Calendar, date_parts
from lanewise.functions.measures import average, rate
from lanewise.functions.otif import lane_name
from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import aggregate
from lanewise.schema import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_LANE,
    DIM_SERVICE_LEVEL,
    DIM_WAREHOUSE,
    LANE_KEY,
)
from lanewise.sources.records import Records

PROMISED = "promised_delivery_date"
OTIF_MEASURES = ["total_order_lines", "otif_lines", "otif_rate"]


def get_measures(*names: str) -> dict[str, Column | str]:
    """Return the named mart measures (all by default) as keyword arguments for ``aggregate``."""
    measures = {
        "total_orders": "count(DISTINCT order_id)",
        "total_order_lines": "count(*)",
        "total_units_ordered": "sum(ordered_qty)",
        "total_units_shipped": "sum(shipped_qty)",
        "otif_lines": "sum(is_otif)",
        "on_time_lines": "sum(is_on_time)",
        "in_full_lines": "sum(is_in_full)",
        "otif_rate": rate("sum(is_otif)", "count(*)"),
        "on_time_rate": rate("sum(is_on_time)", "count(*)"),
        "in_full_rate": rate("sum(is_in_full)", "count(*)"),
        "avg_days_late": average("sum(days_late)", "count(days_late)"),
        "max_days_late": "max(days_late)",
        "avg_transit_days": average("sum(transit_days)", "count(transit_days)"),
    }
    return {name: measures[name] for name in names or measures}


def _aggregate_by_promised_day(
    rows: DataFrame,
    calendar: Calendar,
    code_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate ``measures`` by promised date and ``code_cols``, excluding rows with a null code."""
    rows = rows.where(calendar.holds(PROMISED))
    if code_cols:
        rows = rows.where(
            " AND ".join(f"{code_col} IS NOT NULL" for code_col in code_cols)
        )
    return aggregate(rows, [*code_cols, PROMISED], **get_measures(*measures))


def daily_metrics(rows: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Compute all measures per promised date, for time-series charts."""
    measures = list(get_measures())
    date_cols = date_parts(
        "calendar_date",
        "year",
        "month",
        "month_name",
        "week_of_year",
        "day_of_week",
        "is_weekend",
    )
    daily_df = _aggregate_by_promised_day(
        rows, calendar, [], measures
    ).withColumnRenamed(PROMISED, "calendar_date")
    return daily_df.select("calendar_date", *date_cols, *measures)


def carrier_metrics(rows: DataFrame, records: Records) -> DataFrame:
    """Compute volume, OTIF and lateness per carrier and promised date."""
    volume_measures = ["total_orders", "total_order_lines", "total_units_shipped"]
    measures = [
        *volume_measures,
        "otif_lines",
        "otif_rate",
        "on_time_rate",
        "avg_days_late",
        "avg_transit_days",
    ]
    date_cols = date_parts(PROMISED, "year", "month", "month_name", "week_of_year")
    metrics_df = with_dimension_attributes(
        _aggregate_by_promised_day(rows, records.calendar, ["carrier_code"], measures),
        records,
        DIM_CARRIER,
    )
    carrier_cols = [*records.id_columns(DIM_CARRIER), "carrier_code"]
    return metrics_df.select(
        *carrier_cols, PROMISED, "carrier_name", "carrier_type", *date_cols, *measures
    )


def warehouse_metrics(rows: DataFrame, records: Records) -> DataFrame:
    """Compute volume, OTIF and lateness per warehouse and promised date."""
    measures = ["total_orders", *OTIF_MEASURES, "on_time_rate", "avg_days_late"]
    warehouse_cols = [
        "warehouse_name",
        "warehouse_country",
        "warehouse_region",
        "warehouse_city",
    ]
    date_cols = date_parts(PROMISED, "year", "month", "month_name")
    metrics_df = with_dimension_attributes(
        _aggregate_by_promised_day(
            rows, records.calendar, ["warehouse_code"], measures
        ),
        records,
        DIM_WAREHOUSE,
    )
    return metrics_df.select(
        *records.id_columns(DIM_WAREHOUSE),
        "warehouse_code",
        PROMISED,
        *warehouse_cols,
        *date_cols,
        *measures,
    )


def lane_metrics(rows: DataFrame, records: Records) -> DataFrame:
    """Compute volume, OTIF and lateness per lane and promised date."""
    measures = [*OTIF_MEASURES, "avg_days_late", "avg_transit_days"]
    date_cols = date_parts(PROMISED, "year", "month")
    metrics_df = _aggregate_by_promised_day(
        rows, records.calendar, LANE_KEY, measures
    ).join(records.lanes(), LANE_KEY, "left")
    lane_cols = [*records.id_columns(DIM_LANE), *LANE_KEY]
    return metrics_df.select(
        *lane_cols,
        PROMISED,
        lane_name().alias("lane_name"),
        "distance_km",
        *date_cols,
        *measures,
    )


def service_level_metrics(rows: DataFrame, records: Records) -> DataFrame:
    """Compute volume, OTIF and lateness per service level and promised date."""
    measures = [
        "total_orders",
        *OTIF_MEASURES,
        "on_time_rate",
        "avg_days_late",
        "avg_transit_days",
    ]
    date_cols = date_parts(PROMISED, "year", "month")
    daily_df = _aggregate_by_promised_day(
        rows, records.calendar, ["service_level_code"], measures
    )
    metrics_df = with_dimension_attributes(daily_df, records, DIM_SERVICE_LEVEL)
    return metrics_df.select(
        "service_level_code",
        PROMISED,
        "service_level_name",
        "service_level_days",
        *date_cols,
        *measures,
    )


def customer_metrics(rows: DataFrame, records: Records) -> DataFrame:
    """Compute customer count, volume and OTIF per customer segment, location and promised date.

    Each order has one customer, so distinct order counts are additive across customers. Pre-aggregating
    by customer gives both distinct counts without doubling the rows, and reduces even the largest
    customer to one row per day before the dimension join.
    """
    per_customer_df = aggregate(
        rows.where(records.calendar.holds(PROMISED)),
        ["customer_code", PROMISED],
        **get_measures(
            "total_orders", "total_order_lines", "total_units_ordered", "otif_lines"
        ),
        days_late="sum(days_late)",
        deliveries="count(days_late)",
    )
    group_keys = ["customer_segment", "customer_country", "customer_region", PROMISED]
    agg_exprs = {
        "unique_customers": "count(*)",
        "total_orders": "sum(total_orders)",
        "total_order_lines": "sum(total_order_lines)",
        "total_units_ordered": "sum(total_units_ordered)",
        "otif_lines": "sum(otif_lines)",
        "otif_rate": rate("sum(otif_lines)", "sum(total_order_lines)"),
        "avg_days_late": average("sum(days_late)", "sum(deliveries)"),
    }
    metrics_df = aggregate(
        with_dimension_attributes(per_customer_df, records, DIM_CUSTOMER),
        group_keys,
        **agg_exprs,
    )
    return metrics_df.select(
        *group_keys, *date_parts(PROMISED, "year", "month", "month_name"), *agg_exprs
    )


ROLLUPS: dict[str, Callable[[DataFrame, Records], DataFrame]] = {
    "daily_metrics": lambda rows, records: daily_metrics(rows, records.calendar),
    "carrier_metrics": carrier_metrics,
    "warehouse_metrics": warehouse_metrics,
    "lane_metrics": lane_metrics,
    "customer_metrics": customer_metrics,
    "service_level_metrics": service_level_metrics,
}
