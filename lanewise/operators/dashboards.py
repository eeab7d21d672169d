"""Delivery dashboard tiles. Each takes the output of ``marts.build_mart_rows`` or the stored wide mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.dates import DEFAULT_CALENDAR, Calendar
from lanewise.functions.measures import RATE_DECIMALS, rate
from lanewise.functions.otif import (
    LATE_DELIVERY_LIMIT,
    OTIF_TARGET,
    lane_name,
    performance_band,
)
from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import aggregate
from lanewise.operators.rollups import OTIF_MEASURES, PROMISED, get_measures
from lanewise.schema import DIM_CARRIER, DIM_CUSTOMER
from lanewise.sources.records import Records

TREND_DAYS = 7
BOTTOM_LANES = 10


def _otif_rollup_measures() -> dict:
    """Return expressions that roll up ``OTIF_MEASURES`` from pre-aggregated line counts."""
    return {
        "total_order_lines": "sum(total_order_lines)",
        "otif_lines": "sum(otif_lines)",
        "otif_rate": rate("sum(otif_lines)", "sum(total_order_lines)"),
    }


def executive_cards(rows: DataFrame) -> DataFrame:
    """Return one row with the OTIF rate, order count, average transit days, late deliveries and target flags."""
    cards = aggregate(
        rows,
        [],
        **get_measures("otif_rate", "total_orders", "avg_transit_days"),
        late_deliveries="count_if(days_late > 0)",
    ).withColumnRenamed("avg_transit_days", "avg_delivery_days")
    return cards.selectExpr(
        "*",
        f"otif_rate >= {OTIF_TARGET} AS meets_otif_target",
        f"late_deliveries < {LATE_DELIVERY_LIMIT} AS meets_late_target",
    )


def daily_trend(rows: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Compute OTIF per promised date, with the rolling seven-day rate and the gap to target."""
    daily = aggregate(
        rows.where(calendar.holds(PROMISED)), [PROMISED], **get_measures(*OTIF_MEASURES)
    )
    # An unpartitioned window is safe here: the input has at most one row per calendar day.
    rolling_window = f"OVER (ORDER BY unix_date({PROMISED}) RANGE BETWEEN {TREND_DAYS - 1} PRECEDING AND CURRENT ROW)"
    return daily.withColumns(
        {
            "otif_rate_7d": rate(
                f"sum(otif_lines) {rolling_window}",
                f"sum(total_order_lines) {rolling_window}",
            ),
            "gap_to_target": F.expr(
                f"round(otif_rate - {OTIF_TARGET}, {RATE_DECIMALS})"
            ),
            "band": performance_band(),
        }
    )


def carrier_ranking(rows: DataFrame, records: Records) -> DataFrame:
    """Rank carriers, grouped by name, by OTIF rate. Ties share a rank."""
    per_code = aggregate(
        rows.where("carrier_code IS NOT NULL"),
        ["carrier_code"],
        **get_measures(*OTIF_MEASURES),
    )
    carriers = aggregate(
        with_dimension_attributes(per_code, records, DIM_CARRIER),
        ["carrier_name"],
        **_otif_rollup_measures(),
    )
    # Rank distinct rates: four decimals allow at most 10,001 values, regardless of carrier code cardinality.
    ranks = aggregate(carriers, ["otif_rate"], carriers="count(*)").selectExpr(
        "otif_rate",
        "int(1 + sum(carriers) OVER (ORDER BY otif_rate DESC) - carriers) AS otif_rank",
    )
    ranked = carriers.join(F.broadcast(ranks), "otif_rate", "left")
    return ranked.select(
        "carrier_name", *OTIF_MEASURES, "otif_rank", performance_band().alias("band")
    )


def bottom_lanes(rows: DataFrame, limit: int = BOTTOM_LANES) -> DataFrame:
    """Return the ``limit`` city pairs with the lowest OTIF rate, breaking ties by highest line count."""
    city_columns = ["origin_city", "dest_city"]
    lanes = aggregate(
        rows.where("origin_city IS NOT NULL"),
        city_columns,
        **get_measures(*OTIF_MEASURES),
    )
    sort_order = [F.asc("otif_rate"), F.desc("total_order_lines"), *city_columns]
    position = F.row_number().over(Window.orderBy(*sort_order))
    worst_lanes = lanes.orderBy(*sort_order).limit(limit)
    return worst_lanes.select(
        position.alias("position"),
        *city_columns,
        lane_name().alias("lane_name"),
        *OTIF_MEASURES,
    )


def customer_geography(rows: DataFrame, records: Records) -> DataFrame:
    """Compute customer counts and OTIF per country and region. Both are null for customers not in the dimension."""
    per_customer = aggregate(rows, ["customer_code"], **get_measures(*OTIF_MEASURES))
    per_region = aggregate(
        with_dimension_attributes(per_customer, records, DIM_CUSTOMER),
        ["customer_country", "customer_region"],
        unique_customers="count(*)",
        **_otif_rollup_measures(),
    )
    return per_region.withColumn("band", performance_band())


def service_level_split(rows: DataFrame) -> DataFrame:
    """Compute OTIF per service level, breaking non-OTIF rows down into undelivered, late and short."""
    per_service_level = aggregate(
        rows,
        ["service_level_code", "service_level_name"],
        **get_measures("total_orders", *OTIF_MEASURES),
        undelivered_lines="count_if(actual_delivery_at IS NULL)",
        late_lines="count_if(actual_delivery_at IS NOT NULL AND is_on_time = 0)",
        short_lines="count_if(is_on_time = 1 AND is_in_full = 0)",
    )
    return per_service_level.withColumn("band", performance_band())


def drill_down(
    rows: DataFrame,
    equals: Mapping[str, object] | None = None,
    between: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Return the mart rows that match all filters. Null values never match.

    ``equals`` maps a column to a value or a list of values. ``between`` maps a column to an inclusive
    range, where either bound may be None. Line status is computed before filtering, so it still
    reflects all of the line's shipments when filtering on a single carrier.
    """
    for name, value in (equals or {}).items():
        rows = rows.where(
            F.col(name).isin(value if isinstance(value, list) else [value])
        )
    for name, (lower_bound, upper_bound) in (between or {}).items():
        if lower_bound is not None:
            rows = rows.where(F.col(name) >= lower_bound)
        if upper_bound is not None:
            rows = rows.where(F.col(name) <= upper_bound)
    return rows


def cross_filter(rows: DataFrame) -> DataFrame:
    """Compute OTIF for every combination of the carrier, warehouse, service and segment filters.

    ``open_filters`` is a bitmask of the unset filters: carrier 8, warehouse 4, service 2, segment 1.
    An order can span carriers and warehouses, so the distinct order count needs all four of their
    grouping sets. Each order has one service level and one segment, so those are rolled up from the
    subtotals. This expands the input 4x, compared with 16x for a full cube.
    """
    shipper_columns = ["carrier_code", "warehouse_code"]
    order_columns = ["service_level_code", "customer_segment"]
    grouping_sets = [
        [*subset, *order_columns]
        for subset in (shipper_columns, shipper_columns[:1], shipper_columns[1:], [])
    ]
    subtotals = rows.groupingSets(grouping_sets, *shipper_columns, *order_columns).agg(
        F.expr(
            "8 * grouping(carrier_code) + 4 * grouping(warehouse_code) AS open_shippers"
        ),
        F.expr("count(DISTINCT order_id) AS total_orders"),
        F.expr("count(*) AS total_order_lines"),
        F.expr("sum(is_otif) AS otif_lines"),
    )
    expanded = subtotals.selectExpr(
        "*", "explode(sequence(0, 3)) AS open_of_order"
    ).selectExpr(
        "open_shippers + open_of_order AS open_filters",
        *shipper_columns,
        "if(open_of_order IN (2, 3), NULL, service_level_code) AS service_level_code",
        "if(open_of_order IN (1, 3), NULL, customer_segment) AS customer_segment",
        "total_orders",
        "total_order_lines",
        "otif_lines",
    )
    keys = ["open_filters", *shipper_columns, *order_columns]
    return aggregate(
        expanded, keys, total_orders="sum(total_orders)", **_otif_rollup_measures()
    )
