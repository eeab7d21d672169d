"""Datasets for the delivery dashboard tiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import dashboards
from lanewise.operators.marts import MART_KEY, build_mart_rows
from lanewise.sources.records import read_staged_records

# Preset drill-down filters: standard consumer deliveries that failed OTIF, promised in the first three weeks of January.
DRILL_DOWN_VALUE_FILTERS = {
    "service_level_code": "STANDARD",
    "customer_segment": "Consumer",
    "is_otif": 0,
}
DRILL_DOWN_RANGE_FILTERS = {
    "promised_delivery_date": (date(2025, 1, 1), date(2025, 1, 21))
}
DETAIL_COLUMNS = [
    "customer_code",
    "sku",
    "carrier_code",
    "ordered_qty",
    "shipped_qty",
    "promised_delivery_date",
    "actual_delivery_at",
    "days_late",
]


def dash_executive_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a one-row summary of OTIF rate, orders, transit days and late deliveries against targets."""
    return dashboards.executive_cards(
        build_mart_rows(read_staged_records(spark, input_dir))
    )


def dash_daily_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OTIF per promised date, with the rolling seven-day rate, gap to target and status colour."""
    return dashboards.daily_trend(
        build_mart_rows(read_staged_records(spark, input_dir), shipments=False)
    )


def dash_carrier_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank carriers by OTIF rate and assign each a status colour."""
    records = read_staged_records(spark, input_dir)
    return dashboards.carrier_ranking(build_mart_rows(records), records)


def dash_bottom_lanes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten lanes with the lowest OTIF rate."""
    return dashboards.bottom_lanes(
        build_mart_rows(read_staged_records(spark, input_dir))
    )


def dash_customer_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OTIF per customer country and region for the map tile."""
    records = read_staged_records(spark, input_dir)
    return dashboards.customer_geography(
        build_mart_rows(records, shipments=False), records
    )


def dash_service_level_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the OTIF rate per service level, with a breakdown of non-OTIF lines by outcome."""
    return dashboards.service_level_split(
        build_mart_rows(read_staged_records(spark, input_dir), shipments=False)
    )


def dash_drill_down(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order lines matching the preset filters. Use ``operators.dashboards.drill_down`` for custom filters."""
    mart_rows = build_mart_rows(read_staged_records(spark, input_dir), customers=True)
    return dashboards.drill_down(
        mart_rows, DRILL_DOWN_VALUE_FILTERS, DRILL_DOWN_RANGE_FILTERS
    ).select(*MART_KEY, *DETAIL_COLUMNS)


def dash_cross_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pre-aggregate OTIF for every combination of the four dashboard filters, so filtering only needs a lookup."""
    return dashboards.cross_filter(
        build_mart_rows(read_staged_records(spark, input_dir), customers=True)
    )
