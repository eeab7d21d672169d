"""Data marts that back the dashboards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.dates import DEFAULT_CALENDAR
from lanewise.operators import marts, rollups, rules
from lanewise.operators.frames import row_counts
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from lanewise.warehouse.publish import MART_TABLES, publish_marts
from lanewise.warehouse.refresh import OTIF_FEEDS, refresh_daily_otif


def mart_order_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the main mart: one row per order line and shipment, with lateness, flags and labels."""
    order_delivery = marts.order_delivery(read_staged_records(spark, input_dir))
    return Store(spark).publish(
        "order_delivery", order_delivery, partition="promised_date"
    )


def mart_order_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return calendar, customer, product, service, carrier, warehouse and lane attributes per order delivery row."""
    return marts.build_order_attributes(read_staged_records(spark, input_dir))


def mart_daily_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate volume, OTIF and lateness per promised date for time-series charts."""
    return rollups.daily_metrics(
        marts.build_mart_rows(read_staged_records(spark, input_dir))
    )


def mart_carrier_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate volume, OTIF and lateness per carrier and promised date."""
    records = read_staged_records(spark, input_dir)
    return rollups.carrier_metrics(marts.build_mart_rows(records), records)


def mart_warehouse_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate volume, OTIF and lateness per warehouse and promised date."""
    records = read_staged_records(spark, input_dir)
    return rollups.warehouse_metrics(marts.build_mart_rows(records), records)


def mart_lane_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate volume, OTIF and lateness per lane and promised date."""
    records = read_staged_records(spark, input_dir)
    return rollups.lane_metrics(marts.build_mart_rows(records), records)


def mart_customer_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate customer count, volume and OTIF per customer segment, location and promised date."""
    records = read_staged_records(spark, input_dir)
    return rollups.customer_metrics(
        marts.build_mart_rows(records, shipments=False), records
    )


def mart_service_level_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate volume, OTIF and lateness per service level and promised date."""
    records = read_staged_records(spark, input_dir)
    return rollups.service_level_metrics(marts.build_mart_rows(records), records)


def mart_tracking_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich tracking events with shipment attributes and hours since dispatch for journey charts."""
    return marts.tracking_events(read_staged_records(spark, input_dir))


def mart_data_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and severity of six data-quality issue types for the monitoring dashboard."""
    return rules.issue_counts(read_staged_records(spark, input_dir))


def mart_publish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the nine marts together and return each mart's row count."""
    store = Store(spark)
    publish_marts(store, read_staged_records(spark, input_dir))
    return row_counts(
        {name: store.read(name) for name in MART_TABLES}, label="mart_name"
    )


def mart_incremental_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build daily OTIF from earlier batches, apply the latest batch incrementally and return the changed days."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    latest_run_date = max(
        records.drop_dates(OTIF_FEEDS), default=DEFAULT_CALENDAR.first
    )
    refresh_daily_otif(store, records, through=latest_run_date - timedelta(days=1))
    return refresh_daily_otif(store, records, through=latest_run_date)
