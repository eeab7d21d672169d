"""On-time, in-full (OTIF) KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import kpis
from lanewise.operators.frames import union_by_name
from lanewise.operators.status import line_status, compute_shipped_leg_status
from lanewise.schema import DIM_CARRIER, DIM_WAREHOUSE
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from lanewise.warehouse.publish import KPI_TABLES, publish_kpis


def kpi_line_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the on-time and in-full status of each order line. All other KPIs derive from this status."""
    return kpis.line_status_report(read_staged_records(spark, input_dir))


def kpi_otif_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the headline KPI: the line-level OTIF rate per promised date."""
    return kpis.daily_otif(line_status(read_staged_records(spark, input_dir)))


def kpi_order_otif(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute order-level OTIF, the share of orders with no failed lines, per order date."""
    records = read_staged_records(spark, input_dir)
    return kpis.order_otif(line_status(records), records)


def kpi_carrier_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OTIF per carrier."""
    return kpis.carrier_performance(
        compute_shipped_leg_status(read_staged_records(spark, input_dir), DIM_CARRIER)
    )


def kpi_warehouse_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OTIF per warehouse."""
    return kpis.warehouse_performance(
        compute_shipped_leg_status(read_staged_records(spark, input_dir), DIM_WAREHOUSE)
    )


def kpi_lane_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OTIF per lane (origin city to destination city)."""
    return kpis.lane_performance(
        compute_shipped_leg_status(read_staged_records(spark, input_dir))
    )


def kpi_publish(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the five KPI tables together and return each table's row count and OTIF line count."""
    store = Store(spark)
    publish_kpis(store, read_staged_records(spark, input_dir))
    return union_by_name(
        store.read(name)
        .withColumnRenamed("is_otif", "otif_lines")
        .selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "coalesce(sum(otif_lines), 0) AS otif_lines",
        )
        for name in KPI_TABLES
    )
