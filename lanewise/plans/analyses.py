"""Diagnostic OTIF analyses: exceptions, failure causes, trends, promises and shipment journeys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.dates import DEFAULT_CALENDAR
from lanewise.operators import (
    arrivals,
    consolidation,
    failures,
    fulfilment,
    journeys,
    promises,
    sketches,
    timeline,
    trends,
)
from lanewise.schema import PROMISES
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from lanewise.warehouse.refresh import PROMISE_HISTORY, refresh_promise_history


def late_delivery_exceptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the late and overdue order lines, each with its latest tracking event."""
    exceptions = failures.late_delivery_exceptions(
        read_staged_records(spark, input_dir)
    )
    return Store(spark).publish("late_delivery_exceptions", exceptions)


def otif_failure_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count failed lines per product category and cause, attributing each line to a single cause."""
    return failures.failure_causes(read_staged_records(spark, input_dir))


def split_line_completion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report when each split line was completed. OTIF uses the first delivery, which masks a late remainder."""
    return failures.split_line_completion(read_staged_records(spark, input_dir))


def warehouse_dispatch_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly on-time dispatch performance per warehouse, independent of carrier performance."""
    return fulfilment.dispatch_performance(read_staged_records(spark, input_dir))


def product_fill_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute line and unit fill rates over each product's due lines, to identify short-shipped products."""
    return fulfilment.fill_rates(read_staged_records(spark, input_dir))


def time_to_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute early and late delivery metrics and order-to-delivery lead time per service level."""
    return trends.time_to_delivery(read_staged_records(spark, input_dir))


def carrier_weekly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly OTIF and its week-over-week trend per carrier."""
    return trends.carrier_weekly_trend(read_staged_records(spark, input_dir))


def open_backlog_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count open and overdue order lines at the end of each day."""
    return trends.open_backlog(read_staged_records(spark, input_dir))


def otif_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each day's next-day OTIF counts with its final counts, to show the impact of late-arriving data."""
    return timeline.otif_restatement(read_staged_records(spark, input_dir))


def otif_against_first_promise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much of each service level's OTIF is due to promises revised after the order was placed."""
    return promises.otif_against_first_promise(read_staged_records(spark, input_dir))


def promise_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each line's promise validity periods from earlier batches, then apply the latest batch incrementally."""
    store = Store(spark)
    records = read_staged_records(spark, input_dir)
    latest_run_date = max(
        records.drop_dates([PROMISES]), default=DEFAULT_CALENDAR.first
    )
    refresh_promise_history(store, records, through=latest_run_date - timedelta(days=1))
    refresh_promise_history(store, records, through=latest_run_date)
    return store.read(PROMISE_HISTORY)


def promise_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return a default promise, derived from the service level, for each line that never received one."""
    return Store(spark).publish(
        "promise_defaults",
        promises.build_default_promises(read_staged_records(spark, input_dir)),
    )


def shipment_journey(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per shipment with its milestone timestamps, latest status and longest gap between events."""
    return journeys.shipment_journeys(read_staged_records(spark, input_dir))


def carrier_stage_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the hours between consecutive milestones per carrier, to identify bottlenecks."""
    return journeys.stage_durations(read_staged_records(spark, input_dir))


def event_arrival_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure event arrival lag in days per carrier, to help size the load's lookback window."""
    return arrivals.event_arrival_lag(read_staged_records(spark, input_dir))


def consolidation_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the groups of orders connected by shared shipments, within which a delay can propagate."""
    with scratch_tables(spark) as materialize:
        groups = consolidation.consolidation_groups(
            read_staged_records(spark, input_dir), materialize
        )
        return Store(spark).publish("consolidation_groups", groups)


def approx_customer_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish daily sketches and estimate distinct customers and orders per carrier by day, week and month."""
    daily_sketches = Store(spark).publish(
        "daily_reach",
        sketches.build_daily_reach_sketches(read_staged_records(spark, input_dir)),
    )
    return sketches.estimate_reach_per_period(daily_sketches)


def approx_transit_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median, p90 and p99 transit hours per carrier and destination country."""
    return sketches.transit_quantiles(read_staged_records(spark, input_dir))
