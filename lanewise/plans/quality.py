"""Data-quality checks on the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import arrivals, codes, constraints, journeys, promises, rules
from lanewise.operators.status import line_status
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from lanewise.warehouse.publish import publish_quality


def dq_order_line_without_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphan order lines, whose order header does not appear in any batch."""
    return rules.LINE_WITHOUT_ORDER.violations(read_staged_records(spark, input_dir))


def dq_invalid_ordered_qty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order lines whose latest quantity is zero or negative, which makes any shipment count as in full."""
    return rules.INVALID_QUANTITY.violations(read_staged_records(spark, input_dir))


def dq_missing_or_invalid_promise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find order lines with no promise, or with a promised delivery date before the promised ship date."""
    return rules.INVALID_PROMISE.violations(read_staged_records(spark, input_dir))


def dq_shipment_line_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shipment lines whose shipment or order line does not appear in any batch, and report which is missing."""
    return rules.INVALID_LEG.violations(read_staged_records(spark, input_dir))


def dq_delivered_before_shipped(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find delivery events timestamped before their shipment was created."""
    return rules.DELIVERED_BEFORE_SHIPPED.violations(
        read_staged_records(spark, input_dir)
    )


def dq_duplicate_tracking_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate tracking events and count how many times each was received."""
    return rules.DUPLICATE_EVENT.violations(read_staged_records(spark, input_dir))


def dq_kpi_risk_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the order lines affected by each of the three data-quality issues that distort OTIF."""
    return rules.risk_summary(line_status(read_staged_records(spark, input_dir)))


def dq_run_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the violations of the six rules and return checked and failed row counts per rule."""
    return publish_quality(Store(spark), read_staged_records(spark, input_dir))


def dq_declared_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count raw rows per feed that violate primary key, foreign key, date range or accepted-value constraints.

    Also publish the violating rows, including those with a null in a required column.
    """
    with scratch_tables(spark) as materialize:
        violations = constraints.find_violations(
            read_staged_records(spark, input_dir), materialize
        )
        published_violations = Store(spark).publish(
            "dq_constraint_violations", violations
        )
    return constraints.count_violations(
        published_violations, constraints.CONTENT_CHECKS
    )


def dq_milestone_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shipment milestones with out-of-order timestamps, such as delivery before pickup."""
    return journeys.milestones_out_of_order(read_staged_records(spark, input_dir))


def dq_unknown_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find codes missing from their dimension, and suggest the known code for misspellings."""
    return codes.find_unknown_codes(read_staged_records(spark, input_dir))


def dq_lane_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find lanes with conflicting regions or distances across shipments. The load keeps only the latest values."""
    return codes.find_lane_conflicts(read_staged_records(spark, input_dir))


def dq_stale_promises(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find promises overwritten by a re-sent stale version, and report the resulting date shift."""
    return promises.find_stale_promises(read_staged_records(spark, input_dir))


def dq_drop_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each feed's daily row count with the previous week, to detect missing or low-volume batches early."""
    return arrivals.drop_completeness(read_staged_records(spark, input_dir))
