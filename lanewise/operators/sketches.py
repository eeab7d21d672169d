"""Approximate metrics from mergeable sketches: distinct customer and order counts, and transit time quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lanewise.functions.dates import hours_between, in_date_range
from lanewise.operators import status
from lanewise.operators.frames import aggregate
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.schema import SHIPMENT_LINES
from lanewise.sources.records import Records

# 2**14 HyperLogLog registers take 8 KB and have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TRANSIT_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_daily_reach_sketches(records: Records) -> DataFrame:
    """Count legs and build HyperLogLog sketches of customers and orders, per carrier and shipment creation date."""
    legs_df = status.build_legs(records, status.shipment_headers(records)).where(
        records.calendar.holds("shipment_created_at")
    )
    return aggregate(
        status.join_orders(legs_df, records, SHIPMENT_LINES).selectExpr(
            "*", "date(shipment_created_at) AS day"
        ),
        ["carrier_code", "day"],
        shipment_lines="count(*)",
        customers=f"hll_sketch_agg(xxhash64(customer_code), {SKETCH_BITS})",
        orders=f"hll_sketch_agg(order_id, {SKETCH_BITS})",
    )


def estimate_reach_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate each carrier's reach per day, week and month from :func:`build_daily_reach_sketches`."""
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, period_start)"
    return _merge_sketches(
        sketches_df.selectExpr("*", periods_expr),
        ["carrier_code", "grain", "period_start"],
    )


def estimate_reach_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each carrier's reach over a date range from :func:`build_daily_reach_sketches`."""
    return _merge_sketches(
        sketches_df.where(in_date_range("day", start_date, end_date)), ["carrier_code"]
    )


def _merge_sketches(sketches_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return aggregate(
        sketches_df,
        group_keys,
        shipment_lines="sum(shipment_lines)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
    )


def transit_quantiles(records: Records) -> DataFrame:
    """Estimate quantiles of the hours from dispatch to delivery, per carrier and destination country."""
    shipments_df = status.shipment_headers(records).join(
        hint_shuffle_join(status.first_deliveries(records)), "shipment_id"
    )
    transits_df = shipments_df.withColumn(
        "hours", hours_between("actual_ship_at", "delivered_at")
    ).where("hours >= 0")
    group_keys = ["carrier_code", "dest_country"]
    percentiles = ", ".join(map(str, TRANSIT_QUANTILES.values()))
    quantiles_df = aggregate(
        transits_df,
        group_keys,
        shipments="count(*)",
        hours=f"percentile_approx(hours, array({percentiles}), {QUANTILE_ACCURACY})",
    )
    return quantiles_df.selectExpr(
        *group_keys,
        "shipments",
        *(f"hours[{i}] AS {name}" for i, name in enumerate(TRANSIT_QUANTILES)),
    )
