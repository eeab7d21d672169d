"""Order line delivery status, the basis for all OTIF metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.functions.otif import IS_DELIVERY, otif_flags
from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import aggregate, union_by_name
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.schema import (
    DIM_CARRIER,
    DIM_WAREHOUSE,
    EVENTS,
    LANE_DETAILS,
    LANE_KEY,
    LINE_KEY,
    ORDER_LINES,
    ORDERS,
    PROMISES,
    SHIPMENT_LINES,
    SHIPMENTS,
    Dimension,
    Feed,
)
from lanewise.sources.records import Records

# Aggregates over an order line's legs. The earliest delivery is used, even if more deliveries follow.
LINE_TOTALS = {
    "total_shipped_qty": "sum(shipped_qty)",
    "actual_delivery_at": "min(delivered_at)",
}


def first_deliveries(records: Records) -> DataFrame:
    """Return the earliest delivery time, ``delivered_at``, for each shipment with a delivery event.

    Duplicates do not affect the minimum, so events need no deduplication here.
    """
    return aggregate(
        records.versions(EVENTS).where(IS_DELIVERY),
        ["shipment_id"],
        delivered_at="min(event_time)",
    )


def get_order_headers(records: Records) -> DataFrame:
    """Return one row per order, without ``run_date`` so it can be joined to another feed."""
    return records.current(ORDERS).drop("run_date")


def shipment_headers(records: Records) -> DataFrame:
    """Return one row per shipment, without ``run_date`` so it can be joined to another feed."""
    return records.current(SHIPMENTS).drop("run_date")


def get_enriched_shipments(records: Records) -> DataFrame:
    """Enrich :func:`shipment_headers` with carrier and warehouse attributes."""
    return with_dimension_attributes(
        shipment_headers(records), records, DIM_CARRIER, DIM_WAREHOUSE, feed=SHIPMENTS
    )


def shipments_with_lanes(records: Records) -> DataFrame:
    """Enrich :func:`shipment_headers` with lane regions and distance, replacing any existing values."""
    return records.look_up(
        shipment_headers(records).drop(*LANE_DETAILS),
        records.lanes(),
        LANE_KEY,
        SHIPMENTS,
    )


def build_legs(records: Records, *shipment_dfs: DataFrame) -> DataFrame:
    """Return one row per leg, which is an order line's quantity on one shipment.

    Each of ``shipment_dfs`` must have at most one row per ``shipment_id`` and is left-joined, so its
    columns are null for unmatched shipments.
    """
    return records.joined(SHIPMENT_LINES, ["shipment_id"], *shipment_dfs).drop(
        "run_date"
    )


def promised_lines(records: Records) -> DataFrame:
    """Return every order line with its promised ship and delivery dates, which are null if it has no promise."""
    promises_df = records.current(PROMISES).selectExpr(
        *LINE_KEY, "promised_ship_date", "promised_delivery_date"
    )
    return records.current(ORDER_LINES).join(
        hint_shuffle_join(promises_df), LINE_KEY, "left"
    )


def line_status(
    records: Records, legs_df: DataFrame | None = None, **extra_agg_exprs: str
) -> DataFrame:
    """Return every order line, regardless of status, with its promised dates, ``LINE_TOTALS`` and OTIF flags.

    For additional shipment metrics, pass ``legs_df`` from :func:`build_legs` (which must include
    :func:`first_deliveries`) and the ``extra_agg_exprs`` to compute over it.
    """
    if legs_df is None:
        legs_df = build_legs(records, first_deliveries(records))
    totals_df = aggregate(legs_df, LINE_KEY, **LINE_TOTALS, **extra_agg_exprs)
    return (
        promised_lines(records)
        .join(hint_shuffle_join(totals_df), LINE_KEY, "left")
        .withColumns(otif_flags())
    )


def compute_leg_status(
    records: Records, *shipment_dfs: DataFrame, keep_unshipped: bool = False
) -> DataFrame:
    """Return the legs of known order lines, each with its line-level status (see :func:`line_status`).

    With ``keep_unshipped``, a line without legs appears once, with null leg columns.
    """
    salt = records.salt(LINE_KEY, SHIPMENT_LINES)
    legs_with_totals_df = salt.with_totals(
        build_legs(records, first_deliveries(records), *shipment_dfs), **LINE_TOTALS
    )
    joined_df = salt.join(
        legs_with_totals_df,
        promised_lines(records),
        "right" if keep_unshipped else "inner",
    )
    return joined_df.withColumns(otif_flags())


def compute_leg_status_by_order(
    records: Records, orders_df: DataFrame, shipments_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return :func:`compute_leg_status` rows for all lines of ``orders_df``, shipped or not, with the order columns.

    A join requires partitioning on all of its keys, but a window accepts a subset. All four inputs are therefore
    combined with windows, after one shuffle into ``num_partitions`` order ID ranges. Hot orders need two shuffles.
    """
    lines_df = records.current(ORDER_LINES).drop("run_date")
    date_cols = ["promised_ship_date", "promised_delivery_date"]
    promises_df = records.current(PROMISES).select(*LINE_KEY, *date_cols)
    legs_df = build_legs(records, first_deliveries(records), shipments_df).selectExpr(
        "*", "true AS is_leg"
    )
    df = union_by_name(
        [
            lines_df.selectExpr("*", "false AS is_leg"),
            union_by_name([promises_df, legs_df]).dropna(subset=LINE_KEY),
        ]
    )
    order_salt = records.salt(["order_id"], ORDER_LINES, SHIPMENT_LINES)
    filter_expr = "NOT lacks_line AND is_leg = has_legs"
    if not order_salt.hot_hashes:
        df = order_salt.in_ranges(df, orders_df, num_partitions)
        filter_expr = f"{filter_expr} OR partner IS NOT NULL"
    line_cols = [
        name for name in (*lines_df.columns, *date_cols) if name not in LINE_KEY
    ]
    agg_exprs = {f"line_{name}": f"max({name})" for name in line_cols}
    agg_exprs |= {**LINE_TOTALS, "lacks_line": "min(is_leg)", "has_legs": "max(is_leg)"}
    df = records.salt(LINE_KEY, SHIPMENT_LINES).with_totals(df, **agg_exprs)
    df = df.where(filter_expr).drop(*line_cols, "is_leg", "lacks_line", "has_legs")
    df = (
        order_salt.join(df, orders_df)
        if order_salt.hot_hashes
        else order_salt.paired(df)
    )
    return df.withColumnsRenamed(
        {f"line_{name}": name for name in line_cols}
    ).withColumns(otif_flags())


def compute_shipped_leg_status(records: Records, *dimensions: Dimension) -> DataFrame:
    """Run :func:`compute_leg_status` for legs with a known shipment, adding shipment and ``dimensions`` columns."""
    shipments_df = with_dimension_attributes(
        shipment_headers(records), records, *dimensions, feed=SHIPMENTS
    )
    return compute_leg_status(
        records, shipments_df.selectExpr("*", "true AS has_shipment")
    ).where("has_shipment")


def join_orders(df: DataFrame, records: Records, feed: Feed = ORDER_LINES) -> DataFrame:
    """Inner-join ``df``, which derives from ``feed``, to the order headers."""
    return records.salt(["order_id"], feed).join(df, get_order_headers(records))
