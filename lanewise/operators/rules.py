"""The six data quality rules that validate the OTIF inputs, and summaries of their violations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanewise.functions.otif import IS_DELIVERY, otif_flags
from lanewise.operators import status
from lanewise.operators.frames import (
    aggregate,
    existing_columns,
    with_labels,
    union_by_name,
    with_columns,
)
from lanewise.schema import (
    EVENTS,
    FACT_ORDER_LINES,
    LINE_KEY,
    ORDER_LINES,
    ORDERS,
    PROMISES,
    SHIPMENT_LINES,
    SHIPMENTS,
)
from lanewise.sources.records import Records


@dataclass(frozen=True)
class Rule:
    """A data quality rule that reports ``columns`` for the ``examined`` rows matching ``broken_when``.

    When all rules run together, the input is instead ``shared``, filtered by ``applies_to``.
    """

    rule_id: str
    name: str
    description: str
    examined: Callable[[Records], DataFrame]
    shared: Callable[[Records], DataFrame]
    applies_to: str
    broken_when: str
    columns: list[str]

    def violations(self, records: Records) -> DataFrame:
        """Return the rows that violate the rule."""
        return self.reported(self.examined(records).where(self.broken_when))

    def reported(self, violations_df: DataFrame) -> DataFrame:
        """Select the report columns and add rule metadata. Surrogate IDs exist only for loaded records."""
        report_df = violations_df.selectExpr(
            *existing_columns(violations_df, self.columns)
        )
        return with_labels(
            report_df, rule_id=self.rule_id, rule_description=self.description
        )


def lines_and_legs(records: Records, shipments: DataFrame | None = None) -> DataFrame:
    """Union order lines and legs, with the columns all rules, risks and KPIs need. Each feed is read once.

    ``shipments`` has one row per known shipment, with any extra columns to join onto its legs.
    """
    promises_df = records.current(PROMISES).selectExpr(
        *LINE_KEY, "promised_ship_date", "promised_delivery_date"
    )
    lines = _lines_with_order(records).selectExpr(
        *LINE_KEY,
        *records.id_columns(FACT_ORDER_LINES),
        "ordered_qty",
        "has_order",
        "'line' AS kind",
    )
    shipments = (
        records.keys(SHIPMENTS) if shipments is None else shipments
    ).selectExpr("*", "true AS has_shipment")
    legs_df = status.build_legs(
        records, shipments, status.first_deliveries(records)
    ).selectExpr("*", "'leg' AS kind")
    line_agg_exprs = {
        "missing_order_line": "min(kind IS DISTINCT FROM 'line')",
        **status.LINE_TOTALS,
        "line_qty": "max(ordered_qty)",
        "line_legs": "count_if(kind = 'leg')",
        "ship_by": "max(promised_ship_date)",
        "deliver_by": "max(promised_delivery_date)",
    }
    combined_df = records.salt(LINE_KEY, SHIPMENT_LINES).with_totals(
        union_by_name([lines, legs_df, promises_df]), **line_agg_exprs
    )
    promise_exprs = {
        "promised_ship_date": "ship_by",
        "promised_delivery_date": "deliver_by",
    }
    return with_columns(
        combined_df.where("kind IS NOT NULL"),
        missing_shipment="has_shipment IS NULL",
        **promise_exprs,
    )


def with_line_status(df: DataFrame) -> DataFrame:
    """Filter :func:`lines_and_legs` to order lines and their legs on known shipments, and add line-level OTIF flags.

    To match join semantics, a line with a null key column gets no promise and no legs.
    """
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in LINE_KEY)
    joined_cols = [*status.LINE_TOTALS, "promised_ship_date", "promised_delivery_date"]
    df = df.where(
        f"{IS_LINE} OR {has_key} AND NOT missing_shipment AND NOT missing_order_line"
    )
    df = with_columns(
        df,
        ordered_qty="line_qty",
        **{name: f"if({has_key}, {name}, NULL)" for name in joined_cols},
    )
    return df.withColumns(otif_flags())


def counted_events(records: Records) -> DataFrame:
    """Return each distinct event with its duplicate count and shipment creation time. Each feed is read once."""
    salt = records.salt(["shipment_id"], EVENTS)
    salted_df = salt.deal(
        salt.fold_hot_copies(records.versions(EVENTS).select(*EVENTS.key))
    ).repartition(*salt.keys)
    events_df = aggregate(
        salted_df, salted_df.drop("copies").columns, duplicate_count="sum(copies)"
    )
    creation_times_df = status.shipment_headers(records).select(
        "shipment_id", "shipment_created_at"
    )
    return events_df.join(salt.repeat(creation_times_df), salt.keys, "left")


def _lines_with_order(records: Records) -> DataFrame:
    return records.joined(
        ORDER_LINES,
        ["order_id"],
        records.keys(ORDERS).selectExpr("*", "true AS has_order"),
    )


def _legs_with_parent_flags(records: Records) -> DataFrame:
    legs_df = status.build_legs(
        records, records.keys(SHIPMENTS).selectExpr("*", "true AS has_shipment")
    )
    line_keys_df = records.keys(ORDER_LINES).selectExpr("*", "true AS has_line")
    return (
        records.salt(LINE_KEY, SHIPMENT_LINES)
        .join(legs_df, line_keys_df, "left")
        .selectExpr(
            "*",
            "has_shipment IS NULL AS missing_shipment",
            "has_line IS NULL AS missing_order_line",
        )
    )


def _deliveries_with_shipment(records: Records) -> DataFrame:
    return records.joined(
        EVENTS, ["shipment_id"], status.shipment_headers(records)
    ).where(IS_DELIVERY)


def _count_event_duplicates(records: Records) -> DataFrame:
    return aggregate(records.versions(EVENTS), EVENTS.key, duplicate_count="count(*)")


IS_LINE = "kind = 'line'"

LINE_WITHOUT_ORDER = Rule(
    rule_id="DQ_ORD_001",
    name="dq_order_line_without_order",
    description="Order line without matching order",
    examined=_lines_with_order,
    shared=lines_and_legs,
    applies_to=IS_LINE,
    broken_when="has_order IS NULL",
    columns=["order_line_id", *LINE_KEY],
)
INVALID_QUANTITY = Rule(
    rule_id="DQ_ORD_002",
    name="dq_invalid_ordered_qty",
    description="Ordered quantity is zero or negative",
    examined=lambda records: records.current(ORDER_LINES),
    shared=lines_and_legs,
    applies_to=IS_LINE,
    broken_when="ordered_qty <= 0",
    columns=["order_line_id", *LINE_KEY, "ordered_qty"],
)
INVALID_PROMISE = Rule(
    rule_id="DQ_PRM_001",
    name="dq_missing_or_invalid_promise",
    description="Missing or invalid promise dates",
    examined=status.promised_lines,
    shared=lines_and_legs,
    applies_to=IS_LINE,
    broken_when="promised_delivery_date IS NULL OR promised_delivery_date < promised_ship_date",
    columns=[
        "order_line_id",
        *LINE_KEY,
        "promised_ship_date",
        "promised_delivery_date",
    ],
)
INVALID_LEG = Rule(
    rule_id="DQ_SHP_001",
    name="dq_shipment_line_integrity",
    description="Shipment line without valid shipment or order line",
    examined=_legs_with_parent_flags,
    shared=lines_and_legs,
    applies_to="kind = 'leg'",
    broken_when="missing_shipment OR missing_order_line",
    columns=[
        "shipment_line_id",
        *SHIPMENT_LINES.key,
        "missing_shipment",
        "missing_order_line",
    ],
)
DELIVERED_BEFORE_SHIPPED = Rule(
    rule_id="DQ_EVT_001",
    name="dq_delivered_before_shipped",
    description="Delivered event occurs before shipment creation",
    examined=_deliveries_with_shipment,
    shared=counted_events,
    applies_to=IS_DELIVERY,
    broken_when="event_time < shipment_created_at",
    columns=["shipment_id", "event_time", "shipment_created_at"],
)
DUPLICATE_EVENT = Rule(
    rule_id="DQ_EVT_002",
    name="dq_duplicate_tracking_events",
    description="Duplicate tracking events detected",
    examined=_count_event_duplicates,
    shared=counted_events,
    applies_to="true",
    broken_when="duplicate_count > 1",
    columns=[*EVENTS.key, "duplicate_count"],
)
RULES = (
    LINE_WITHOUT_ORDER,
    INVALID_QUANTITY,
    INVALID_PROMISE,
    INVALID_LEG,
    DELIVERED_BEFORE_SHIPPED,
    DUPLICATE_EVENT,
)

# Defects detected from an order line's status: (risk type, issue type, severity, predicate).
LINE_DEFECTS = (
    ("MISSING_PROMISE", "Missing Promise", "High", INVALID_PROMISE.broken_when),
    (
        "MISSING_DELIVERY_EVENT",
        "Missing Delivery Event",
        "Medium",
        "actual_delivery_at IS NULL",
    ),
    ("INVALID_ORDER_QTY", "Invalid Order Qty", "High", INVALID_QUANTITY.broken_when),
)

# The remaining monitoring dashboard issues: (issue type, severity, rule that detects it).
RULE_ISSUES = (
    ("Orphaned Order Line", "Critical", LINE_WITHOUT_ORDER),
    ("Delivered Before Shipped", "Critical", DELIVERED_BEFORE_SHIPPED),
    ("Duplicate Tracking Event", "Low", DUPLICATE_EVENT),
)


def risk_summary(line_status_df: DataFrame) -> DataFrame:
    """Count the order lines affected by each defect that distorts OTIF. A line can have several defects."""
    return _count_line_defects(line_status_df).selectExpr(
        "risk_type", "issue_count AS affected_rows"
    )


def issue_counts(
    records: Records,
    lines: DataFrame | None = None,
    violations: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per monitoring dashboard issue, with its count and severity.

    Pass ``lines`` (line status) or ``violations`` (keyed by rule name) to reuse precomputed results.
    """
    lines = status.line_status(records) if lines is None else lines
    rule_count_dfs = [
        (violations[rule.name] if violations else rule.violations(records)).selectExpr(
            f"'{issue}' AS issue_type",
            "count(*) AS issue_count",
            f"'{severity}' AS severity",
        )
        for issue, severity, rule in RULE_ISSUES
    ]
    return union_by_name(
        [_count_line_defects(lines).drop("risk_type"), *rule_count_dfs]
    )


def _count_line_defects(line_status_df: DataFrame) -> DataFrame:
    """Count all ``LINE_DEFECTS`` in one pass and unpivot the counts into rows."""
    counts_df = aggregate(
        line_status_df,
        [],
        **{risk: f"count_if({predicate})" for risk, _, _, predicate in LINE_DEFECTS},
    )
    stack_args = ", ".join(
        f"'{risk}', '{issue}', {risk}, '{severity}'"
        for risk, issue, severity, _ in LINE_DEFECTS
    )
    return counts_df.selectExpr(
        f"stack({len(LINE_DEFECTS)}, {stack_args}) AS (risk_type, issue_type, issue_count, severity)"
    )
