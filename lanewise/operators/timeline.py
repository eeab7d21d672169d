"""Point-in-time order line status after each batch, and daily OTIF restatements from late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lanewise.functions.otif import IS_DELIVERY, otif_flags
from lanewise.operators.frames import aggregate, over, union_by_name
from lanewise.schema import EVENTS, LINE_KEY, ORDER_LINES, PROMISES, SHIPMENT_LINES
from lanewise.sources.records import Records

# A day's OTIF is first reported when the batch dated this many days later arrives.
REPORTING_LAG_DAYS = 1


def build_status_timeline(records: Records) -> DataFrame:
    """Build each line's status history, from each batch that updated it (``valid_from``) to the next (``valid_to``).

    This answers any number of as-of queries in one pass, whereas rebuilding the status for
    each cutoff date would rescan the history every time. Updates are first aggregated to one row
    per line and batch, so the window stays small regardless of how many legs or events a line has.
    """
    group_keys = [*LINE_KEY, "run_date"]
    update_dfs = [
        records.versions(ORDER_LINES).select(*group_keys, "ordered_qty"),
        records.versions(PROMISES).select(*group_keys, "promised_delivery_date"),
        _get_leg_updates(records),
    ]
    per_batch_df = aggregate(
        union_by_name(update_dfs),
        group_keys,
        ordered_qty="max(ordered_qty)",
        promised_delivery_date="max(promised_delivery_date)",
        added_qty="sum(added_qty)",
        delivered_at="min(delivered_at)",
    )
    running_window = over(LINE_KEY, "run_date")
    timeline_df = per_batch_df.selectExpr(
        *LINE_KEY,
        "run_date AS valid_from",
        f"lead(run_date) {running_window} AS valid_to",
        f"last(ordered_qty) IGNORE NULLS {running_window} AS ordered_qty",
        f"last(promised_delivery_date) IGNORE NULLS {running_window} AS promised_delivery_date",
        f"sum(added_qty) {running_window} AS total_shipped_qty",
        f"min(delivered_at) {running_window} AS actual_delivery_at",
    )
    return timeline_df.where("ordered_qty IS NOT NULL").withColumns(otif_flags())


def _get_leg_updates(records: Records) -> DataFrame:
    """Return each leg's quantity delta per batch, and each delivery time dated to the batch that linked it to the leg."""
    salt = records.salt(["shipment_id"], SHIPMENT_LINES)
    versions_df = salt.gather(records.versions(SHIPMENT_LINES)).selectExpr(
        "*",
        f"lag(shipped_qty) {over(salt.keys + LINE_KEY, 'run_date')} AS previous_qty",
    )
    qty_deltas_df = versions_df.selectExpr(
        *LINE_KEY, "run_date", "shipped_qty - coalesce(previous_qty, 0L) AS added_qty"
    )
    deliveries_df = (
        versions_df.where("previous_qty IS NULL")
        .join(salt.repeat(_get_delivery_updates(records)), salt.keys)
        .selectExpr(
            *LINE_KEY, "greatest(run_date, reported_on) AS run_date", "delivered_at"
        )
    )
    return union_by_name([qty_deltas_df, deliveries_df])


def _get_delivery_updates(records: Records) -> DataFrame:
    """Return a row for each batch that first set a shipment's delivery time or moved it earlier."""
    deliveries_df = records.versions(EVENTS).where(IS_DELIVERY)
    per_batch_df = aggregate(
        deliveries_df, ["shipment_id", "run_date"], delivered_at="min(event_time)"
    )
    preceding_window = over(
        ["shipment_id"], "run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        per_batch_df.selectExpr(
            "*", f"min(delivered_at) {preceding_window} AS known_before"
        )
        .where("known_before IS NULL OR delivered_at < known_before")
        .selectExpr("shipment_id", "run_date AS reported_on", "delivered_at")
    )


def compare_otif_as_of(records: Records, cutoff_expr: str) -> DataFrame:
    """Count order lines and OTIF lines per promised date, as of both the cutoff batch and the latest batch.

    ``cutoff_expr`` is a SQL date expression and may reference ``promised_delivery_date``.
    """
    valid_at_cutoff = f"valid_from <= {cutoff_expr} AND (valid_to IS NULL OR valid_to > {cutoff_expr})"
    timeline_df = build_status_timeline(records).selectExpr(
        "*", f"{valid_at_cutoff} AS held_then", "valid_to IS NULL AS holds_now"
    )
    return aggregate(
        timeline_df.where(records.calendar.holds("promised_delivery_date")).where(
            "held_then OR holds_now"
        ),
        ["promised_delivery_date"],
        first_lines="count_if(held_then)",
        first_otif_lines="count_if(held_then AND is_otif = 1)",
        final_lines="count_if(holds_now)",
        final_otif_lines="count_if(holds_now AND is_otif = 1)",
    )


def otif_restatement(records: Records) -> DataFrame:
    """Return the first-reported and final counts for each promised date."""
    return compare_otif_as_of(
        records, f"date_add(promised_delivery_date, {REPORTING_LAG_DAYS})"
    )


def otif_changes_since(records: Records, cutoff_date: date) -> DataFrame:
    """Return ``order_lines`` and ``otif_lines`` deltas per promised date from the batches after ``cutoff_date``."""
    return compare_otif_as_of(records, f"DATE '{cutoff_date}'").selectExpr(
        "promised_delivery_date",
        "final_lines - first_lines AS order_lines",
        "final_otif_lines - first_otif_lines AS otif_lines",
    )
