"""Delivery promises: stale versions, defaults, change history and the OTIF impact of rescheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.functions.measures import rate
from lanewise.functions.otif import IN_FULL
from lanewise.operators import status
from lanewise.operators.attributes import join_service_level
from lanewise.operators.frames import aggregate, over, union_by_name
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.schema import LINE_KEY, ORDER_LINES, PROMISES
from lanewise.sources.records import Records

PROMISED_DATES = ["promised_ship_date", "promised_delivery_date"]


def find_stale_promises(records: Records) -> DataFrame:
    """Return promises whose latest batch has an older ``promise_updated_at`` than an earlier batch."""
    recency_key = "struct(promise_updated_at, run_date)"
    promises = aggregate(
        records.versions(PROMISES),
        LINE_KEY,
        active_updated_at="max_by(promise_updated_at, run_date)",
        newest_updated_at="max(promise_updated_at)",
        active_delivery_date="max_by(promised_delivery_date, run_date)",
        newest_delivery_date=f"max_by(promised_delivery_date, {recency_key})",
    )
    return promises.where("active_updated_at < newest_updated_at").selectExpr(
        "*", "datediff(newest_delivery_date, active_delivery_date) AS shift_days"
    )


def build_default_promises(records: Records) -> DataFrame:
    """Build default promises, in the feed's schema, for lines with a known service level but no promise.

    The promised ship date is the creation date for even line numbers and the next day for odd ones.
    The promised delivery date is ``service_level_days`` after the ship date.
    """
    orders = join_service_level(status.get_order_headers(records), records)
    lines = records.current(ORDER_LINES).join(
        hint_shuffle_join(records.keys(PROMISES)), LINE_KEY, "left_anti"
    )
    ship_date = "date_add(date(order_line_created_at), pmod(line_number, 2))"
    return (
        records.salt(["order_id"], ORDER_LINES)
        .join(lines, orders)
        .selectExpr(
            *LINE_KEY,
            f"{ship_date} AS promised_ship_date",
            f"date_add({ship_date}, service_level_days) AS promised_delivery_date",
            "order_line_created_at AS promise_updated_at",
            "run_date",
        )
    )


def build_promise_periods(records: Records, open_periods: DataFrame) -> DataFrame:
    """Return the SCD Type 2 periods opened or closed by these promise versions, given the existing open periods.

    A period starts whenever a promised date differs from the previous version. Unchanged open periods
    are not returned. A line has one version per batch, so window partitions stay small.
    """
    versions = records.salt(LINE_KEY, PROMISES).without_hot_copies(
        records.versions(PROMISES)
    )
    candidates = union_by_name(
        [
            versions.selectExpr(*LINE_KEY, *PROMISED_DATES, "run_date AS valid_from"),
            open_periods.selectExpr(
                *LINE_KEY, *PROMISED_DATES, "valid_from", "version AS open_version"
            ),
        ]
    )
    line_window = over(LINE_KEY, "valid_from")
    dates = f"struct({', '.join(PROMISED_DATES)})"
    changes = candidates.selectExpr(
        "*", f"{dates} <=> lag({dates}) {line_window} AS is_repeat"
    ).where("NOT is_repeat")
    periods = changes.selectExpr(
        "*",
        f"coalesce(first(open_version) {line_window}, 1) + row_number() {line_window} - 1 AS version",
        f"lead(valid_from) {line_window} AS valid_to",
    )
    return periods.where("open_version IS NULL OR valid_to IS NOT NULL").selectExpr(
        *LINE_KEY,
        "version",
        *PROMISED_DATES,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def otif_against_first_promise(records: Records) -> DataFrame:
    """Compute OTIF per service level against both the active and the original promise."""
    first_promises = aggregate(
        records.versions(PROMISES),
        LINE_KEY,
        first_promise="min_by(promised_delivery_date, run_date)",
    )
    lines = status.join_orders(
        status.line_status(records).join(hint_shuffle_join(first_promises), LINE_KEY),
        records,
    )
    meets_first_promise = (
        f"coalesce(date(actual_delivery_at) <= first_promise AND {IN_FULL}, false)"
    )
    counts = aggregate(
        lines,
        ["service_level_code"],
        order_lines="count(*)",
        moved_lines="count_if(promised_delivery_date != first_promise)",
        active_otif_lines="sum(is_otif)",
        first_otif_lines=f"count_if({meets_first_promise})",
        rescued_lines=f"count_if(is_otif = 1 AND NOT {meets_first_promise})",
    )
    return counts.withColumns(
        {
            "active_otif_rate": rate("active_otif_lines", "order_lines"),
            "first_otif_rate": rate("first_otif_lines", "order_lines"),
        }
    )
