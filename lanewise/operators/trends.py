"""Delivery trends: weekly carrier OTIF, daily open backlog, and order-to-delivery lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import days_between, week_start, whole_hours_between
from lanewise.functions.measures import average, first_matching_label, rate
from lanewise.functions.otif import IS_CANCELLED
from lanewise.operators import status
from lanewise.operators.calendar import days_spanned
from lanewise.operators.frames import aggregate, over, union_by_name
from lanewise.schema import LINE_KEY, ORDER_LINES
from lanewise.sources.records import Records


def carrier_weekly_trend(records: Records) -> DataFrame:
    """Compute OTIF and its week-over-week trend per carrier and promised week. A line counts once per carrier."""
    legs = status.compute_shipped_leg_status(records).where(
        records.calendar.holds("promised_delivery_date")
    )
    lines = legs.select(
        *LINE_KEY,
        "carrier_code",
        week_start("promised_delivery_date").alias("week_start"),
        "is_otif",
    )
    weekly_otif = aggregate(
        lines.distinct(),
        ["carrier_code", "week_start"],
        order_lines="count(*)",
        otif_lines="sum(is_otif)",
        otif_rate=rate("sum(is_otif)", "count(*)"),
    )
    previous_week_window = over(
        ["carrier_code"],
        "unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING",
    )
    trend_conditions = {
        "improving": "otif_rate > previous_rate",
        "declining": "otif_rate < previous_rate",
        "flat": "otif_rate = previous_rate",
    }
    with_previous_rate = weekly_otif.selectExpr(
        "*", f"max(otif_rate) {previous_week_window} AS previous_rate"
    )
    return with_previous_rate.withColumn(
        "trend", first_matching_label(trend_conditions)
    )


def open_backlog(records: Records) -> DataFrame:
    """Compute end-of-day open lines, open units and overdue lines over the order-line feed's date range.

    To avoid exploding each line into one row per open day, emit deltas on its open, due and close
    dates. A running sum of the deltas gives each day's backlog.
    """
    lines = status.line_status(records).where(f"NOT {IS_CANCELLED}")
    open_intervals = lines.selectExpr(
        "bigint(ordered_qty) AS units",
        "date(order_line_created_at) AS opened_on",
        "nvl2(promised_delivery_date, greatest(promised_delivery_date, date(order_line_created_at)), NULL) AS due_on",
        f"coalesce(date(actual_delivery_at), DATE '{records.calendar.last}' + 1) AS closed_on",
    ).where("opened_on < closed_on")
    deltas = open_intervals.selectExpr("""stack(3,
            opened_on, 1, units, 0,
            due_on, 0, 0L, if(due_on < closed_on, 1, 0),
            closed_on, -1, -units, if(due_on < closed_on, -1, 0)
        ) AS (day, lines, units, overdue)""").where(
        f"day <= DATE '{records.calendar.last}'"
    )
    date_spine = days_spanned(records.versions(ORDER_LINES), "day", records.calendar)
    report_dates = date_spine.selectExpr("day", "true AS is_reported")
    daily_deltas = aggregate(
        union_by_name([deltas, report_dates]),
        [F.expr(f"greatest(day, DATE '{records.calendar.first}') AS calendar_date")],
        open_lines="sum(lines)",
        open_units="sum(units)",
        overdue_lines="sum(overdue)",
        is_reported="any(is_reported)",
    )
    # An unpartitioned window is safe here because the input has only one row per calendar day.
    running_totals = {
        name: F.expr(f"coalesce(sum({name}) OVER (ORDER BY calendar_date), 0)")
        for name in ("open_lines", "open_units", "overdue_lines")
    }
    return (
        daily_deltas.withColumns(running_totals)
        .where("is_reported")
        .drop("is_reported")
    )


def time_to_delivery(records: Records) -> DataFrame:
    """Compute early and late delivery metrics, and median and p95 lead time, per service level.

    Lead times are whole hours, so exact percentiles can be computed from a histogram without sorting the lines.
    """
    delivered = status.line_status(records).where("actual_delivery_at IS NOT NULL")
    lines = status.join_orders(
        delivered.where(records.calendar.holds("promised_delivery_date")), records
    )
    group_cols = ["service_level_code"]
    histogram = aggregate(
        lines.withColumn(
            "days_late", days_between("promised_delivery_date", "actual_delivery_at")
        ),
        [
            *group_cols,
            whole_hours_between("order_created_at", "actual_delivery_at").alias(
                "wait_hours"
            ),
        ],
        lines="count(*)",
        early_lines="count_if(days_late < 0)",
        late_lines="count_if(days_late > 0)",
        days_early="sum(greatest(-days_late, 0))",
        days_late="sum(greatest(days_late, 0))",
    ).selectExpr(
        "*",
        f"sum(lines) {over(group_cols, 'wait_hours')} AS so_far",
        f"sum(lines) {over(group_cols)} AS all_lines",
    )
    return aggregate(
        histogram,
        group_cols,
        early_lines="sum(early_lines)",
        on_day_lines="sum(lines - early_lines - late_lines)",
        late_lines="sum(late_lines)",
        avg_days_early=average("sum(days_early)", "sum(early_lines)"),
        avg_days_late=average("sum(days_late)", "sum(late_lines)"),
        median_wait_hours="min(if(100 * so_far >= 50 * all_lines, wait_hours, NULL))",
        p95_wait_hours="min(if(100 * so_far >= 95 * all_lines, wait_hours, NULL))",
    )
