"""The reporting calendar, and date arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback window for the events in a daily batch, including the run date itself.
DEFAULT_WINDOW_DAYS = 3

_DATE_PARTS = {
    "year": "year({day})",
    "month": "month({day})",
    "month_name": "date_format({day}, 'MMMM')",
    "week_of_year": "weekofyear({day})",
    "day_of_month": "dayofmonth({day})",
    "day_of_week": "weekday({day}) + 1",
    "is_weekend": "weekday({day}) >= 5",
}


def in_date_range(date_expr: str, start_date: date, end_date: date) -> Column:
    """Check whether a date or timestamp falls between ``start_date`` and ``end_date``, inclusive."""
    return F.expr(
        f"date({date_expr}) BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


@dataclass(frozen=True)
class Calendar:
    """The date range that a warehouse accepts and reports on, from ``first`` to ``last`` inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a calendar cannot run from {self.first} back to {self.last}"
            )

    def holds(self, date_expr: str) -> Column:
        """Check whether a date or timestamp is in the calendar. Dates are contiguous, so no join is needed."""
        return in_date_range(date_expr, self.first, self.last)

    def including(self, other: Calendar) -> Calendar:
        return Calendar(min(self.first, other.first), max(self.last, other.last))


DEFAULT_CALENDAR = Calendar(date(2024, 1, 1), date(2026, 12, 31))


def in_run_dates(run_dates: Sequence[date]) -> Column:
    """Check whether a row's ``run_date`` is one of ``run_dates``."""
    return F.expr(f"run_date IN ({date_literals(run_dates) or 'NULL'})")


def date_literals(dates: Sequence[date]) -> str:
    """Format dates as comma-separated SQL ``DATE`` literals."""
    return ", ".join(f"DATE '{day}'" for day in dates)


def in_event_window(window_days: int) -> Column:
    """Check whether ``event_time`` falls within the ``window_days`` days ending on the row's ``run_date``."""
    return F.expr(
        f"datediff(run_date, date(event_time)) BETWEEN 0 AND {window_days - 1}"
    )


def date_id(date_expr: str) -> Column:
    """Return the date dimension key as a yyyymmdd integer."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + dayofmonth({date_expr})"
    )


def month_id(date_expr: str) -> Column:
    """Return the month as a yyyymm integer."""
    return F.expr(f"year({date_expr}) * 100 + month({date_expr})")


def date_parts(date_expr: str, *parts: str, **aliased_parts: str) -> list[Column]:
    """Return date part columns. Positional ``parts`` keep their names; pass ``alias=part`` to rename one.

    Weeks are ISO weeks and run from Monday (1) to Sunday (7). ``year`` is the calendar year even
    when the ISO week belongs to the next or previous year.
    """
    parts_by_alias = {part: part for part in parts} | aliased_parts
    day = f"date({date_expr})"
    return [
        F.expr(f"{_DATE_PARTS[part].format(day=day)} AS {alias}")
        for alias, part in parts_by_alias.items()
    ]


def week_start(date_expr: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.expr(f"trunc(date({date_expr}), 'week')")


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.expr(f"datediff(date({end}), date({start}))")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def whole_hours_between(start: str, end: str) -> Column:
    """Return elapsed hours, truncated toward zero: -90 minutes gives -1."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '1' HOUR")


def hours_between(start: str, end: str) -> Column:
    """Return elapsed time in fractional hours."""
    return F.expr(f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND) / 3.6E9")
