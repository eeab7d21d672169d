"""Rates and averages with exact rounding, and helpers for conditional expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_DECIMALS = 4
AVERAGE_DECIMALS = 2


def as_column(expression: Column | str) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def _rounded_divide(numerator: str, denominator: str, decimals: int) -> Column:
    """Divide two integers using decimal arithmetic, so that ties always round away from zero."""
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(19, 0)), CAST({denominator} AS DECIMAL(19, 0)))"
    return F.expr(f"double(round({quotient}, {decimals}))")


def rate(count: str, total: str) -> Column:
    """Return ``count / total`` rounded to four decimals, or null if the total is zero."""
    return _rounded_divide(count, total, RATE_DECIMALS)


def average(total: str, count: str) -> Column:
    """Return ``total / count`` rounded to two decimals, or null if the count is zero."""
    return _rounded_divide(total, count, AVERAGE_DECIMALS)


def any_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(
        operator.or_, [as_column(cond) for cond in conditions] or [F.lit(False)]
    )


def first_matching_label(
    conditions: Mapping[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(as_column(cond), label) for label, cond in conditions.items()),
        F.lit(otherwise),
    )


def explode_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Explode into one row per matching condition, containing its label."""
    labels = F.array(
        *(F.when(as_column(cond), label) for label, cond in conditions.items())
    )
    return F.explode(F.array_compact(labels))


def explode_labels(labels: Iterable[object]) -> Column:
    """Explode a small, fixed list of labels into one row per label."""
    return F.explode(F.lit([str(label) for label in labels]))
