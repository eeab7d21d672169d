from __future__ import annotations

import pytest

from lanewise.functions import dates
from lanewise.functions.codes import normalize_code
from lanewise.functions.measures import average, rate
from lanewise.functions.otif import performance_band
from lanewise.operators.frames import single_row_frame


def evaluate(spark, *expressions) -> tuple:
    return tuple(single_row_frame(spark).select(*expressions).first())


def timestamp_literal(text: str) -> str:
    return f"TIMESTAMP_NTZ '{text}'"


def test_rounds_half_away_from_zero(spark):
    actual = evaluate(
        spark,
        rate("1", "32"),
        rate("3", "20000"),
        average("1", "8"),
        average("-1", "8"),
    )
    assert actual == (0.0313, 0.0002, 0.13, -0.13)


def test_rate_is_exact_for_counts_beyond_double_precision(spark):
    total = 2 * 10**18
    assert evaluate(
        spark, rate(str(10**14), str(total)), rate(str(10**14 - 1), str(total))
    ) == (0.0001, 0.0)


def test_zero_denominator_returns_null(spark):
    assert evaluate(spark, rate("0", "0"), average("NULL", "0")) == (None, None)


@pytest.mark.parametrize(
    ("end", "hours"),
    [("10:30:00", -1), ("11:30:00", 0), ("12:59:59.999", 0), ("13:30:00", 1)],
)
def test_whole_hours_between_truncates_toward_zero(spark, end, hours):
    elapsed = dates.whole_hours_between(
        timestamp_literal("2025-01-06 12:00:00"), timestamp_literal(f"2025-01-06 {end}")
    )
    assert evaluate(spark, elapsed) == (hours,)


def test_elapsed_hours_ignore_dst_in_session_time_zone(spark):
    before = timestamp_literal("2025-04-05 12:00:00")
    after = timestamp_literal("2025-04-06 12:30:00")
    assert evaluate(
        spark,
        dates.hours_between(before, after),
        dates.whole_hours_between(before, after),
    ) == (24.5, 24)


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        ("2024-12-30", (2024, 1, 1, False, "December")),
        ("2026-01-01", (2026, 1, 4, False, "January")),
        ("2025-01-05", (2025, 1, 7, True, "January")),
    ],
)
def test_date_parts_use_calendar_year_and_iso_week(spark, day, expected):
    parts = dates.date_parts(
        f"DATE '{day}'",
        "year",
        "week_of_year",
        "day_of_week",
        "is_weekend",
        "month_name",
    )
    assert evaluate(spark, *parts) == expected


@pytest.mark.parametrize(
    ("otif_rate", "band"),
    [(0.9, "Green"), (0.8999, "Orange"), (0.85, "Orange"), (0.8499, "Red")],
)
def test_performance_band_lower_bound_is_inclusive(spark, otif_rate, band):
    assert (
        single_row_frame(spark)
        .selectExpr(f"{otif_rate}D AS otif_rate")
        .select(performance_band())
        .first()[0]
        == band
    )


def test_normalize_code_changes_only_spaces_and_ascii_letters(spark):
    assert evaluate(spark, normalize_code("'  straße é\\t '")) == ("STRAßE é\t",)
