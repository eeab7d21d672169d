"""Tests for the OTIF rules, using small cases that can be verified by hand."""

from __future__ import annotations

import pytest

from lanewise.operators import dashboards, failures, kpis, marts, timeline
from lanewise.operators.codes import find_lane_conflicts
from lanewise.operators.fulfilment import fill_rates
from lanewise.operators.status import line_status, compute_shipped_leg_status
from lanewise.schema import DIM_CARRIER
from tests.support import (
    at,
    carrier,
    day,
    event,
    leg,
    line,
    order,
    promise,
    shipment,
    values,
)

# Ten units, promised for 8 January. Four arrive on time and six arrive late.
SPLIT_LINE_ROWS = [
    order(1),
    line(1),
    promise(1),
    shipment(1),
    shipment(2, carrier_code="ACME2"),
    leg(1, 1, shipped_qty=4),
    leg(2, 1, shipped_qty=6),
    event(1, "DELIVERED", "2025-01-07 09:00"),
    event(2, "DELIVERED", "2025-01-11 09:00"),
]


def make_delivered_line_rows(order_id: int, delivered_at: str, units: int = 10) -> list:
    shipment_rows = [
        shipment(order_id),
        leg(order_id, order_id, shipped_qty=units),
        event(order_id, "DELIVERED", delivered_at),
    ]
    return [order(order_id), line(order_id), *shipment_rows]


def test_split_line_status_uses_earliest_delivery(drops):
    status = line_status(drops(*SPLIT_LINE_ROWS))
    assert values(status, "total_shipped_qty", "actual_delivery_at", "is_otif") == [
        (10, at("2025-01-07 09:00"), 1)
    ]


def test_split_line_completion_flags_late_final_delivery(drops):
    completion = failures.split_line_completion(drops(*SPLIT_LINE_ROWS))
    assert values(completion, "completed_at", "is_otif", "is_complete_on_time") == [
        (at("2025-01-11 09:00"), 1, 0)
    ]


def test_carrier_otif_rate_can_exceed_one_for_split_line(drops):
    legs = compute_shipped_leg_status(drops(*SPLIT_LINE_ROWS), DIM_CARRIER)
    assert values(kpis.carrier_performance(legs)) == [("Acme Freight", 1, 2, 2.0)]


def test_lateness_is_measured_in_calendar_days(drops):
    times = [
        "01-07 12:00",
        "01-08 23:59",
        "01-09 00:00",
        "01-10 00:00",
        "01-11 23:59",
        "01-12 00:00",
    ]
    rows = [
        row
        for n, time in enumerate(times)
        for row in (*make_delivered_line_rows(n, f"2025-{time}"), promise(n))
    ]
    assert values(
        marts.order_delivery(drops(*rows)),
        "days_late",
        "lateness_bucket",
        "delivery_status",
    ) == [
        (-1, "On Time", "OTIF"),
        (0, "On Time", "OTIF"),
        (1, "1 Day Late", "Late - Full"),
        (2, "2-3 Days Late", "Late - Full"),
        (3, "2-3 Days Late", "Late - Full"),
        (4, "4+ Days Late", "Late - Full"),
    ]


def test_unshipped_unpromised_and_short_shipped_lines_fail_otif(drops):
    unshipped = [order(1), line(1, ordered_qty=0), promise(1)]
    unpromised = make_delivered_line_rows(2, "2025-01-07 09:00")
    short_shipped = [
        *make_delivered_line_rows(3, "2025-01-07 09:00", units=9),
        promise(3),
    ]
    df = marts.order_delivery(drops(*unshipped, *unpromised, *short_shipped))
    assert values(
        df, "order_id", "is_on_time", "is_in_full", "delivery_status", "lateness_bucket"
    ) == [
        (1, 0, 0, "Not Delivered", "Pending"),
        (2, 0, 1, "Late - Full", "4+ Days Late"),
        (3, 1, 0, "On Time - Short Ship", "On Time"),
    ]


def test_line_status_uses_latest_version_and_ignores_duplicates(drops):
    updated_leg = leg(1, 1, shipped_qty=7, run_date="2025-01-07")
    status = line_status(drops(line(1), line(1), leg(1, 1), updated_leg, updated_leg))
    assert values(status, "total_shipped_qty", "is_in_full") == [(7, 0)]


def test_duplicate_dimension_code_does_not_fan_out_join(drops):
    records = drops(
        *SPLIT_LINE_ROWS,
        carrier(8, "ACME", "Later entry"),
        carrier(3, "ACME", "First entry"),
    )
    assert values(marts.build_order_attributes(records), "carrier_name") == [
        ("ACME2",),
        ("First entry",),
    ]


@pytest.mark.parametrize(
    ("equal", "between", "expected"),
    [
        ({"carrier_code": "ACME2"}, {}, [(2, 1)]),
        ({"carrier_code": ["ACME", "ACME2"]}, {"shipped_qty": (None, 4)}, [(1, 1)]),
        ({}, {"promised_delivery_date": (day("2025-01-09"), None)}, []),
        ({"origin_region": None}, {}, []),
    ],
)
def test_drill_down_preserves_otif_status(drops, equal, between, expected):
    df = dashboards.drill_down(
        marts.build_mart_rows(drops(*SPLIT_LINE_ROWS)), equal, between
    )
    assert values(df, "shipment_id", "is_otif") == expected


def test_late_arriving_delivery_event_restates_daily_otif(drops):
    late_event = event(1, "DELIVERED", "2025-01-08 09:00", run_date="2025-01-10")
    restated = timeline.otif_restatement(
        drops(line(1), promise(1), leg(1, 1), late_event)
    )
    assert values(restated) == [(day("2025-01-08"), 1, 0, 1, 1)]


def test_unshipped_product_has_zero_fill_rate(drops):
    not_due = promise(4, promised_ship_date="2025-01-07")
    records = drops(
        line(1),
        leg(1, 1),
        line(2),
        promise(2),
        line(3, sku="P2"),
        promise(3),
        line(4),
        not_due,
    )
    assert values(fill_rates(records).drop("product_category")) == [
        ("P1", 2, 1, 1, 1, 20, 10, 0.5, 0.5),
        ("P2", 1, 0, 1, 0, 10, 0, 0.0, 0.0),
    ]


def test_lane_conflicts_report_small_distance_differences_and_null_overwrites(drops):
    distances_by_city = {
        "Erased": ["100.00", None],
        "Slight": ["100.00", "101.00"],
        "Agreed": ["5.00", "5.00"],
    }
    rows = [
        shipment(n, dest_city=city, distance_km=km)
        for city, distances in distances_by_city.items()
        for n, km in enumerate(distances)
    ]
    actual = values(
        find_lane_conflicts(drops(*rows)),
        "dest_city",
        "distances",
        "int(kept_distance_km)",
        "is_erased",
    )
    assert actual == [("Erased", 2, None, True), ("Slight", 2, 101, False)]
