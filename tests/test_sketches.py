"""Tests that sketch estimates are within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from lanewise.operators import sketches
from lanewise.plans.analyses import approx_customer_reach, approx_transit_quantiles
from lanewise.plans.statements import with_shared_ctes
from tests.support import create_duckdb_connection, day, leg, order, shipment, values

EXACT_REACH_SQL = """
    SELECT carrier_code, grain, date_trunc(grain, shipment_created_at)::DATE,
        count(*), count(DISTINCT customer_code), count(DISTINCT order_id)
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM latest_legs)
    JOIN latest_orders USING (order_id) JOIN latest_shipments USING (shipment_id)
    WHERE year(shipment_created_at) BETWEEN 2024 AND 2026 GROUP BY ALL
"""
SORTED_TRANSIT_TIMES_SQL = """
    SELECT carrier_code, dest_country, list_sort(list((epoch_us(delivered_at) - epoch_us(actual_ship_at)) / 3.6e9))
    FROM latest_shipments JOIN arrivals USING (shipment_id) WHERE delivered_at >= actual_ship_at GROUP BY ALL
"""


@pytest.fixture(params=["sample", "awkward"])
def input_dir(request, data_dir, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_reach_is_within_five_percent(spark, input_dir):
    exact = {
        row[:3]: row[3:]
        for row in create_duckdb_connection(input_dir)
        .execute(with_shared_ctes(EXACT_REACH_SQL))
        .fetchall()
    }
    estimates = {
        row[:3]: row[3:] for row in approx_customer_reach(spark, input_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group_key, (leg_count, *distinct_counts) in exact.items():
        assert estimates[group_key][0] == leg_count
        assert estimates[group_key][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_estimates_reach_for_date_range_from_daily_sketches(drops):
    shipments = [
        shipment(n, shipment_created_at=f"2025-01-0{n} 09:00") for n in range(1, 5)
    ]
    legs = [leg(n, n % 2) for n in range(1, 5)]
    daily_sketches_df = sketches.build_daily_reach_sketches(
        drops(order(0), order(1), *shipments, *legs)
    )
    assert values(
        sketches.estimate_reach_between(
            daily_sketches_df, day("2025-01-01"), day("2025-01-03")
        )
    ) == [("ACME", 3, 1, 2)]


def test_quantile_rank_error_is_within_half_a_percent(spark, input_dir):
    exact = {
        row[:2]: row[2]
        for row in create_duckdb_connection(input_dir)
        .execute(with_shared_ctes(SORTED_TRANSIT_TIMES_SQL))
        .fetchall()
    }
    estimates = {
        row[:2]: row for row in approx_transit_quantiles(spark, input_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group_key, hours in exact.items():
        assert estimates[group_key].shipments == len(hours)
        for name, quantile in sketches.TRANSIT_QUANTILES.items():
            lower_bound = hours[max(math.floor((quantile - 0.005) * len(hours)), 1) - 1]
            upper_bound = hours[
                min(math.ceil((quantile + 0.005) * len(hours)), len(hours)) - 1
            ]
            assert lower_bound <= estimates[group_key][name] <= upper_bound
