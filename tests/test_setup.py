from __future__ import annotations

import zlib
from decimal import Decimal

import pytest
from lanewise.schema import (
    DIM_CARRIER,
    DIM_DATE,
    DIM_LANE,
    FACT_SHIPMENTS,
    LANE_KEY,
    RUN_AUDIT,
    SHIPMENTS,
)
from lanewise.sources.feeds import FeedFolder
from lanewise.sources.records import read_staged_records
from lanewise.warehouse import dimensions
from lanewise.warehouse.build import build_warehouse
from lanewise.warehouse.load import replay
from lanewise.warehouse.setup import bootstrap
from lanewise.warehouse.staging import land_drops, read_landed_drops
from tests.awkward import generate_edge_case_rows
from tests.support import (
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


def test_bootstrap_is_idempotent(store, drops):
    bootstrap(store, drops())
    version = store.version
    bootstrap(store, drops())
    assert store.version == version
    assert store.read(DIM_DATE).count() == 1096


def test_new_master_data_does_not_reuse_or_change_existing_ids(store, drops):
    bootstrap(store, drops(carrier(1, "A", "Old name")), [DIM_CARRIER])
    seeds = drops(
        carrier(50, "A", "New name"),
        carrier(1, "B", "Wants a used id"),
        carrier(2, "C", "Free id"),
    )
    bootstrap(store, seeds, [DIM_CARRIER])
    carrier_a, carrier_b, carrier_c = values(
        store.read(DIM_CARRIER), "carrier_code", "carrier_id", "carrier_name"
    )
    assert (carrier_a, carrier_c) == (("A", 1, "New name"), ("C", 2, "Free id"))
    assert carrier_b[1] > 2


def test_reset_preserves_staging_for_replay(spark, store, folder):
    input_dir = folder(shipment(1))
    bootstrap(store, read_staged_records(spark, input_dir))
    land_drops(store, FeedFolder(spark, input_dir))
    replay(store, read_landed_drops(store))
    bootstrap(store, read_staged_records(spark, input_dir), reset=True)
    assert store.is_blank(FACT_SHIPMENTS)
    assert store.is_blank(RUN_AUDIT)
    replay(store, read_landed_drops(store))
    assert values(store.read(FACT_SHIPMENTS), "shipment_id", "carrier_id") == [(1, 2)]


def test_incremental_build_loads_only_new_drops(store, drops):
    monday_rows = [order(1), line(1), promise(1), shipment(1), leg(1, 1)]
    assert values(build_warehouse(store, drops(*monday_rows))) == [
        (day("2025-01-08"), 1, 0, 0.0)
    ]
    records_with_delivery = drops(
        *monday_rows, event(1, "DELIVERED", "2025-01-07 09:00")
    )
    assert values(build_warehouse(store, records_with_delivery)) == [
        (day("2025-01-08"), 1, 1, 1.0)
    ]
    assert values(store.read(RUN_AUDIT), "day(run_date)", "status") == [
        (6, "SUCCESS"),
        (7, "SUCCESS"),
    ]


@pytest.mark.parametrize("origins_per_block", [1, 1000])
def test_lane_network_links_every_warehouse_city_to_every_destination(
    spark, store, awkward_dir, monkeypatch, origins_per_block
):
    monkeypatch.setattr(dimensions, "ORIGINS_PER_BLOCK", origins_per_block)
    destinations = {
        (row["dest_country"], row["dest_city"])
        for feed, row in generate_edge_case_rows()
        if feed is SHIPMENTS
    }
    expected = {
        (country, "Aport", *destination): (
            80 + zlib.crc32(f"Aport->{destination[1]}".encode()) % 371,
            True,
            True,
        )
        for country in ("Norland", "Sudland")
        for destination in destinations - {(country, "Aport")}
    }
    expected["Norland", "Aport", "Norland", "Bville"] = (
        Decimal("120.50"),
        False,
        False,
    )

    records = read_staged_records(spark, awkward_dir)
    bootstrap(store, records)
    network = values(
        dimensions.seed_lane_network(store, records),
        *LANE_KEY,
        "distance_km",
        "is_new",
        "is_placeholder",
    )
    assert network == sorted(key + attributes for key, attributes in expected.items())

    stored = values(store.read(DIM_LANE))
    assert len({row[0] for row in stored}) == len(expected)
    assert stored[0][0] == 11
    dimensions.seed_lane_network(store, records)
    assert values(store.read(DIM_LANE)) == stored
