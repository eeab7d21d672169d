"""Tests for warehouse repairs: corrections, calendar extension, late-arriving parents and dimension member merges."""

from __future__ import annotations

from lanewise.functions.dates import Calendar
from lanewise.plans import tables
from lanewise.schema import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_DATE,
    EVENTS,
    FACT_EVENTS,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    FACT_PROMISES,
    FACT_SHIPMENTS,
    FEEDS,
    LOAD_QUARANTINE,
    TABLE_AUDIT,
)
from lanewise.sources.feeds import FeedFolder
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import ID_RANGE_SETTING
from lanewise.views import query
from lanewise.warehouse.build import build_warehouse
from lanewise.warehouse.load import daily_load, replay
from lanewise.warehouse.lookalikes import merge_duplicate_members
from lanewise.warehouse.repair import extend_calendar, recover_orphans
from lanewise.warehouse.setup import bootstrap
from lanewise.warehouse.staging import land_drops, read_landed_drops
from tests.support import (
    day,
    event,
    leg,
    line,
    order,
    promise,
    settings,
    shipment,
    corrupt_files,
    values,
)

MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")
WEDNESDAY = day("2025-01-08")


def test_rejected_rows_are_loaded_and_reported_after_calendar_extension(store, drops):
    created_at = "2027-03-01 08:00"
    overrides = {"run_date": "2027-03-01"}
    records = drops(
        order(1, order_created_at=created_at, **overrides),
        line(1, order_line_created_at=created_at, **overrides),
        promise(1, 1, "2027-03-01", "2027-03-04", **overrides),
    )
    assert build_warehouse(store, records).isEmpty()
    extension = Calendar(day("2028-01-01"), day("2028-12-31"))
    extend_calendar(store, extension)
    assert store.is_blank(LOAD_QUARANTINE)
    assert values(store.read(DIM_DATE), "count(*)", "count(DISTINCT date_id)") == [
        (1827, 1827)
    ]
    assert values(build_warehouse(store, records)) == [(day("2027-03-04"), 1, 0, 0.0)]
    assert values(query(store, "SELECT year, total_orders FROM vw_daily_metrics")) == [
        (2027, 1)
    ]
    version = store.version
    extend_calendar(store, extension)
    assert store.version == version


def test_orphan_recovery_loads_parents_first_and_preserves_existing_rows(store, drops):
    late = {"run_date": TUESDAY}
    build_warehouse(
        store,
        drops(
            line(1),
            promise(1),
            line(1, 2),
            line(9),
            order(1, **late),
            line(1, 2, "P2", **late),
        ),
    )
    existing_rows = values(store.read(FACT_ORDER_LINES))
    assert values(
        recover_orphans(store), "table_name", "order_id", "line_number", "outcome"
    ) == [
        ("stg_order_lines", 1, 1, "inserted"),
        ("stg_order_lines", 1, 2, "superseded"),
        ("stg_order_lines", 9, 1, "waiting"),
        ("stg_promises", 1, 1, "inserted"),
    ]
    assert (
        values(store.read(FACT_ORDER_LINES).where("line_number = 2")) == existing_rows
    )
    assert store.read(FACT_PROMISES).count() == 1
    assert values(recover_orphans(store), "order_id", "outcome") == [(9, "waiting")]


def test_merging_duplicates_reassigns_facts_to_canonical_member(store, drops):
    records = drops(
        shipment(1, " acme", "w1"),
        shipment(2),
        shipment(3, "new"),
        shipment(4, "New"),
        order(1, "c1 "),
    )
    build_warehouse(store, records)
    assert values(merge_duplicate_members(store, records)) == [
        ("carrier", " acme", "ACME", 1),
        ("carrier", "new", "New", 1),
        ("customer", "c1 ", "C1", 1),
        ("warehouse", "w1", "W1", 1),
    ]
    carriers = dict(values(store.read(DIM_CARRIER), "carrier_code", "carrier_id"))
    assert carriers.keys() == {"ACME", "ACME2", "New"}
    expected = [(code, carriers[code], 1) for code in ["ACME", "ACME", "New", "New"]]
    assert (
        values(store.read(FACT_SHIPMENTS), "carrier_code", "carrier_id", "warehouse_id")
        == expected
    )
    assert (
        values(store.read(FACT_ORDERS), "customer_id") == [(5,)]
        and store.read(DIM_CUSTOMER).count() == 2
    )
    version = store.version
    assert (
        merge_duplicate_members(store, records).isEmpty() and store.version == version
    )


def test_backfill_plan_stores_source_and_synthetic_events(
    spark, store, folder, monkeypatch
):
    monkeypatch.setattr(tables, "Store", lambda _: store)
    source_event = event(1, "AT_HUB", "1970-01-01 11:00", run_date=MONDAY)
    assert (
        tables.milestone_backfill(
            spark, folder(shipment(1), source_event, source_event)
        ).count()
        == 4
    )
    stored = store.read(FACT_EVENTS).withColumnRenamed("first_run_date", "run_date")
    assert values(stored.where("run_date IS NOT NULL"), *EVENTS.columns) == [
        tuple(source_event[1].values())
    ]
    assert values(stored, "event_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_load_from_staging_prunes_partitions_by_date_and_id_range(
    spark, store, folder, capsys
):
    """Shipment 0 represents the catch-all ID that recurs across drops."""
    rows = [
        shipment(n, run_date=[MONDAY, TUESDAY, WEDNESDAY][n // 32]) for n in range(80)
    ]
    rows += [
        shipment(0, "ACME2", run_date=WEDNESDAY),
        *(event(n, "AT_HUB", "2025-01-08 09:00") for n in (0, 70)),
    ]
    input_dir = folder(*rows)
    with settings(spark, {ID_RANGE_SETTING: "4"}):
        bootstrap(store, read_staged_records(spark, input_dir))
    land_drops(store, FeedFolder(spark, input_dir))
    for run_date in (MONDAY, TUESDAY):
        daily_load(store, read_landed_drops(store), run_date)
    pruned_paths = {
        path for path in store.paths(FACT_SHIPMENTS) if not path.endswith("id_range=0")
    }
    corrupt_files(
        [
            *pruned_paths,
            *(
                path
                for feed in FEEDS
                for path in store.paths(feed)
                if not path.endswith(str(WEDNESDAY))
            ),
        ]
    )

    replay(store, read_landed_drops(store))
    assert len(pruned_paths) == 3 and pruned_paths < set(store.paths(FACT_SHIPMENTS))
    assert values(
        store.read(FACT_SHIPMENTS, [0, 4]),
        "count(*)",
        "count_if(carrier_code = 'ACME2')",
    ) == [(32, 1)]
    assert values(store.read(FACT_EVENTS), "shipment_id") == [(0,), (70,)]
    assert store.read(TABLE_AUDIT).where("notes IS NULL").isEmpty()
    store.read(FACT_SHIPMENTS).explain()
    assert "Exchange" not in capsys.readouterr().out
