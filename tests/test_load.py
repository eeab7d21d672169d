from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from lanewise.operators.codes import with_codes_corrected
from lanewise.plans.catalog import PLANS
from lanewise.schema import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_LANE,
    DIMENSIONS,
    FACT_EVENTS,
    FACT_ORDER_LINES,
    FACT_ORDERS,
    FACT_PROMISES,
    FACT_SHIPMENT_LINES,
    FACT_SHIPMENTS,
    FACTS,
    FEEDS,
    LOAD_QUARANTINE,
    RUN_AUDIT,
    SHIPMENTS,
    TABLE_AUDIT,
)
from lanewise.sources.records import LoadedRecords, read_staged_records
from lanewise.sources.store import Store
from lanewise.streaming.loads import event_load_counts
from lanewise.views import REPORT_VIEWS
from lanewise.warehouse import repair
from lanewise.warehouse.load import (
    WarehouseNotInitializedError,
    daily_load,
    load_drops,
    replay,
)
from lanewise.warehouse.options import LoadOptions
from lanewise.warehouse.quarantine import BrokenReferenceError
from lanewise.warehouse.screening import screen_drops
from lanewise.warehouse.setup import bootstrap, compact
from lanewise.warehouse.verdicts import OUTCOMES
from tests.awkward import DROP_DAYS, generate_edge_case_rows
from tests.brute_force import ReferenceWarehouse
from tests.support import (
    at,
    to_multiset,
    day,
    event,
    leg,
    line,
    order,
    promise,
    shipment,
    values,
)

MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")
WEDNESDAY = day("2025-01-08")

VIEW_STATEMENTS = {
    view: name
    for view in REPORT_VIEWS
    for name in (
        view.replace("vw_", prefix) for prefix in ("", "kpi_", "mart_", "dash_")
    )
    if name in PLANS
}


def snapshot_tables(store: Store) -> dict:
    return {
        table: to_multiset(store.read(table).collect())
        for table in (*DIMENSIONS, *FACTS, LOAD_QUARANTINE)
    }


def load_sequentially(store, records, run_dates, facts, **options) -> None:
    bootstrap(store, records)
    for run_date in run_dates:
        load_drops(
            store, records, [run_date], LoadOptions(**options), facts=facts, job="test"
        )


@pytest.fixture(scope="module")
def replayed(spark, awkward_dir) -> Store:
    """Load the edge-case rows in three batches, reopening the store after the first."""
    store = Store(spark)
    records = read_staged_records(spark, awkward_dir)
    bootstrap(store, records)
    replay(store, records, last=DROP_DAYS[2])
    resumed_store = Store(spark, store.root)
    replay(resumed_store, records, drops_per_commit=6)
    return resumed_store


@pytest.fixture(scope="module")
def stored_rows(replayed) -> duckdb.DuckDBPyConnection:
    """Register the loaded dimensions and facts in DuckDB under their input table names."""
    records = LoadedRecords(replayed)
    connection = duckdb.connect()
    for table in (*DIMENSIONS, *FEEDS):
        df = records.versions(table) if table in FEEDS else records.members(table)
        df = df.join(records.lanes(), DIM_LANE.key) if table is SHIPMENTS else df
        connection.register(table.name, df.toArrow())
    return connection


@pytest.fixture(scope="module")
def slow() -> ReferenceWarehouse:
    return ReferenceWarehouse(generate_edge_case_rows())


@pytest.mark.parametrize("fact", FACTS, ids=str)
def test_facts_match_reference_load(replayed, slow, fact):
    actual = replayed.read(fact).select(*fact.key, *fact.tracked).collect()
    assert to_multiset(actual) == to_multiset(
        key + tracked for key, tracked in slow.facts[fact.feed].items()
    )


def test_audit_and_quarantine_match_reference_load(replayed, slow):
    num_days = len({run_date for run_date, _, _ in slow.outcomes})
    audit = replayed.read(TABLE_AUDIT).where(f"run_id <= {num_days}").collect()
    counts = Counter(
        {
            (row.run_date, row.table_name, kind): row[f"{kind}_rows"]
            for row in audit
            for kind in OUTCOMES
        }
    )
    assert len(audit) == num_days * len(FACTS)
    assert counts == slow.outcomes
    assert (
        to_multiset(
            replayed.read(LOAD_QUARANTINE)
            .select("table_name", "run_date", "reason")
            .collect()
        )
        == slow.rejected
    )


def test_preload_validation_matches_load_quarantine(
    spark, store, replayed, awkward_dir
):
    records = read_staged_records(spark, awkward_dir)
    assert to_multiset(screen_drops(store, records).collect()) == to_multiset(
        replayed.read(LOAD_QUARANTINE).collect()
    )
    with pytest.raises(BrokenReferenceError):
        screen_drops(store, records, LoadOptions(strict=True))


@pytest.mark.parametrize("fact", FACTS, ids=str)
def test_foreign_keys_match_referenced_natural_keys(replayed, fact):
    targets = [
        *fact.dimensions,
        *([FACT_ORDER_LINES] if "order_line_id" in fact.columns else []),
    ]
    for target in targets:
        key_columns = [target.surrogate, *target.key]
        assert set(values(replayed.read(fact), *key_columns)) <= set(
            values(replayed.read(target), *key_columns)
        )


def test_reload_and_compaction_preserve_table_contents(spark, replayed, awkward_dir):
    before = snapshot_tables(replayed)
    load_drops(replayed, read_staged_records(spark, awkward_dir), DROP_DAYS[1:4])
    daily_load(replayed, read_staged_records(spark, awkward_dir), DROP_DAYS[-1])
    assert snapshot_tables(replayed) == before
    compact(replayed)
    assert snapshot_tables(replayed) == before
    assert len(replayed.paths(TABLE_AUDIT)) == 1


def test_replay_without_pending_drops_does_not_commit(spark, replayed, awkward_dir):
    version = replayed.version
    replay(replayed, read_staged_records(spark, awkward_dir))
    assert replayed.version == version


def test_updates_preserve_surrogate_keys(store, drops):
    updates = [
        line(1, ordered_qty=3, run_date=TUESDAY),
        leg(1, 1, shipped_qty=3, run_date=TUESDAY),
    ]
    records = drops(order(1), line(1), shipment(1), leg(1, 1), *updates)
    bootstrap(store, records)
    daily_load(store, records, MONDAY)
    [(line_id, leg_id)] = values(
        store.read(FACT_SHIPMENT_LINES), "order_line_id", "shipment_line_id"
    )
    daily_load(store, records, TUESDAY)
    assert values(store.read(FACT_ORDER_LINES), "order_line_id", "ordered_qty") == [
        (line_id, 3)
    ]
    assert values(
        store.read(FACT_SHIPMENT_LINES), "shipment_line_id", "shipped_qty"
    ) == [(leg_id, 3)]
    assert values(
        store.read(TABLE_AUDIT).where("run_id = 2"),
        "sum(updated_rows)",
        "sum(affected_rows)",
    ) == [(2, 4)]


def test_failed_run_is_audited_rolls_back_and_reraises(spark, store, drops):
    def inject_failure(_, fact, __):
        if fact is FACT_ORDER_LINES:
            assert values(
                Store(spark, store.root).read(RUN_AUDIT), "status", "finished_at"
            ) == [("STARTED", None)]
            raise OSError("disk's gone")

    records = drops(order(1, "NEW"), line(1))
    bootstrap(store, records)
    before = snapshot_tables(store)
    with pytest.raises(OSError, match="gone"):
        daily_load(store, records, MONDAY, after_merge=inject_failure)
    assert snapshot_tables(store) == before

    restarted_store = Store(spark, store.root)
    replay(restarted_store, records)
    runs = values(
        restarted_store.read(RUN_AUDIT),
        "run_id",
        "status",
        "error_message",
        "finished_at > started_at",
    )
    assert runs == [
        (1, "FAILED", "OSError: disk's gone", True),
        (2, "SUCCESS", None, True),
    ]
    assert restarted_store.read(FACT_ORDER_LINES).count() == 1


def test_load_rejects_uninitialized_store(store, drops):
    with pytest.raises(WarehouseNotInitializedError):
        daily_load(store, drops(order(1)), MONDAY)
    assert store.version == 0


def test_strict_load_fails_on_orphan_row(store, drops):
    with pytest.raises(BrokenReferenceError, match="missing_parent"):
        load_sequentially(
            store,
            drops(order(1), line(2)),
            [MONDAY],
            [FACT_ORDERS, FACT_ORDER_LINES],
            strict=True,
        )
    assert store.is_blank(FACT_ORDERS)


def test_missing_required_value_quarantines_entire_row(store, drops):
    load_sequentially(
        store,
        drops(order(1, None, order_status="HELD"), order(2)),
        [MONDAY],
        [FACT_ORDERS],
    )
    assert values(
        store.read(LOAD_QUARANTINE), "order_id", "order_status", "reason"
    ) == [(1, "HELD", "missing_value")]
    assert values(store.read(DIM_CUSTOMER), "customer_code") == [("C1",), ("C2",)]


@pytest.mark.parametrize(
    ("window_days", "loaded_days"), [(0, []), (1, [6]), (3, [4, 5, 6])]
)
def test_event_lookback_window_ends_on_run_date(store, drops, window_days, loaded_days):
    events = [
        event(1, "AT_HUB", f"2025-01-0{day_of_month} 00:00", run_date=MONDAY)
        for day_of_month in range(3, 8)
    ]
    facts = [FACT_SHIPMENTS, FACT_EVENTS]
    load_sequentially(
        store,
        drops(shipment(1), *events),
        [MONDAY],
        facts,
        window_days=window_days,
        strict=True,
    )
    assert values(store.read(FACT_EVENTS), "day(event_time)") == [
        (day_of_month,) for day_of_month in loaded_days
    ]


def test_deduplicates_events_across_month_boundary(store, drops):
    run_dates = [day("2025-01-31"), day("2025-02-02")]
    events = [
        event(1, "AT_HUB", "2025-01-31 23:00", run_date=run_date)
        for run_date in run_dates
    ]
    load_sequentially(
        store,
        drops(shipment(1, run_date=run_dates[0]), *events),
        run_dates,
        [FACT_SHIPMENTS, FACT_EVENTS],
    )
    assert values(store.read(FACT_EVENTS), "first_run_date") == [(run_dates[0],)]


@pytest.mark.parametrize(("keep_names", "name"), [(False, "C1"), (True, "First Shop")])
def test_load_overwrites_names_with_codes_unless_keep_names(
    store, drops, keep_names, name
):
    load_sequentially(
        store,
        drops(order(1), order(2, "C7")),
        [MONDAY],
        [FACT_ORDERS],
        keep_names=keep_names,
    )
    assert values(
        store.read(DIM_CUSTOMER), "customer_code", "customer_name", "customer_segment"
    ) == [
        ("C1", name, "Consumer"),
        ("C2", "Second Shop", "Wholesale"),
        ("C7", "C7", None),
    ]


@pytest.mark.parametrize(
    ("keep_newest", "due"), [(False, "2025-01-08"), (True, "2025-01-20")]
)
def test_resent_stale_promise_overwrites_unless_keep_newest_promise(
    store, drops, keep_newest, due
):
    revised = promise(
        1,
        promised_delivery_date="2025-01-20",
        promise_updated_at="2025-01-07 08:00",
        run_date=TUESDAY,
    )
    records = drops(
        order(1), line(1), promise(1), revised, promise(1, run_date=WEDNESDAY)
    )
    bootstrap(store, records)
    replay(
        store,
        records,
        options=LoadOptions(keep_newest_promise=keep_newest),
        drops_per_commit=2,
    )
    assert values(store.read(FACT_PROMISES), "promised_delivery_date") == [(day(due),)]


def test_out_of_order_load_does_not_overwrite_newer_values(store, drops):
    records = drops(
        shipment(1, distance_km="1.00"),
        shipment(1, "ACME2", distance_km="2.00", run_date=TUESDAY),
    )
    load_sequentially(store, records, [TUESDAY, MONDAY], [FACT_SHIPMENTS])
    stored = values(
        store.read(FACT_SHIPMENTS),
        "carrier_id",
        "lane_id",
        "first_run_date",
        "last_run_date",
    )
    assert stored == [(7, 11, MONDAY, TUESDAY)]
    assert values(store.read(DIM_LANE), "int(distance_km)") == [(2,)]


def test_corrects_misspelled_codes_before_load(store, drops):
    records = drops(shipment(1, " acme "), shipment(2, "Other"))
    bootstrap(store, records)
    load_drops(
        store,
        with_codes_corrected(records, LoadedRecords(store)),
        [MONDAY],
        facts=[FACT_SHIPMENTS],
        job="test",
    )
    assert values(store.read(FACT_SHIPMENTS), "shipment_id", "carrier_code") == [
        (1, "ACME"),
        (2, "Other"),
    ]
    assert values(store.read(DIM_CARRIER), "carrier_code") == [
        ("ACME",),
        ("ACME2",),
        ("Other",),
    ]


def test_late_event_recovery_is_idempotent_and_audited(store, drops):
    records = drops(
        shipment(1),
        shipment(2, run_date=TUESDAY),
        event(1, "PICKED_UP", "2025-01-06 11:00"),
        event(1, "AT_HUB", "2024-12-24 11:00", run_date=MONDAY),
        event(1, "AT_HUB", "2024-12-23 11:00", run_date=MONDAY),
        event(2, "PICKED_UP", "2025-01-06 11:00"),
    )
    load_sequentially(store, records, [MONDAY, TUESDAY], [FACT_SHIPMENTS, FACT_EVENTS])
    recovered = repair.recover_late_events(store)
    assert values(recovered, "shipment_id", "event_time") == [
        (1, at("2024-12-24 11:00")),
        (2, at("2025-01-06 11:00")),
    ]
    assert repair.recover_late_events(store).isEmpty()
    assert values(store.read(FACT_EVENTS), "count(DISTINCT event_id)", "count(*)") == [
        (3, 3)
    ]
    assert values(
        store.read(RUN_AUDIT).where("job = 'late_event_recovery'"), "reprocess_days"
    ) == [(14,), (14,)]
    load_drops(store, records, [MONDAY], facts=[FACT_EVENTS], job="test")
    assert values(store.read(LOAD_QUARANTINE), "event_time") == [
        (at("2024-12-23 11:00"),)
    ]
    assert values(event_load_counts(store)) == [(MONDAY, 3, 0, 1)]


def test_recovery_is_audited_when_quarantine_is_empty(store, drops):
    bootstrap(store, drops())
    assert (
        repair.recover_late_events(store).isEmpty()
        and repair.recover_orphans(store).isEmpty()
    )
    runs = values(store.read(RUN_AUDIT), "job", "reprocess_days", "status")
    assert runs == [
        ("late_event_recovery", 14, "SUCCESS"),
        ("late_parent_recovery", 3, "SUCCESS"),
    ]


def test_milestone_backfill_is_idempotent_and_preserves_source_events(store, drops):
    records = drops(
        shipment(95),
        shipment(2, actual_ship_at=None),
        event(95, "AT_HUB", "2025-01-06 11:00"),
    )
    load_sequentially(store, records, [MONDAY], [FACT_SHIPMENTS, FACT_EVENTS])
    source_events = values(store.read(FACT_EVENTS))
    assert values(
        repair.backfill_milestones(store), "event_time", "event_type", "event_city"
    ) == [
        (at("2025-01-06 10:00"), "PICKED_UP", "Aport"),
        (at("2025-01-06 14:00"), "IN_TRANSIT", "Aport"),
        (at("2025-01-07 10:00"), "OUT_FOR_DELIVERY", "Bville"),
        (at("2025-01-09 14:00"), "DELIVERED", "Bville"),
    ]
    assert repair.backfill_milestones(store).isEmpty()
    assert (
        values(store.read(FACT_EVENTS).where("first_run_date IS NOT NULL"))
        == source_events
    )
    assert values(store.read(FACT_EVENTS), "count(DISTINCT event_id)") == [(5,)]
