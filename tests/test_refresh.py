"""Tests that incrementally refreshed tables match a full rebuild."""

from __future__ import annotations

import pytest

from lanewise.plans.statements import load_statements
from lanewise.sources.records import read_staged_records
from lanewise.warehouse import publish
from lanewise.warehouse.refresh import (
    PROMISE_HISTORY,
    RUNNING_OTIF,
    refresh_daily_otif,
    refresh_promise_history,
)
from tests.awkward import DROP_DAYS
from tests.support import (
    to_multiset,
    create_duckdb_connection,
    day,
    line,
    promise,
    values,
)


@pytest.mark.parametrize(
    ("refresh", "table", "statement"),
    [
        (refresh_daily_otif, RUNNING_OTIF, "kpi_otif_daily"),
        (refresh_promise_history, PROMISE_HISTORY, "promise_history"),
    ],
    ids=["daily_otif", "promise_history"],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, store, awkward_dir, refresh, table, statement
):
    records = read_staged_records(spark, awkward_dir)
    for end_date in DROP_DAYS[::3]:
        refresh(store, records, end_date)
    version = store.version
    refresh(store, records, DROP_DAYS[-1])
    assert store.version == version
    assert to_multiset(store.read(table).collect()) == to_multiset(
        create_duckdb_connection(awkward_dir)
        .execute(load_statements()[statement])
        .fetchall()
    )


def test_rescheduled_promise_updates_both_days_and_deletes_empty_day(store, drops):
    records = drops(
        line(1),
        promise(1),
        promise(1, promised_delivery_date="2025-01-20", run_date="2025-01-07"),
    )
    refresh_daily_otif(store, records, day("2025-01-06"))
    changes = refresh_daily_otif(store, records, day("2025-01-07"))
    assert values(changes) == [
        (day("2025-01-08"), 1, 0, 0, 0),
        (day("2025-01-20"), 0, 0, 1, 0),
    ]
    assert values(store.read(RUNNING_OTIF)) == [(day("2025-01-20"), 1, 0, 0.0)]
