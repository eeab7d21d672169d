"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lanewise.plans.catalog import PLANS
from lanewise.plans.statements import load_statements
from lanewise.schema import EVENTS, FACT_ORDERS, FACT_SHIPMENTS, ORDERS, Feed
from lanewise.sources import feeds
from lanewise.sources.feeds import FeedFolder
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import ID_RANGE_SETTING, Store
from lanewise.streaming import deliveries, events, jobs, loads, stalls
from lanewise.streaming.jobs import DropOutOfOrder, read_event_log, run
from lanewise.warehouse.load import load_drops
from lanewise.warehouse.setup import bootstrap
from tests.awkward import generate_edge_case_rows
from tests.support import (
    at,
    to_multiset,
    create_duckdb_connection,
    event,
    leg,
    line,
    promise,
    settings,
    corrupt_files,
    values,
    write_table_file,
)


class StreamingJobHarness:
    """Write feed files to a source directory and restart the streaming job after each file."""

    def __init__(self, store: Store, feed: Feed, job) -> None:
        self.store, self.feed, self.job = store, feed, job
        self.folder = Path(store.root).with_name("inbox")
        self.files = 0
        (self.folder / f"{feed}.parquet").mkdir(parents=True)

    def deliver(self, *rows) -> None:
        self.files += 1
        file = self.folder / f"{self.feed}.parquet" / f"{self.files}.parquet"
        write_table_file(file, self.feed, rows)
        os.utime(file, (self.files, self.files))
        self.catch_up()

    def deliver_in_thirds(self, in_order: bool) -> None:
        """Send the edge-case rows in three batches, replaying the second to simulate a crash before its commit."""
        rows = [
            (feed, row) for feed, row in generate_edge_case_rows() if feed is self.feed
        ]
        rows = sorted(rows, key=lambda item: item[1]["run_date"]) if in_order else rows
        batch_size = len(rows) // 3
        self.deliver(*rows[:batch_size])
        self.deliver(*rows[batch_size : 2 * batch_size])
        for commit_file in Path(self.store.root).glob("_checkpoints/*/commits/*1*"):
            commit_file.unlink()
        self.deliver(*rows[2 * batch_size :])

    def catch_up(self) -> None:
        spark = self.store.spark
        run(
            self.job(
                FeedFolder(spark, str(self.folder)).stream(self.feed),
                Store(spark, self.store.root),
            )
        )
        self.store.refresh()


@pytest.fixture
def expected(awkward_dir):
    return lambda name: to_multiset(
        create_duckdb_connection(awkward_dir)
        .execute(load_statements()[name])
        .fetchall()
    )


def test_ingest_writes_every_row_exactly_once(store):
    StreamingJobHarness(store, EVENTS, events.ingest_events).deliver_in_thirds(
        in_order=False
    )
    source_rows = to_multiset(
        row.values() for feed, row in generate_edge_case_rows() if feed is EVENTS
    )
    assert (
        to_multiset(read_event_log(store, events.RAW_EVENTS).collect()) == source_rows
    )


def test_ingest_reads_input_partitioned_by_run_date(
    spark, store, awkward_dir, tmp_path
):
    source_df = FeedFolder(spark, awkward_dir).read(EVENTS)
    source_df.write.parquet(f"{tmp_path}/{EVENTS}.parquet", partitionBy="run_date")
    run(
        events.ingest_events(
            FeedFolder(spark, str(tmp_path)).stream(EVENTS, max_files_per_batch=8),
            store,
        )
    )
    assert to_multiset(
        read_event_log(store, events.RAW_EVENTS).collect()
    ) == to_multiset(source_df.collect())


def test_deduplication_emits_each_event_once_and_evicts_expired_state(
    spark, store, expected
):
    StreamingJobHarness(store, EVENTS, events.deduplicate_events).deliver_in_thirds(
        in_order=True
    )
    deduplicated_df = read_event_log(store, events.UNIQUE_EVENTS)
    assert to_multiset(deduplicated_df.select(*EVENTS.key).collect()) == expected(
        "stream_event_dedup"
    )
    assert to_multiset(deduplicated_df.collect()) <= to_multiset(
        row.values() for feed, row in generate_edge_case_rows() if feed is EVENTS
    )
    state_df = spark.read.format("statestore").load(
        f"{store.root}/_checkpoints/{events.UNIQUE_EVENTS}"
    )
    assert (
        state_df.count()
        == deduplicated_df.where("date(event_time) >= '2025-01-13'").count()
    )


@pytest.mark.parametrize(
    ("job", "table", "statement", "in_order"),
    [
        (events.count_events, events.EVENT_COUNTS, "stream_event_counts", True),
        (
            deliveries.track_first_deliveries,
            deliveries.FIRST_DELIVERIES,
            "stream_first_delivery",
            False,
        ),
        (
            stalls.watch_for_stalls,
            stalls.STALLED_SHIPMENTS,
            "stream_stalled_shipments",
            True,
        ),
    ],
    ids=["counts", "first_deliveries", "stalls"],
)
def test_sink_table_matches_reference_query(
    store, expected, job, table, statement, in_order
):
    StreamingJobHarness(store, EVENTS, job).deliver_in_thirds(in_order)
    assert to_multiset(store.read(table).collect()) == expected(statement)


def test_event_load_counts_duplicates_once_across_batches(
    spark, store, awkward_dir, expected
):
    records = read_staged_records(spark, awkward_dir)
    load_drops(store, records, records.drop_dates(), facts=[FACT_SHIPMENTS], job="test")
    StreamingJobHarness(store, EVENTS, loads.load_events).deliver_in_thirds(
        in_order=True
    )
    assert to_multiset(loads.event_load_counts(store).collect()) == expected(
        "stream_event_load"
    )


def test_order_upsert_handles_out_of_order_input(spark, store, awkward_dir, expected):
    bootstrap(store, read_staged_records(spark, awkward_dir))
    StreamingJobHarness(store, ORDERS, loads.load_orders).deliver_in_thirds(
        in_order=False
    )
    actual_df = store.read(FACT_ORDERS).select(
        "order_id", *FACT_ORDERS.tracked, "last_run_date", "first_run_date"
    )
    assert to_multiset(actual_df.collect()) == expected("stream_order_upsert")


def test_stall_alert_is_raised_on_timeout_and_retracted_by_late_event(store):
    harness = StreamingJobHarness(store, EVENTS, stalls.watch_for_stalls)
    harness.deliver(
        event(1, "PICKED_UP", "2025-01-06 00:00"),
        event(2, "DELIVERED", "2025-01-07 09:00"),
    )
    assert values(store.read(stalls.STALLED_SHIPMENTS)) == []
    harness.deliver(event(3, "DELIVERED", "2025-01-08 09:00"))
    assert values(store.read(stalls.STALLED_SHIPMENTS)) == [
        (1, at("2025-01-06 00:00"), None)
    ]
    harness.deliver(event(1, "AT_HUB", "2025-01-08 00:00", run_date="2025-01-09"))
    assert values(store.read(stalls.STALLED_SHIPMENTS)) == []


@pytest.mark.parametrize(
    "name", ["stream_event_dedup", "stream_event_counts", "stream_stalled_shipments"]
)
def test_out_of_order_multi_batch_backlog_has_no_data_loss(
    spark, folder, tmp_path, monkeypatch, name
):
    rows = [row for row in generate_edge_case_rows() if row[0] is EVENTS] + [
        event(1, "AT_HUB", "1970-01-01 00:00")
    ]
    events_dir = tmp_path / f"{EVENTS}.parquet"
    events_dir.mkdir()
    for file_index in range(5):
        write_table_file(
            events_dir / f"{file_index}.parquet", EVENTS, rows[file_index::5]
        )
    runs = []
    monkeypatch.setattr(feeds, "MAX_BYTES_PER_BATCH", 9000)
    monkeypatch.setattr(jobs, "run", lambda writer: runs.append(run(writer)))
    connection = create_duckdb_connection(folder(*rows))
    expected_result = connection.sql(load_statements()[name])
    assert to_multiset(
        PLANS[name](spark, str(tmp_path)).select(*expected_result.columns).collect()
    ) == to_multiset(expected_result.fetchall())
    assert len(runs) >= 4


@pytest.mark.parametrize("job", [events.deduplicate_events, stalls.watch_for_stalls])
def test_out_of_order_drop_fails_job(store, job):
    harness = StreamingJobHarness(store, EVENTS, job)
    harness.deliver(event(1, "AT_HUB", "2025-01-20 00:00"))
    harness.deliver(event(1, "AT_HUB", "2025-01-21 00:00"))
    with pytest.raises((DropOutOfOrder, StreamingQueryException), match="came after"):
        harness.deliver(event(1, "AT_HUB", "2025-01-06 00:00"))


@pytest.mark.parametrize("name", ["first_deliveries", "live_otif", "stalls"])
def test_single_shipment_batch_does_not_read_or_rewrite_old_partitions(
    spark, store, drops, name
):
    order_records = drops(
        *(row for n in range(64) for row in (line(n), promise(n), leg(n, n)))
    )
    jobs_by_name = {
        "first_deliveries": deliveries.track_first_deliveries,
        "live_otif": lambda events_df, reopened_store: deliveries.refresh_live_otif(
            events_df, reopened_store, order_records
        ),
        "stalls": stalls.watch_for_stalls,
    }
    harness = StreamingJobHarness(store, EVENTS, jobs_by_name[name])
    historical_events = [
        event(n, ["DELIVERED", "AT_HUB"][n % 2], "2025-01-06 09:00") for n in range(60)
    ]
    with settings(spark, {ID_RANGE_SETTING: "4"}):
        harness.deliver(*historical_events, event(62, "AT_HUB", "2025-01-20 09:00"))
    old_paths = {
        path
        for table in store.tables
        for path in store.paths(table)
        if re.search("id_range=[012]$", path)
    }
    corrupt_files(old_paths)
    previous_version = store.version
    harness.deliver(event(63, "DELIVERED", "2025-01-21 09:00"))
    assert store.version > previous_version
    assert old_paths and old_paths < {
        path for table in store.tables for path in store.paths(table)
    }
