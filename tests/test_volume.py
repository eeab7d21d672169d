"""Tests that jobs avoid unnecessary shuffles and writes without changing their output."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter

from lanewise import schema
from lanewise.functions.dates import Calendar
from lanewise.operators import arrivals, kpis, marts, rules, skew, status
from lanewise.warehouse import load, publish, repair, setup
from tests import support
from tests.awkward import generate_edge_case_rows
from tests.support import day, values


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of each store write, grouped by table name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        if table_match := re.search(r"(\w+)/write_id=", path):
            plans.setdefault(table_match[1], []).append(get_executed_plan(writer._df))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def awkward(drops):
    """Return the edge-case records plus a synthetic line, promise and leg with null line numbers."""
    null_line_number_rows = [
        support.line(-77, None),
        support.promise(-77, None),
        support.leg(-77, -77, None),
    ]
    return drops(
        *generate_edge_case_rows(),
        support.order(-77),
        support.shipment(-77),
        *null_line_number_rows,
    )


def test_published_reports_share_one_pass_over_lines_and_legs(store, awkward, written):
    publish.publish_reports(store, awkward)
    legs_df = status.compute_shipped_leg_status(
        awkward, schema.DIM_CARRIER, schema.DIM_WAREHOUSE
    )
    standalone_reports = {
        "line_status": kpis.line_status_report(awkward),
        "carrier_performance": kpis.carrier_performance(legs_df),
        "lane_performance": kpis.lane_performance(legs_df),
        "data_quality": rules.issue_counts(awkward),
    }
    for name, expected_df in standalone_reports.items():
        assert (store.read(name).dtypes, values(store.read(name))) == (
            expected_df.dtypes,
            values(expected_df),
        )
        assert not re.search("Join|Window", "".join(written[name]))


def test_sorted_ids_compress_to_under_one_byte_each_in_stored_and_scratch_tables(
    spark, store
):
    with store.transaction() as txn:
        scratch_df = txn.keep(spark.range(10**12, 10**12 + 100_000, numPartitions=1))
        for df in (scratch_df, txn.replace("ids", scratch_df)):
            [file] = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
            assert file.stat().st_size < pq.ParquetFile(file).read().num_rows == 100_000


def test_quarantine_and_recovery_writes_avoid_shuffle_and_sort(
    store, drops, written, nothing_is_small
):
    records = drops(
        support.order(1), support.order(2, run_date="2025-02-03"), support.line(1)
    )
    setup.bootstrap(
        store, records, calendar=Calendar(day("2024-01-01"), day("2024-12-31"))
    )
    load.replay(store, records)
    assert values(
        store.read(schema.LOAD_QUARANTINE, [day("2025-02-01")]), "order_id"
    ) == [(2,)]
    repair.extend_calendar(store, records.calendar)
    assert values(store.read(schema.RECOVERED_ROWS), "order_id") == [(1,), (1,), (2,)]
    assert store.is_blank(schema.LOAD_QUARANTINE)
    for table in (schema.LOAD_QUARANTINE, schema.RECOVERED_ROWS):
        assert not re.search("Exchange|Sort", "".join(written[table.name]))


@pytest.mark.parametrize(
    ("bytes_per_writer", "is_gathered"), [(2**27, False), (1, True)]
)
def test_appending_materialized_rows_limits_files_per_partition(
    spark, store, written, nothing_is_small, monkeypatch, bytes_per_writer, is_gathered
):
    monkeypatch.setattr("lanewise.sources.store.MAX_FILES_PER_PARTITION", 2)
    monkeypatch.setattr("lanewise.sources.store.MAX_BYTES_PER_WRITER", bytes_per_writer)
    table = schema.Table(
        "parts", schema.columns(id=schema.BIGINT, part=schema.INT), partition="part"
    )
    source_df = spark.range(600, numPartitions=6).selectExpr(
        "id", "int(nullif(id % 7, 0)) AS part"
    )
    with store.transaction() as txn:
        txn.append_kept(table, txn.keep(source_df))
    assert values(store.read(table)) == values(source_df)
    assert len(store.read(table).inputFiles()) <= 2 * 7
    assert ["Exchange" in plan for plan in written["parts"]] == [is_gathered]


@pytest.mark.parametrize(("days", "is_gathered"), [(2, False), (3, True)])
def test_row_level_marts_are_rebalanced_only_above_day_threshold(
    store, drops, written, nothing_is_small, monkeypatch, days, is_gathered
):
    monkeypatch.setattr(publish, "MAX_UNGATHERED_DAYS", 2)
    dates = [f"2025-01-1{day_offset}" for day_offset in range(days)]
    rows = [support.order(1), support.shipment(1)]
    for line_number, date in enumerate(dates):
        rows += [
            support.line(1, line_number),
            support.promise(1, line_number, promised_delivery_date=date),
        ]
        rows += [
            support.leg(1, 1, line_number),
            support.event(1, "AT_HUB", f"{date} 08:00"),
        ]
    publish.publish_marts(store, drops(*rows))
    for mart in ("order_delivery", "tracking_events"):
        assert [store.read(mart, [date]).count() for date in dates] == [1] * days
        assert ["REBALANCE" in plan for plan in written[mart]] == [is_gathered]


def test_tracking_mart_partitions_are_clustered_by_event_date(drops, monkeypatch):
    monkeypatch.setattr(marts, "EVENT_BYTES_PER_TASK", 512)
    events = [
        support.event(n, "AT_HUB", f"2025-01-{10 + n // 20} 08:00") for n in range(400)
    ]
    tracking_df = marts.tracking_events(
        drops(*events, *map(support.shipment, range(400)))
    )
    partition_date_pairs = set(
        values(tracking_df, "spark_partition_id()", "event_date")
    )
    num_partitions = len({partition_id for partition_id, _ in partition_date_pairs})
    assert num_partitions > 4
    assert len(partition_date_pairs) < 20 + num_partitions


def test_upsert_does_not_rebalance_rewritten_partitions(
    spark, store, written, nothing_is_small
):
    table = schema.Table(
        "ranged",
        schema.columns(id=schema.BIGINT, value=schema.INT),
        key=["id"],
        id_range="id",
    )
    store.publish(table, spark.range(0, 2**22, 2**19).selectExpr("id", "1 AS value"))
    with store.transaction() as txn:
        txn.upsert(table, spark.range(0, 2**21, 2**20).selectExpr("id", "2 AS value"))
    assert [value for _, value in values(store.read(table))] == [2, 1, 2, 1, 1, 1, 1, 1]
    assert len(store.unused_folders()) == 2
    assert "REBALANCE" not in written["ranged"][-1]


def test_drop_completeness_scales_shuffle_partitions_with_input_size(
    drops, monkeypatch
):
    monkeypatch.setattr(skew, "DISTINCT_BYTES_PER_TASK", 4096)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    partition_counts = []
    for num_orders in (500, 5000):
        counts_df = arrivals.drop_completeness(
            drops(*(support.order(n % num_orders) for n in range(num_orders + 9)))
        )
        partition_counts.append(
            int(
                re.search(
                    r"hashpartitioning\(run_date#\d+, order_id#\d+L, (\d+)\)",
                    get_executed_plan(counts_df),
                )[1]
            )
        )
        assert values(
            counts_df.where("staged_rows > 0"), "table_name", "staged_rows"
        ) == [("stg_orders", num_orders)]
    assert partition_counts[1] >= 4 * partition_counts[0]


def test_distinct_adds_extra_shuffle_only_for_skewed_keys(spark, nothing_is_small):
    for key_expr, expected_count, expected_shuffles in (
        ("id", 9000, 1),
        ("if(id % 3 = 0, -1, id)", 6001, 2),
    ):
        source_df = spark.range(9000).selectExpr(f"{key_expr} AS key")
        distinct_df = skew.Salt.measure(source_df, ["key"], ["key"]).distinct(source_df)
        assert (
            distinct_df.count(),
            get_executed_plan(distinct_df).count("Exchange"),
        ) == (expected_count, expected_shuffles)


def test_wide_mart_has_no_shuffle_between_line_and_order_grain(awkward):
    wide_df = marts.wide_mart(awkward)
    plan_above_window, window_node, _ = get_executed_plan(wide_df).partition(
        "Window [max("
    )
    assert window_node
    assert "Exchange" not in plan_above_window
    for component_df in (
        marts.order_delivery(awkward),
        marts.build_order_attributes(awkward),
    ):
        assert values(wide_df, *component_df.columns) == values(component_df)


def test_initial_load_writes_facts_without_extra_shuffle(
    store, drops, written, nothing_is_small
):
    rows = [
        support.order(1),
        support.line(1),
        support.promise(1),
        support.shipment(1),
        support.leg(1, 1),
    ]
    records = drops(*rows, support.event(1, "DELIVERED", "2025-01-07 08:00"))
    setup.bootstrap(store, records)
    load.replay(store, records)
    for fact in schema.FACTS:
        assert store.read(fact).count() == 1
        assert "Exchange" not in "".join(written[fact.name])
