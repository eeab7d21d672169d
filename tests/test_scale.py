"""Tests for cluster scalability: skew handling, broadcast limits and scan pruning."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from lanewise.operators import sizes
from lanewise.operators.consolidation import connected_components
from lanewise.operators.dashboards import drill_down
from lanewise.operators.rules import RULES
from lanewise.operators.skew import Salt
from lanewise.plans.catalog import PLANS
from lanewise.schema import BIGINT, FEEDS, Table, columns
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import read_staged_records
from tests.support import to_multiset, day, settings, values

pytestmark = pytest.mark.usefixtures("nothing_is_small")

ROWS, PARTITIONS = 30_000, 8


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key -1."""
    return spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, -1, id DIV 4) AS key",
        "id AS record",
        "id % 7 - 2 AS amount",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id % 5000) AS moment",
    )


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_max_group_size(df, keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_salting_splits_hot_key_into_groups_under_half_a_partition(skewed):
    salt = Salt.measure(skewed, ["key"], ["record"])
    assert (len(salt.hot_hashes), salt.has_hot_record) == (1, False)
    assert get_max_group_size(salt.gather(skewed), salt.keys) < ROWS / PARTITIONS / 2


def test_hot_duplicates_are_preaggregated_before_shuffle(skewed):
    duplicated = skewed.selectExpr("key", "if(key = -1, -1, record) AS record")
    salt = Salt.measure(duplicated, ["key"], ["record"])
    assert get_max_group_size(salt.gather(duplicated), salt.keys) <= 4
    assert values(salt.fold_hot_copies(duplicated), "sum(copies)") == [(ROWS,)]


def test_uniformly_distributed_keys_are_not_salted(skewed):
    assert Salt.measure(skewed, ["record"], ["record"]).keys == ["record"]


def test_detects_hot_key_when_size_estimate_ignores_filter(spark):
    filtered = (
        spark.range(20_000_000)
        .where("id % 5000 = 0")
        .selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    )
    assert len(Salt.measure(filtered, ["key"], ["id"]).hot_hashes) == 1


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(-3, 10_000, 2).selectExpr("id AS key", "id * 2 AS detail")
    unsalted = skewed.join(lookup, "key", how)
    salted = Salt.measure(skewed, ["key"], ["record"]).join(skewed, lookup, how)
    assert to_multiset(salted.select(*unsalted.columns).collect()) == to_multiset(
        unsalted.collect()
    )


def test_salted_totals_and_running_sums_match_unsalted(skewed):
    def compute_sums(salt: Salt) -> list:
        df = salt.with_running_sum(
            salt.with_totals(skewed, total="sum(amount)"), "so_far", "amount", "moment"
        )
        return values(df, "record", "total", "so_far")

    assert compute_sums(Salt.measure(skewed, ["key"], ["record"])) == compute_sums(
        Salt(["key"], ["record"])
    )


def test_prefilters_history_by_disjoint_id_ranges_without_shuffle(
    spark, store, explain
):
    table = Table("history", columns(id=BIGINT, value=BIGINT), key=["id"])
    with store.transaction() as transaction:
        for value in (1, 2):
            transaction.upsert(
                table, spark.range(-100_000, 100_000).withColumn("value", F.lit(value))
            )
    lookup_keys = spark.createDataFrame([(-90_000,), (5,), (6,)], "id long")
    prefiltered = sizes.prefilter_by_id(store.read(table), lookup_keys, "id")
    assert prefiltered.count() == 2 * 2**sizes.ID_BLOCK_BITS
    assert "BroadcastHashJoin LeftSemi" in explain(prefiltered)
    assert "Or(And(GreaterThanOrEqual(id," in explain(prefiltered)
    assert values(sizes.filter_by_keys(store.read(table), lookup_keys)) == [
        (-90_000, 2),
        (5, 2),
        (6, 2),
    ]


def test_date_drill_down_prunes_partitions_of_stored_extract(
    spark, awkward_dir, explain
):
    extract = PLANS["mart_order_delivery"](spark, awkward_dir)
    week = drill_down(
        extract, between={"promised_date": (day("2025-01-06"), day("2025-01-12"))}
    )
    assert re.search(r"PartitionFilters: \[[^\]]*promised_date", explain(week))


def test_combined_rules_scan_each_feed_at_most_twice(spark, awkward_dir, explain):
    with settings(spark, {sizes.SMALL_TABLE_SETTING: str(sizes.SMALL_TABLE_BYTES)}):
        plans = "".join(
            explain(shared(read_staged_records(spark, awkward_dir)))
            for shared in {rule.shared for rule in RULES}
        )
    assert len(re.findall(r"\(\d+\) Scan parquet", plans)) == len(FEEDS) + 2


def test_id_blocks_over_limit_are_not_broadcast(spark, explain, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BLOCKS", 3)
    filtered = sizes.filter_by_keys(
        spark.range(100_000), spark.range(0, 200_000, 10_000)
    )
    assert "Broadcast" not in explain(filtered)
    assert filtered.count() == 10


def test_connected_components_converges_on_long_chain_in_logarithmic_iterations(spark):
    nodes = random.Random(0).sample(range(-500, 500), 1000)
    edges = spark.createDataFrame(
        [sorted(pair) for pair in zip(nodes, nodes[1:], strict=False)],
        "low long, high long",
    )
    iterations = []
    with scratch_tables(spark) as materialize:
        roots = connected_components(
            edges, lambda df: iterations.append(df) or materialize(df)
        )
        assert values(roots, "high", "low") == [
            (node, -500) for node in range(-499, 500)
        ]
    assert len(iterations) <= math.log2(len(nodes)) + 2


@pytest.mark.parametrize(
    "name",
    [
        "dash_cross_filter",
        "dq_drop_completeness",
        "dq_unknown_codes",
        "kpi_carrier_performance",
        "mart_order_attributes",
        "mart_tracking_events",
        "open_backlog_daily",
        "otif_restatement",
        "shipment_journey",
        "split_line_completion",
    ],
)
def test_large_table_plans_avoid_broadcasts_cartesian_joins_and_python_udfs(
    spark, awkward_dir, explain, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", explain(PLANS[name](spark, awkward_dir))
    )


def test_daily_otif_pushes_down_delivery_filter_and_prunes_columns(
    spark, awkward_dir, explain
):
    [scan] = [
        step
        for step in explain(PLANS["kpi_otif_daily"](spark, awkward_dir)).split("\n\n")
        if "_events" in step
    ]
    assert "EqualTo(event_type,DELIVERED)" in scan
    assert (
        "struct<shipment_id:bigint,event_type:string,event_time:timestamp_ntz>" in scan
    )
