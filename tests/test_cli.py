from __future__ import annotations

import pytest

from lanewise import views
from lanewise.cli import main
from lanewise.plans.catalog import PLANS
from lanewise.sources.store import Store
from tests.support import (
    day,
    event,
    leg,
    line,
    order,
    promise,
    shipment,
    values,
    write_input_tables,
)


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    rows = [
        order(1),
        line(1),
        promise(1),
        shipment(1, " acme"),
        leg(1, 1),
        event(1, "DELIVERED", "2025-01-07 09:00"),
    ]
    return write_input_tables(tmp_path_factory.mktemp("input"), rows)


@pytest.fixture(scope="module")
def warehouse(spark, input_dir, tmp_path_factory) -> str:
    """Run the standard CLI job schedule on two days of input and return the warehouse root."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    for command in (
        f"init --input {input_dir}",
        f"land --input {input_dir}",
        "load --date 2025-01-06 --keep-names --correct-codes",
        "replay --keep-names",
        "recover",
        "backfill",
        "publish kpis quality marts",
        "refresh promises --date 2025-01-07",
        f"stream otif --input {input_dir}",
        "train transit --date 2025-01-06",
        "compact",
    ):
        main([*command.split(), "--warehouse", root])
    return root


def test_scheduled_jobs_produce_matching_batch_and_streaming_metrics(spark, warehouse):
    store = Store(spark, warehouse)
    assert values(store.read("carrier_performance")) == [("Acme Freight", 1, 1, 1.0)]
    assert values(store.read("otif_daily")) == values(
        store.read("otif_daily_live").drop("delivered_lines")
    )


def test_train_scores_loaded_facts(spark, warehouse):
    assert values(
        Store(spark, warehouse).read("transit_predictions"),
        "shipment_id",
        "transit_hours",
    ) == [(1, 23.0)]


def test_verify_prints_row_counts_and_stores_final_report(spark, warehouse, capsys):
    main(["verify", "--warehouse", warehouse])
    assert "|table     |fact_tracking_events|5 " in capsys.readouterr().out
    assert values(Store(spark, warehouse).read("report_first_days")) == [
        (day("2025-01-08"), 1, 1, 1.0)
    ]


def test_sql_joins_tables_and_views_on_surrogate_keys(spark, warehouse, tmp_path):
    statement = """
        SELECT product_name, is_otif
        FROM vw_line_status JOIN fact_order_lines USING (order_line_id) JOIN dim_product USING (product_id)
    """
    main(
        [
            "sql",
            statement,
            "--warehouse",
            warehouse,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [("Pallet wrap", 1)]


@pytest.mark.parametrize("name", views.REPORT_VIEWS)
def test_view_runs_and_matches_published_table(spark, warehouse, name):
    store = Store(spark, warehouse)
    rows = values(views.query(store, f"SELECT * FROM {name}"))
    table_name = name.removeprefix("vw_")
    assert (
        rows == values(store.read(table_name))
        if table_name in store.tables
        else len(rows) == 1
    )


def test_all_plans_have_docstrings():
    assert all(plan.__doc__ for plan in PLANS.values())
