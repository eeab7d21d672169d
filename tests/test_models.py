from __future__ import annotations

from datetime import date
from statistics import mean, median

import numpy as np
import pytest

from lanewise.models import effects, risk, transit
from lanewise.plans import models as plans
from lanewise.plans.statements import with_shared_ctes
from lanewise.schema import EVENTS
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from tests.support import (
    create_duckdb_connection,
    event,
    leg,
    promise,
    shipment,
    values,
)

CUTOFF_DATE = date(2025, 1, 13)

OBSERVATIONS_SQL = """
    SELECT carrier_code, lane_name, service_level_code, is_otif FROM shipped_legs JOIN latest_orders USING (order_id)
"""
DEPARTURES_SQL = """
    SELECT shipment_id, actual_ship_at::DATE AS left_on, delivered_at::DATE AS arrived_on, due_date,
        epoch(delivered_at - actual_ship_at) / 3600 AS hours
    FROM latest_shipments
    LEFT JOIN arrivals USING (shipment_id)
    LEFT JOIN (
        SELECT shipment_id, min(promised_delivery_date) AS due_date
        FROM latest_legs JOIN latest_promises USING (order_id, line_number)
        WHERE promised_delivery_date IN (FROM calendar) GROUP BY ALL
    ) USING (shipment_id)
"""


def query_departures(input_dir, columns: str, condition: str) -> list[tuple]:
    query = with_shared_ctes(
        f"SELECT {columns} FROM ({DEPARTURES_SQL}) WHERE {condition}"
    )
    return create_duckdb_connection(input_dir).execute(query).fetchall()


def compute_exact_effects(input_dir: str) -> dict[tuple[str, str], tuple]:
    """Compute reference effects by solving the ridge regression normal equations directly."""
    observations = (
        create_duckdb_connection(input_dir)
        .execute(with_shared_ctes(OBSERVATIONS_SQL))
        .fetchall()
    )
    levels = sorted(
        {
            (factor, row[i])
            for row in observations
            for i, factor in enumerate(effects.FACTORS)
        }
    )
    design = np.array(
        [
            [row[effects.FACTORS.index(f)] == level for f, level in levels]
            for row in observations
        ],
        float,
    )
    outcome = np.array([row[3] for row in observations], float)
    counts = design.sum(axis=0)
    coefficients = np.linalg.solve(
        design.T @ design + 0.1 * np.diag(counts), design.T @ (outcome - outcome.mean())
    )
    metrics = zip(
        counts, design.T @ outcome / counts, outcome.mean() + coefficients, strict=True
    )
    return dict(zip(levels, metrics, strict=True))


def assert_exact_effects(spark, input_dir: str) -> None:
    actual = {
        row[:2]: row[2:]
        for row in plans.otif_driver_effects(spark, input_dir).collect()
    }
    assert actual == {
        level: pytest.approx(metrics, abs=1e-9)
        for level, metrics in compute_exact_effects(input_dir).items()
    }


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    assert_exact_effects(spark, str(data_dir / "sf0.01"))


@pytest.mark.usefixtures("nothing_is_small")
def test_effects_match_ridge_solution_without_broadcast(spark, awkward_dir):
    assert_exact_effects(spark, awkward_dir)


def test_effects_are_empty_for_empty_input(spark, drops):
    with scratch_tables(spark) as materialize:
        assert effects.estimate_otif_effects(drops(), materialize).isEmpty()


def test_risk_model_ranks_missed_deliveries_higher_on_holdout(spark, store, data_dir):
    input_dir = str(data_dir / "sf0.01")
    predictions = risk.train_and_score(
        store, read_staged_records(spark, input_dir), CUTOFF_DATE
    )
    holdout_filter = f"left_on >= '{CUTOFF_DATE}' AND due_date IS NOT NULL"
    expected = sorted(
        query_departures(input_dir, "shipment_id, due_date", holdout_filter)
    )
    assert values(predictions, "shipment_id", "due_date") == expected

    risk_scores = dict(values(predictions, "shipment_id", "risk"))
    labeled_filter = f"{holdout_filter} AND due_date < (SELECT max(run_date) FROM stg_tracking_events)"
    outcomes = query_departures(
        input_dir, "shipment_id, arrived_on <= due_date", labeled_filter
    )
    missed_scores = np.array(
        [
            risk_scores[shipment_id]
            for shipment_id, is_on_time in outcomes
            if not is_on_time
        ]
    )
    on_time_scores = np.array(
        [risk_scores[shipment_id] for shipment_id, is_on_time in outcomes if is_on_time]
    )
    roc_auc = (np.sign(missed_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert store.read(risk.QUALITY).first().area_under_roc == pytest.approx(roc_auc)
    assert (
        risk.load_model(Store(spark, store.root)).numFeatures
        == risk.NUM_HASHED_FEATURES
    )


def test_transit_model_beats_median_baseline_on_holdout(spark, store, data_dir):
    input_dir = str(data_dir / "sf0.01")
    predictions = transit.train_and_score(
        store, read_staged_records(spark, input_dir), CUTOFF_DATE
    )
    predicted_hours = dict(values(predictions, "shipment_id", "predicted_hours"))
    holdout_hours = dict(
        query_departures(input_dir, "shipment_id, hours", f"left_on >= '{CUTOFF_DATE}'")
    )
    assert predicted_hours.keys() == holdout_hours.keys()

    baseline = median(
        hours
        for (hours,) in query_departures(
            input_dir, "hours", f"hours > 0 AND arrived_on < '{CUTOFF_DATE}'"
        )
    )
    actual_hours = {
        shipment_id: hours
        for shipment_id, hours in holdout_hours.items()
        if hours and hours > 0
    }
    mae = mean(
        abs(predicted_hours[shipment_id] - hours)
        for shipment_id, hours in actual_hours.items()
    )
    assert mae <= 0.7 * mean(abs(baseline - hours) for hours in actual_hours.values())
    assert store.read(transit.QUALITY).first().mean_error_hours == pytest.approx(mae)


@pytest.mark.parametrize(
    ("model", "column"),
    [(risk, "risk"), (transit, "predicted_hours")],
    ids=["risk", "transit"],
)
def test_events_after_cutoff_do_not_leak_into_predictions(
    spark, store, data_dir, model, column
):
    records = read_staged_records(spark, str(data_dir / "sf0.001"))
    pre_cutoff = records.transformed(
        lambda feed, df: (
            df.where(f"event_time < '{CUTOFF_DATE}'") if feed is EVENTS else df
        )
    )
    actual, expected = (
        values(model.train_and_score(store, r, CUTOFF_DATE), "shipment_id", column)
        for r in (records, pre_cutoff)
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("plan", "test"),
    [
        (plans.at_risk_shipments, "risk BETWEEN 0 AND 1"),
        (plans.delivery_time_estimate, "predicted_hours BETWEEN 0.5 AND 1E6"),
        (plans.otif_driver_effects, "adjusted_rate IS NOT NULL"),
    ],
    ids=["risk", "transit", "effects"],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_model_outputs_are_valid_for_edge_case_rows(spark, awkward_dir, plan, test):
    assert set(values(plan(spark, awkward_dir), test)) == {(True,)}


@pytest.mark.parametrize(
    ("model", "test"),
    [(risk, "risk BETWEEN 0 AND 1"), (transit, "predicted_hours > 0")],
)
@pytest.mark.parametrize("has_history", [False, True])
def test_scores_shipment_with_unseen_categories(store, drops, model, test, has_history):
    history = (
        [shipment(1), leg(1, 1), promise(1), event(1, "DELIVERED", "2025-01-07 09:00")]
        if has_history
        else []
    )
    unseen = [
        shipment(2, "NEW", "NEW", actual_ship_at="2025-01-14 03:00"),
        leg(2, 2),
        promise(2),
    ]
    predictions = model.train_and_score(store, drops(*history, *unseen), CUTOFF_DATE)
    assert values(predictions, "shipment_id", test) == [(2, True)]
