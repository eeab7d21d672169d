"""Predict a shipment's transit time in hours at dispatch.

The model is a table of median transit times for increasingly specific groups of shipments. Each shipment
gets the median of its most specific group with enough history. Medians minimise absolute error, are
robust to bad timestamps, and are easy for a planner to read and verify.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.models.features import build_departure_features
from lanewise.operators.frames import aggregate
from lanewise.operators.skew import Salt
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import Records
from lanewise.sources.store import Store

MODEL = "transit_model"
PREDICTIONS = "transit_predictions"
QUALITY = "transit_quality"

# Ordered from most to least predictive. A group of depth n is keyed by the first n features.
FEATURES = (
    "service",
    "hour(actual_ship_at) DIV 3",
    "carrier_code",
    "crosses_border",
    "distance_band",
)
MIN_GROUP_SHIPMENTS = 20

# Fallback estimate when there is no training data.
DEFAULT_HOURS = 24.0


def train_and_score(store: Store, records: Records, cut_off: date) -> DataFrame:
    """Train on shipments delivered before ``cut_off``, and score departures on or after it.

    Saves the ``MODEL``, ``PREDICTIONS`` and ``QUALITY`` tables, and returns the predictions.
    """
    with store.transaction() as txn, scratch_tables(store.spark) as materialize:
        shipments = materialize(build_departure_features(records))
        model = txn.replace(
            MODEL, fit(shipments.where(f"date(delivered_at) < DATE '{cut_off}'"))
        )
        scoring_df = shipments.where(f"date(actual_ship_at) >= DATE '{cut_off}'")
        predictions = txn.replace(PREDICTIONS, predict(model, scoring_df))
        txn.replace(QUALITY, quality(model, predictions))
    return predictions


def fit(shipments: DataFrame) -> DataFrame:
    """Compute ``median_hours`` overall and for each large enough group of :func:`build_departure_features` rows.

    Transit times are bucketed to the midpoint of their hour. An exact median of those values then needs
    only one count per hour, regardless of group size.
    """
    feature_cols = [
        F.expr(f"{feature} AS feature_{i}") for i, feature in enumerate(FEATURES)
    ]
    histogram = aggregate(
        shipments.where("transit_hours > 0"),
        [*feature_cols, F.expr("floor(transit_hours) AS hour")],
        shipments="count(*)",
    )
    feature_names = [f"feature_{i}" for i in range(len(FEATURES))]
    group_keys = ", ".join(
        _group_key(feature_names[:depth]) for depth in range(len(FEATURES) + 1)
    )
    medians = aggregate(
        histogram.selectExpr(
            f"explode(array({group_keys})) AS features", "hour", "shipments"
        ),
        ["features"],
        shipments="sum(shipments)",
        median_hours="percentile(hour, 0.5, shipments) + 0.5",
    )
    return medians.where(f"shipments >= {MIN_GROUP_SHIPMENTS} OR size(features) = 0")


def predict(model: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return ``predicted_hours`` for :func:`build_departure_features` rows, with one lookup per feature combination."""
    shipments = shipments.selectExpr(
        "shipment_id",
        "actual_ship_at",
        "transit_hours",
        f"{_group_key(FEATURES)} AS kind",
    )
    group_keys = f"explode(transform(sequence(0, {len(FEATURES)}), depth -> slice(kind, 1, depth))) AS features"
    candidates = (
        shipments.select("kind")
        .distinct()
        .selectExpr("kind", group_keys)
        .join(model, "features")
    )
    estimates = aggregate(
        candidates, ["kind"], hours="max_by(median_hours, size(features))"
    )
    return (
        Salt.measure(shipments, ["kind"], ["shipment_id"])
        .join(shipments, estimates, "left", may_be_small=True)
        .selectExpr(
            "shipment_id",
            "actual_ship_at",
            f"coalesce(hours, {DEFAULT_HOURS}D) AS predicted_hours",
            "transit_hours",
        )
    )


def quality(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error on delivered shipments for the model and for a global-median baseline."""
    global_median = (
        model.where("size(features) = 0").selectExpr("max(median_hours)").scalar()
    )
    return aggregate(
        predictions.where("transit_hours > 0").withColumn(
            "baseline_hours", global_median
        ),
        [],
        shipments="count(*)",
        mean_error_hours="avg(abs(predicted_hours - transit_hours))",
        baseline_error_hours="avg(abs(baseline_hours - transit_hours))",
    )


def _group_key(features: Sequence[str]) -> str:
    """Return SQL for a string array of the feature values, used as the group key at any depth."""
    return f"CAST(array({', '.join(f'string({feature})' for feature in features)}) AS ARRAY<STRING>)"
