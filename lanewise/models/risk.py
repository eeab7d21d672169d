"""Logistic regression model that predicts, at dispatch, the probability that a shipment misses its promised date."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.models.features import build_departure_features
from lanewise.operators.frames import aggregate, single_row_frame, union_by_name
from lanewise.schema import EVENTS
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import Records
from lanewise.sources.store import Store, Snapshot

MODEL = "risk_model"
PREDICTIONS = "risk_predictions"
QUALITY = "risk_quality"

# Clamped because more than 14 days of slack, or 2 days overdue at dispatch, adds no signal.
_DAYS_LEFT = "least(greatest(datediff(due_date, date(actual_ship_at)), -2), 14)"

# String features are hashed, so codes unseen in training need no special handling.
FEATURES = {
    "days_left": f"string({_DAYS_LEFT})",
    "days_left_for_service": f"service || ':' || {_DAYS_LEFT}",
    "is_out_of_time": f"double({_DAYS_LEFT} <= 0)",
    "carrier": "carrier_code",
    "warehouse": "warehouse_code",
    "distance": "double(greatest(distance_band, 0))",
    "border": "double(crosses_border)",
}
NUM_HASHED_FEATURES = 2**12

# The L2 penalty has the weight of this many shipments, so it matters only for rare codes.
PRIOR_STRENGTH = 1.0
MAX_ITERATIONS = 30
RISK_DECIMALS = 4

IS_MISSED = "delivered_at IS NULL OR date(delivered_at) > due_date"


def train_and_score(store: Store, records: Records, cut_off: date) -> DataFrame:
    """Train on shipments that departed and were due before ``cut_off``, and score departures on or after it.

    Saves the model and the ``PREDICTIONS`` and ``QUALITY`` tables, and returns the predictions.
    """
    with store.transaction() as txn, scratch_tables(store.spark) as materialize:
        shipments = materialize(
            build_departure_features(records, with_due_date=True).where(
                "due_date IS NOT NULL"
            )
        )
        training_df = shipments.where(
            f"greatest(date(actual_ship_at), due_date) < DATE '{cut_off}'"
        )
        txn.notes[MODEL] = f"{MODEL}/{uuid.uuid4().hex}"
        fit(materialize(aggregate_training_counts(training_df))).save(
            f"{store.root}/{txn.notes[MODEL]}"
        )

        scoring_df = shipments.where(f"date(actual_ship_at) >= DATE '{cut_off}'")
        predictions = txn.replace(PREDICTIONS, predict(load_model(txn), scoring_df))
        latest_run_date = records.versions(EVENTS).selectExpr("max(run_date)").scalar()
        txn.replace(
            QUALITY, quality(predictions.where(F.col("due_date") < latest_run_date))
        )
    return predictions


def aggregate_training_counts(shipments: DataFrame) -> DataFrame:
    """Count shipments per combination of features and label.

    The solver then iterates over a few weighted rows instead of every shipment. One null-feature example
    per label is added so that a model can be fitted even with no history or no missed shipments.
    """
    examples = shipments.selectExpr(
        *_feature_columns(), f"double({IS_MISSED}) AS label"
    )
    pseudo_examples = single_row_frame(shipments.sparkSession).selectExpr(
        "explode(array(0D, 1D)) AS label"
    )
    return aggregate(
        union_by_name([examples, pseudo_examples]),
        examples.columns,
        shipments="count(*)",
    )


def fit(counts: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the output of :func:`aggregate_training_counts`."""
    total_weight = counts.selectExpr("sum(shipments)").first()[0]
    estimator = LogisticRegression(
        weightCol="shipments",
        regParam=PRIOR_STRENGTH / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    return estimator.fit(_hash_features(counts))


def load_model(tables: Snapshot) -> LogisticRegressionModel:
    """Load the latest model saved by :func:`train_and_score`."""
    return LogisticRegressionModel.load(f"{tables.root}/{tables.notes[MODEL]}")


def predict(model: LogisticRegressionModel, shipments: DataFrame) -> DataFrame:
    """Predict ``risk`` for rows from :func:`build_departure_features`, and flag those ``missed`` so far."""
    scored = model.transform(
        _hash_features(shipments.selectExpr("*", *_feature_columns()))
    )
    risk = F.round(vector_to_array("probability")[1], RISK_DECIMALS)
    return scored.select(
        "shipment_id", "due_date", risk.alias("risk"), F.expr(f"{IS_MISSED} AS missed")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a missed shipment scores higher than an on-time one."""
    # Risk scores are rounded, so the unpartitioned window processes at most 10,001 rows.
    counts = aggregate(
        predictions,
        ["risk"],
        missed="count_if(missed)",
        punctual="count_if(NOT missed)",
    ).selectExpr(
        "*", "sum(punctual) OVER (ORDER BY risk) - punctual / 2 AS punctual_below"
    )
    return aggregate(
        counts,
        [],
        missed="coalesce(sum(missed), 0)",
        punctual="coalesce(sum(punctual), 0)",
        area_under_roc="try_divide(sum(missed * punctual_below), double(sum(missed)) * sum(punctual))",
    )


def _feature_columns() -> list[str]:
    return [f"{expr} AS {name}" for name, expr in FEATURES.items()]


def _hash_features(rows: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(rows)
