"""Statistical models of delivery performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.models import effects, risk, transit
from lanewise.sources.folders import scratch_tables
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store

# Models train on data from before this date and score shipments dispatched on or after it.
TRAINING_CUT_OFF = date(2025, 1, 13)


def otif_driver_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish and return the OTIF rate of each carrier, lane and service level, controlling for the other two."""
    with scratch_tables(spark) as materialize:
        return Store(spark).publish(
            "otif_effects",
            effects.estimate_otif_effects(
                read_staged_records(spark, input_dir), materialize
            ),
        )


def at_risk_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each recent shipment misses its promised date, using features known at dispatch."""
    predictions = risk.train_and_score(
        Store(spark), read_staged_records(spark, input_dir), TRAINING_CUT_OFF
    )
    return predictions.select("shipment_id", "due_date", "risk")


def delivery_time_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict transit hours for each recent shipment, using features known at dispatch."""
    predictions = transit.train_and_score(
        Store(spark), read_staged_records(spark, input_dir), TRAINING_CUT_OFF
    )
    return predictions.select("shipment_id", "actual_ship_at", "predicted_hours")
