"""Shipment journeys from creation to delivery: milestone times, sequence checks and missing milestone estimates."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import whole_seconds_between
from lanewise.functions.measures import average
from lanewise.operators.frames import aggregate, over
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.operators.status import shipment_headers
from lanewise.schema import EVENTS, MILESTONES, SHIPMENTS
from lanewise.sources.records import Records

MILESTONE_COLUMNS = {milestone: f"{milestone.lower()}_at" for milestone in MILESTONES}
_FIRST_MILESTONE_AGGS = {
    name: f"min(if(event_type = '{milestone}', event_time, NULL))"
    for milestone, name in MILESTONE_COLUMNS.items()
}

# Defaults used to estimate missing milestones:
# (hours after dispatch, ingestion delay in minutes, city expression, country expression).
STANDARD_JOURNEY = {
    "PICKED_UP": (0, 5, "origin_city", "origin_country"),
    "IN_TRANSIT": (4, 5, "origin_city", "origin_country"),
    "AT_HUB": (12, 5, "'Distribution Hub'", "dest_country"),
    "OUT_FOR_DELIVERY": (24, 5, "dest_city", "dest_country"),
    "DELIVERED": (28, 6, "dest_city", "dest_country"),
}

# Delay 10% of estimated deliveries by one day and 5% by two, chosen deterministically by shipment ID.
DELIVERY_DELAY_HOURS = "CASE WHEN pmod(shipment_id, 100) >= 95 THEN 48 WHEN pmod(shipment_id, 100) >= 85 THEN 24 ELSE 0 END"


def with_milestone_times(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Add each milestone's earliest timestamp, or null if missing. Duplicate events do not affect the result."""
    times = aggregate(
        events.where(F.col("event_type").isin(*MILESTONES)),
        ["shipment_id"],
        **_FIRST_MILESTONE_AGGS,
    )
    return shipments.join(hint_shuffle_join(times), "shipment_id", "left")


def shipment_journeys(records: Records) -> DataFrame:
    """Return each shipment's event count, milestone times, latest status and longest gap between events."""
    slices = _summarize_event_slices(records)
    slices = slices.selectExpr(
        "*",
        f"lag(last_event.event_time) {over(['shipment_id'], 'slice')} AS previous_time",
    )
    journeys = aggregate(
        slices.withColumn(
            "gap_before", whole_seconds_between("previous_time", "first_time")
        ),
        ["shipment_id"],
        event_count="sum(event_count)",
        **{name: f"min({name})" for name in _FIRST_MILESTONE_AGGS},
        last_event_type="max(last_event).event_type",
        longest_gap_seconds="max(greatest(longest_gap, gap_before))",
    )
    return (
        records.keys(SHIPMENTS)
        .join(hint_shuffle_join(journeys), "shipment_id", "left")
        .withColumn("event_count", F.expr("coalesce(event_count, 0)"))
    )


def _summarize_event_slices(records: Records) -> DataFrame:
    """Deduplicate and aggregate each shipment's events in consecutive time slices.

    Most shipments have a single slice. Hot keys are split so that no one task sorts all their events.
    The longest gap between events then falls either within a slice or between two adjacent slices.
    """
    salt = records.salt(["shipment_id"], EVENTS)
    events = salt.without_hot_copies(records.versions(EVENTS).select(*EVENTS.key))
    slice_window = over(["shipment_id", "slice"], "event_time, event_type")
    lagged_events = events.withColumn(
        "slice", salt.time_slice("event_time")
    ).selectExpr(
        "*",
        f"lag(event_time) {slice_window} AS previous_time",
        f"lag(event_type) {slice_window} AS previous_type",
    )
    gap_seconds = F.when(
        F.expr("event_time > previous_time"),
        whole_seconds_between("previous_time", "event_time"),
    )
    return aggregate(
        lagged_events.where(
            "NOT (event_time <=> previous_time AND event_type <=> previous_type)"
        ),
        ["shipment_id", "slice"],
        event_count="count(*)",
        **_FIRST_MILESTONE_AGGS,
        first_time="min(event_time)",
        last_event="max(struct(event_time, event_type))",
        longest_gap=F.max(gap_seconds),
    )


def stage_durations(records: Records) -> DataFrame:
    """Compute the average and maximum hours between consecutive milestones per carrier.

    A shipment is included in a stage only if both milestones are present and in chronological order.
    """
    shipments = with_milestone_times(
        shipment_headers(records), records.versions(EVENTS)
    )
    stack_args = [
        f"'{start}', '{end}', {started_at}, {ended_at}"
        for (start, started_at), (end, ended_at) in pairwise(MILESTONE_COLUMNS.items())
    ]
    aliases = "from_milestone, to_milestone, started_at, ended_at"
    stages = shipments.selectExpr(
        "carrier_code",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS ({aliases})",
    )
    return aggregate(
        stages.where("started_at <= ended_at").withColumn(
            "seconds", whole_seconds_between("started_at", "ended_at")
        ),
        ["carrier_code", "from_milestone", "to_milestone"],
        shipments="count(*)",
        avg_hours=average("sum(seconds)", "3600 * count(*)"),
        max_hours=average("max(seconds)", "3600"),
    )


def milestones_out_of_order(records: Records) -> DataFrame:
    """Return shipment stages whose timestamp is earlier than that of the previous non-null stage."""
    stages = {
        "CREATED": "shipment_created_at",
        "SHIPPED": "actual_ship_at",
        **MILESTONE_COLUMNS,
    }
    stage_exprs = [
        f"if({column} IS NULL, NULL, struct('{stage}' AS name, {column} AS time))"
        for stage, column in stages.items()
    ]
    pair_exprs = [
        f"struct({stage_expr} AS this, coalesce({', '.join(reversed(stage_exprs[:index]))}) AS previous)"
        for index, stage_expr in enumerate(stage_exprs)
        if index > 0
    ]
    shipments = with_milestone_times(
        shipment_headers(records), records.versions(EVENTS)
    )
    return (
        shipments.selectExpr("shipment_id", f"inline(array({', '.join(pair_exprs)}))")
        .where("this.time < previous.time")
        .selectExpr(
            "shipment_id",
            "this.name AS stage",
            "this.time AS stage_time",
            "previous.name AS previous_stage",
            "previous.time AS previous_time",
        )
    )


def estimate_missing_milestones(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Generate an estimated event for each milestone never reported for a dispatched shipment."""
    stack_args = ", ".join(
        f"'{milestone}', {MILESTONE_COLUMNS[milestone]}, {hours}, {minutes}, {city}, {country}"
        for milestone, (hours, minutes, city, country) in STANDARD_JOURNEY.items()
    )
    aliases = "event_type, reported_at, hours, minutes, event_city, event_country"
    dispatched = with_milestone_times(
        shipments.where("actual_ship_at IS NOT NULL"), events
    )
    expected = dispatched.selectExpr(
        "shipment_id",
        "actual_ship_at",
        f"stack({len(MILESTONES)}, {stack_args}) AS ({aliases})",
    )
    offset_hours = f"hours + if(event_type = 'DELIVERED', {DELIVERY_DELAY_HOURS}, 0)"
    return (
        expected.where("reported_at IS NULL")
        .withColumn(
            "event_time",
            F.expr(f"actual_ship_at + make_dt_interval(0, {offset_hours})"),
        )
        .selectExpr(
            *EVENTS.key,
            "event_time + make_dt_interval(0, 0, minutes) AS ingested_at",
            "event_city",
            "event_country",
        )
    )
