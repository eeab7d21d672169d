"""Shipment features known at departure, along with delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import hours_between
from lanewise.operators import status
from lanewise.operators.frames import aggregate
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.schema import LINE_KEY, PROMISES, SHIPMENT_LINES
from lanewise.sources.records import LoadedRecords, Records

DISTANCE_BAND_KM = 150
LAST_DISTANCE_BAND = 10


def build_departure_features(
    records: Records, with_due_date: bool = False
) -> DataFrame:
    """Return one row per departed shipment, with non-null features and a nullable ``delivered_at``.

    ``service`` combines the minimum and maximum service level codes of the shipment's orders, which
    distinguishes mixed loads. ``due_date`` is the earliest promised date of any line within the calendar range.
    """
    legs = records.joined(
        SHIPMENT_LINES, ["order_id"], status.get_order_headers(records)
    )
    aggregations = {
        "service": "min(service_level_code) || '/' || max(service_level_code)"
    }
    if with_due_date:
        promises = (
            records.current(PROMISES)
            .where(records.calendar.holds("promised_delivery_date"))
            .drop("run_date")
        )
        legs = records.salt(LINE_KEY, SHIPMENT_LINES).join(legs, promises, "left")
        aggregations["due_date"] = "min(promised_delivery_date)"
    # Loading moves a shipment's distance to the lane dimension.
    get_headers = (
        status.shipments_with_lanes
        if isinstance(records, LoadedRecords)
        else status.shipment_headers
    )
    shipments = (
        get_headers(records)
        .where("actual_ship_at IS NOT NULL")
        .join(
            hint_shuffle_join(aggregate(legs, ["shipment_id"], **aggregations)),
            "shipment_id",
            "left",
        )
        .join(
            hint_shuffle_join(status.first_deliveries(records)), "shipment_id", "left"
        )
    )
    band_expr = f"int(least(greatest(coalesce(distance_km DIV {DISTANCE_BAND_KM}, -1), -1), {LAST_DISTANCE_BAND}))"
    return shipments.select(
        "shipment_id",
        "actual_ship_at",
        "carrier_code",
        "warehouse_code",
        F.expr("coalesce(service, '') AS service"),
        F.expr(f"{band_expr} AS distance_band"),
        F.expr("origin_country != dest_country AS crosses_border"),
        *(["due_date"] if with_due_date else []),
        "delivered_at",
        hours_between("actual_ship_at", "delivered_at").alias("transit_hours"),
    )
