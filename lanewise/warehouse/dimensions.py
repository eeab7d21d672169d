"""Upsert dimension members from the feeds and seed the lane network."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.frames import aggregate
from lanewise.schema import (
    DIM_CARRIER,
    DIM_CUSTOMER,
    DIM_LANE,
    DIM_PRODUCT,
    DIM_WAREHOUSE,
    LANE_DETAILS,
    LANE_KEY,
    ORDER_LINES,
    ORDERS,
    SHIPMENTS,
    Dimension,
)
from lanewise.sources.records import Records
from lanewise.sources.store import Store, Transaction

# Source feed for each dimension that is populated from the feeds. Service levels are excluded:
# an order with an unknown service level is rejected.
SOURCE_FEED_BY_DIMENSION = {
    DIM_CUSTOMER: ORDERS,
    DIM_PRODUCT: ORDER_LINES,
    DIM_CARRIER: SHIPMENTS,
    DIM_WAREHOUSE: SHIPMENTS,
    DIM_LANE: SHIPMENTS,
}

# Deterministic placeholder (80 to 450 km) for a missing lane distance, hashed from the two city names.
PLACEHOLDER_KM = (
    "CAST(80 + crc32(origin_city || '->' || dest_city) % 371 AS DECIMAL(8, 2))"
)

ORIGINS_PER_BLOCK = 1000


def upsert_members(
    changes: Transaction, dimension: Dimension, drops: Records, only_new: bool = False
) -> None:
    """Upsert every member referenced in the drops, even by rejected rows. Existing surrogate keys are preserved.

    Feeds contain no names, so a member's name is set to its code. A lane takes its regions and
    distance from its latest shipment. With ``only_new``, existing members are not updated.
    """
    if dimension is DIM_LANE:
        incoming_df = drops.lanes()
        update_columns = LANE_DETAILS
    else:
        codes_df = (
            drops.versions(SOURCE_FEED_BY_DIMENSION[dimension])
            .select(*dimension.key)
            .distinct()
        )
        incoming_df = codes_df.selectExpr(
            "*", f"{dimension.key[0]} AS {dimension.label}"
        )
        update_columns = [dimension.label]
    values_expr = f"struct({', '.join(update_columns)})"
    existing_df = (
        changes.read(dimension)
        .withColumn("stored_values", F.expr(values_expr))
        .drop(*update_columns)
    )
    upsert_condition = (
        "stored_values IS NULL" if only_new else f"NOT {values_expr} <=> stored_values"
    )
    members_df = incoming_df.dropna(subset=dimension.key).join(
        existing_df, dimension.key, "left"
    )
    changes.upsert(dimension, members_df.where(upsert_condition))


def seed_lane_network(store: Store, drops: Records) -> DataFrame:
    """Ensure a lane with a distance exists from every warehouse city to every shipment destination.

    Returns the network and also writes it to ``lane_network``. ``is_new`` flags inserted lanes and
    ``is_placeholder`` flags lanes that were assigned a placeholder distance.
    """
    with store.transaction() as changes:
        planned_df = _build_planned_lanes(
            changes.read(DIM_WAREHOUSE), drops.versions(SHIPMENTS)
        )
        lanes_df = planned_df.join(changes.read(DIM_LANE), LANE_KEY, "left").selectExpr(
            "lane_id",
            *LANE_KEY,
            "if(lane_id IS NULL, warehouse_region, origin_region) AS origin_region",
            "if(lane_id IS NULL, served_region, dest_region) AS dest_region",
            f"coalesce(distance_km, {PLACEHOLDER_KM}) AS distance_km",
            "lane_id IS NULL AS is_new",
            "distance_km IS NULL AS is_placeholder",
        )
        network_df = changes.replace("lane_network", lanes_df)
        changes.upsert(DIM_LANE, network_df.where("is_placeholder"))
    return network_df


def _build_planned_lanes(warehouses: DataFrame, shipments: DataFrame) -> DataFrame:
    """Pair each destination with every origin in a different city.

    Origins are hashed into blocks of bounded size (usually just one) and collected into arrays. Each
    destination is joined to every block and explodes its array, so neither side needs to be small.
    """
    origins_df = aggregate(
        warehouses.dropna(subset=["country", "city"]),
        ["country", "city"],
        region="min(region)",
    )
    num_blocks = max(1, math.ceil(warehouses.count() / ORIGINS_PER_BLOCK))
    origin_blocks_df = aggregate(
        origins_df,
        [F.expr(f"pmod(xxhash64(country, city), {num_blocks}) AS block")],
        origins="collect_list(struct(country AS origin_country, city AS origin_city, region AS warehouse_region))",
    )
    dest_regions_df = shipments.select(
        "dest_country", "dest_city", "dest_region"
    ).distinct()
    destinations_df = aggregate(
        dest_regions_df, ["dest_country", "dest_city"], served_region="min(dest_region)"
    )
    return (
        destinations_df.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
        )
        .join(origin_blocks_df, "block")
        .selectExpr(*destinations_df.columns, "inline(origins)")
        .where("origin_country != dest_country OR origin_city != dest_city")
    )
