"""Group orders that are connected through shared shipments.

The groups are the connected components of a graph, computed with the alternating large-star/small-star
algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.operators.frames import aggregate
from lanewise.operators.skew import Salt
from lanewise.schema import SHIPMENT_LINES
from lanewise.sources.folders import Materializer
from lanewise.sources.records import Records


def consolidation_groups(records: Records, materialize: Materializer) -> DataFrame:
    """Return each shipped order with its group's id (the minimum order id), order count and shipment count.

    Each order is linked only to the minimum order id in its shipment, so a shipment with n orders produces
    O(n) edges rather than O(n^2). Most shipments produce none, so their orders skip the iteration.
    ``materialize`` comes from ``scratch_tables``, and the result must be used within that context.
    """
    shipment_orders = records.versions(SHIPMENT_LINES).select("shipment_id", "order_id")
    salt = Salt.measure(
        records.versions(SHIPMENT_LINES), ["shipment_id"], shipment_orders.columns
    )
    shipment_orders = materialize(
        salt.with_totals(
            salt.gather(shipment_orders).distinct().drop("salt"),
            lead_order="min(order_id)",
        )
    )
    edges = shipment_orders.where("order_id > lead_order").selectExpr(
        "order_id AS high", "lead_order AS low"
    )
    components = connected_components(edges, materialize).selectExpr(
        "high AS order_id", "low AS group_id"
    )

    # Attribute each shipment to its minimum order id so it is counted exactly once in its group.
    orders = aggregate(
        shipment_orders, ["order_id"], shipments="count_if(order_id = lead_order)"
    )
    orders = orders.join(components, "order_id", "left").selectExpr(
        "order_id", "coalesce(group_id, order_id) AS group_id", "shipments"
    )
    group_salt = Salt.measure(components, ["group_id"], ["order_id"])
    orders_with_totals = group_salt.with_totals(
        orders, group_orders="count(*)", group_shipments="sum(shipments)"
    )
    return orders_with_totals.select(
        "order_id", "group_id", "group_orders", "group_shipments"
    )


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Rewrite ``high`` -> ``low`` edges until every node points directly to the minimum node in its component."""
    while True:
        edges = materialize(edges.distinct())
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = aggregate(
            adjacency, ["node"], neighbours="count(*)", lowest="min(neighbour)"
        )
        if nodes.where("lowest < node AND neighbours > 1").isEmpty():
            return edges
        edges = _contract_stars(
            adjacency, Salt.measure(adjacency, ["node"], ["node", "neighbour"])
        )


def _contract_stars(adjacency: DataFrame, salt: Salt) -> DataFrame:
    """Run one iteration: link each node's larger neighbours, then its smaller ones, to its neighbourhood minimum."""
    large_star = (
        salt.with_totals(adjacency, lowest="min(neighbour)")
        .where("neighbour > node")
        .selectExpr("neighbour AS node", "least(lowest, node) AS neighbour")
    )
    if salt.hot_hashes:
        large_star = large_star.distinct()
    small_star = salt.with_totals(large_star, lowest="min(neighbour)")
    return small_star.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS high", "lowest AS low"
    )
