"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.joins import join_lookup
from lanewise.sources.folders import Materializer

EDGE_SCHEMA = "node long, root long"

# Number of edges that a task buffers before contracting them into star graphs.
EDGES_PER_CONTRACTION = 2**19


def connected_components(pairs_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return a materialized table mapping each ``node`` to its ``root``, the smallest id in its component.

    ``pairs_df`` is a two-column edge list. Roots have no output row. In each iteration, every task contracts its
    edges into stars, then each edge is redirected to its root's root, so long chains converge in O(log n)
    iterations. Edges are partitioned by leaf node, which spreads a giant component across all tasks.
    """
    edges_df = pairs_df.toDF("node", "root").mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        stars_df = materializer(
            edges_df.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        endpoints_df = stars_df.selectExpr("node AS id", "root AS parent").union(
            stars_df.selectExpr("root", "NULL")
        )
        node_stats_df = endpoints_df.groupBy("id").agg(
            F.min("parent").alias("parent"), F.count("*").alias("edges")
        )
        root_updates_df = materializer(
            node_stats_df.where("parent IS NOT NULL AND edges > 1").selectExpr(
                "id AS root", "parent"
            )
        )
        if root_updates_df.isEmpty():
            return stars_df
        edges_df = join_lookup(stars_df, root_updates_df, "root", "left").selectExpr(
            "node", "coalesce(parent, root) AS root"
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = [np.empty((2, 0), np.int64)]
    pending_count = 0
    for batch in batches:
        edge_buffer.append(
            np.array([batch["node"].to_numpy(), batch["root"].to_numpy()], np.int64)
        )
        pending_count += len(batch)
        if pending_count >= max(EDGES_PER_CONTRACTION, edge_buffer[0].shape[1]):
            edge_buffer = [_compute_star_edges(np.hstack(edge_buffer))]
            pending_count = 0
    yield pa.record_batch(
        list(_compute_star_edges(np.hstack(edge_buffer))), ["node", "root"]
    )


def _compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Link each non-root node to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return np.array([nodes[is_leaf], nodes[parents[is_leaf]]])
