"""Cluster near-duplicate embeddings by cosine similarity, without an all-pairs comparison.

NN-descent (Dong, Charikar and Li 2011) maintains a list of the nearest neighbours found so far for each
vector. A neighbour's neighbour is likely a neighbour, so each iteration refines the lists by comparing
vectors that share a neighbour. A list saturated with links may be missing others, so its capacity is doubled.
If it is still full at maximum capacity, :mod:`lanewise.llm.dense_regions` counts all of that vector's links
instead, so no discovered link is lost. The search is approximate: its recall is measured against brute
force, and it is retried until the recall is high enough. There are no false positives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.components import connected_components
from lanewise.llm.dense_regions import (
    TILE,
    map_query_blocks,
    count_region_links,
    partition_into_cells,
)
from lanewise.llm.joins import join_lookup
from lanewise.llm.texts import runs, rebatch_by_key
from lanewise.llm.vectors import (
    EDGE_SCHEMA,
    Edges,
    VectorBatch,
    iter_comparison_slices,
    iter_edge_batches,
)
from lanewise.operators.frames import union_by_name
from lanewise.sources.folders import Materializer, scratch_tables, materialize

# Neighbour lists are seeded by sorting the vectors by several random-hyperplane hashes. Each vector is compared
# with at least SEED_REACH on either side, in enough orderings that a pair at the threshold is rarely missed.
SEED_REACH = 256
SEED_MISS_RATE = 0.01
HYPERPLANES = 62

MAX_ATTEMPTS = 8


class LowRecallError(RuntimeError):
    """Raised when recall on the audit sample is still too low after all reseeding attempts."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search.

    Neighbour lists start with a capacity of ``neighbours`` and can grow to ``max_neighbours``. Recall is
    measured by comparing a hash-based sample against all vectors. Vectors inside and outside dense regions
    are sampled separately: about ``audited`` of each, or the fraction ``audited_share`` if that is larger.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 64
    min_recall: float = 0.97
    audited: int = 2048
    audited_share: float = 0.01

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 2 <= self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "the threshold is above 0 and at most 1, and a list holds two neighbours at least"
            )


def find_embedding_duplicates(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> tuple[DataFrame, float | None]:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``, along with the estimated recall.

    Two vectors link if the cosine similarity of their ``embedding`` meets the threshold. Each component is
    identified by its smallest id, and that vector is kept. Identical vectors are deduplicated before the search.
    The recall is None if no audited vector has a link, since there is nothing to measure.

    Vectors that are null, zero or contain a null or non-finite element have no links, and vectors of
    different dimensions never link. Rows with the same id are reduced to their smallest valid vector.
    Rows with a null id and extra columns are ignored. Empty input produces empty output.
    """
    is_finite = "coalesce(abs(x) < double('inf'), false)"
    valid_embedding = F.expr(
        f"if(forall(embedding, x -> {is_finite}) AND exists(embedding, x -> x != 0), embedding, NULL)"
    )
    cleaned = vectors.select(
        F.col("vec_id").cast("long"), valid_embedding.alias("embedding")
    ).dropna(subset="vec_id")
    fingerprint = F.expr(
        "if(embedding IS NULL, NULL, (xxhash64(embedding), xxhash64(1, embedding)))"
    )
    with scratch_tables(vectors.sparkSession) as materializer:
        rows = materializer(
            cleaned.groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
            .withColumn("key", fingerprint)
        )
        agg_exprs = (
            F.min("vec_id").alias("id"),
            F.any_value("embedding").alias("embedding"),
            F.count("*").alias("copies"),
        )
        points = materializer(rows.dropna().groupBy("key").agg(*agg_exprs))
        links, degrees, recall = find_links(points.drop("key"), descent, materializer)
        roots = connected_components(links.select("id", "neighbour"), materializer)
        point_stats = points.join(degrees, "id", "left").join(
            roots.toDF("id", "root"), "id", "left"
        )
        point_stats = materializer(
            point_stats.selectExpr(
                "key",
                "copies - 1 + coalesce(links, 0) AS n",
                "coalesce(root, id) AS root",
            )
        )
        labelled = join_lookup(rows, point_stats, "key").select("vec_id", "n", "root")
        result = labelled.union(
            rows.where("key IS NULL").selectExpr("vec_id", "0L", "vec_id")
        )
        result = result.toDF("vec_id", "n_links", "component_id").selectExpr(
            "*", "vec_id = component_id AS kept"
        )
        return materialize(result), recall


def find_links(
    points: DataFrame, descent: NNDescentConfig, materializer: Materializer
) -> tuple[DataFrame, DataFrame, float | None]:
    """Find links in a materialized table of valid vectors.

    Returns edges that span the components, the link count for each id, and the recall.
    """
    count, dimension = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    graph = points.selectExpr("id", "id AS neighbour", "1D AS cosine").limit(0)
    if not count:
        return graph, graph.selectExpr("id", "0L AS links"), None
    for attempt in range(MAX_ATTEMPTS):
        graph = _run_nn_descent(
            graph,
            _seeds(points, count, descent, attempt),
            points,
            descent,
            materializer,
        )
        links, degrees = _complete_dense_regions(
            graph.where(F.col("cosine") >= descent.threshold),
            points,
            descent.threshold,
            materializer,
        )
        recall = _estimate_recall(
            materializer(
                _sample_audit_vectors(points, count, degrees, descent, attempt)
            ),
            points,
            descent.threshold,
            materializer,
        )
        if recall is None or recall >= descent.min_recall:
            return links, degrees, recall
    raise LowRecallError(f"the recall is {recall:.3f} after {MAX_ATTEMPTS} attempts")


def _run_nn_descent(
    graph: DataFrame,
    candidate_edges: DataFrame,
    points: DataFrame,
    descent: NNDescentConfig,
    materializer: Materializer,
) -> DataFrame:
    """Iterate until no new links appear. Edges below the threshold are used only while more vectors gain a first link.

    Expanded lists are deferred to the second iteration. By then, lists in dense regions are full and need no join.
    """
    prev_num_linked = -1
    for iteration in itertools.count():
        graph = materializer(_merge_neighbour_lists(graph, candidate_edges, descent))
        links = graph.where(F.col("cosine") >= descent.threshold)
        if iteration == 1:
            links = links.withColumn("is_new", F.expr("is_new OR hub IS NOT NULL"))
        num_linked, num_new_links = links.selectExpr(
            "count_if(rank = 1)", "count_if(is_new)"
        ).first()
        is_growing = num_linked > 1.001 * prev_num_linked
        prev_num_linked = num_linked
        if not (num_new_links or is_growing):
            return graph
        cells = _build_nearest_neighbour_cells(
            graph if is_growing else links.where("NOT is_full"), descent
        )
        candidate_edges = _compare_within_cells(
            cells.union(_build_hub_cells(links, materializer)) if iteration else cells,
            points,
            descent,
        )


def _seeds(
    points: DataFrame, count: int, descent: NNDescentConfig, attempt: int
) -> DataFrame:
    """Generate seed edges. Orderings are split into equal-sized ranges so that dense regions cannot cause skew.

    Each vector emits all links in its comparison window, capped at the maximum neighbour list size.
    """
    threshold = descent.threshold
    min_neighbours = descent.neighbours // 2
    collision_prob = (1 - math.acos(threshold) / math.pi) ** max(
        math.log2(count / SEED_REACH), 4
    )
    num_orderings = math.ceil(
        math.log(SEED_MISS_RATE) / math.log1p(-min(collision_prob, 0.6))
    )

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in VectorBatch(batch).blocks(4096):
                for ordering in range(num_orderings):
                    planes = np.random.default_rng([attempt, ordering]).normal(
                        size=(block.units.shape[1], HYPERPLANES)
                    )
                    hashes = (block.units @ planes > 0) @ (1 << np.arange(HYPERPLANES))
                    columns = [
                        *batch.take(rows).columns,
                        np.full(len(rows), ordering),
                        hashes,
                    ]
                    yield pa.record_batch(
                        columns, ["id", "embedding", "order", "sides"]
                    )

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
        for batch in batches:
            vectors = VectorBatch(batch)
            for run in runs(batch["order"].to_numpy(), vectors.dimensions):
                for start in range(run.start, run.stop, SEED_REACH):
                    query_rows = slice(start, min(start + SEED_REACH, run.stop))
                    window_rows = slice(
                        max(start - SEED_REACH, run.start),
                        min(query_rows.stop + SEED_REACH, run.stop),
                    )
                    yield vectors.block(query_rows).nearest(
                        vectors.block(window_rows),
                        threshold,
                        min_neighbours,
                        descent.max_neighbours,
                    )

    schema = (
        f"id long, embedding {dict(points.dtypes)['embedding']}, order long, sides long"
    )
    hashed = points.select("id", "embedding").mapInArrow(hash_vectors, schema)
    ordered = hashed.orderBy(
        "order", F.size("embedding"), "sides", F.xxhash64("id", "order")
    )
    return ordered.mapInArrow(
        lambda batches: iter_edge_batches(compare_windows(batches), threshold),
        EDGE_SCHEMA,
    )


def _merge_neighbour_lists(
    graph: DataFrame, candidate_edges: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the neighbour lists, one row per edge, doubling each list until links no longer fill it.

    An expanded list gets a ``hub``: the smallest id among the vector and its linked neighbours. A list that
    ``is_full`` at maximum capacity keeps a random sample of its links, none of which is marked as new.
    """
    edges = graph.selectExpr("id", "neighbour", "cosine", "false AS is_new").union(
        candidate_edges.selectExpr("*", "true")
    )
    edges = edges.repartition("id").groupBy("id", "neighbour")
    edges = edges.agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
    linked_neighbour = F.when(F.col("cosine") >= descent.threshold, F.col("neighbour"))
    capped_cosine = F.least("cosine", F.lit(descent.threshold))
    rank_window = Window.partitionBy("id").orderBy(F.desc("nearness"), "lot")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = edges.withColumns(
        {"nearness": capped_cosine, "lot": F.xxhash64("id", "neighbour")}
    ).withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "links": F.count(linked_neighbour).over(full_window),
            "hub": F.min(linked_neighbour).over(full_window),
        }
    )
    is_saturated = F.col("links") >= descent.neighbours
    is_full = F.col("links") >= descent.max_neighbours
    doublings = F.when(
        is_saturated, F.floor(F.log2(F.col("links") / descent.neighbours)) + 1
    ).otherwise(0)
    capacity = F.least(
        descent.neighbours * F.pow(2, doublings), F.lit(descent.max_neighbours)
    )
    hub = F.when(is_saturated & ~is_full, F.least("id", "hub"))
    top_edges = ranked.where(F.col("rank") <= capacity).drop("nearness", "lot")
    return top_edges.withColumns(
        {"hub": hub, "is_new": F.col("is_new") & ~is_full, "is_full": is_full}
    ).drop("links")


def _build_nearest_neighbour_cells(
    graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Build one ``cell`` per vector, containing its nearest forward and reverse neighbours."""
    forward = graph.where(F.col("rank") <= descent.neighbours)
    reverse_rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(F.desc("cosine"), "id")
    )
    reverse = forward.withColumn("listing", reverse_rank).where(
        F.col("listing") <= descent.neighbours
    )
    members = forward.select("id", "neighbour", "is_new").union(
        reverse.select("neighbour", "id", "is_new")
    )
    return members.toDF("cell", "id", "is_new").selectExpr(
        "xxhash64(cell) AS cell", "id", "is_new", "0 AS side"
    )


def _build_hub_cells(links: DataFrame, materializer: Materializer) -> DataFrame:
    """Build cells for expanded lists. Lists with the same hub overlap heavily, so they are merged and compared once."""
    hub_members = links.dropna(subset="hub").groupBy(
        F.col("hub").alias("group"), F.col("neighbour").alias("id")
    )
    return partition_into_cells(
        materializer(hub_members.agg(F.max("is_new").alias("asks"))), materializer
    ).select("cell", "id", "asks", "side")


def _compare_within_cells(
    cells: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Run the local join: in each cell with a new member, emit every member's links, or its best edge if it has none."""
    threshold = descent.threshold

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
        for batch, cell_slices in rebatch_by_key(batches, "cell"):
            vectors, is_new = VectorBatch(batch), batch["is_new"].to_numpy(
                zero_copy_only=False
            )
            for query_rows, target_rows in iter_comparison_slices(
                batch["side"].to_numpy(),
                (cell for cell in cell_slices if is_new[cell].any()),
            ):
                query_block = vectors.block(query_rows)
                target_block = (
                    query_block
                    if target_rows == query_rows
                    else vectors.block(target_rows)
                )
                yield query_block.nearest(
                    target_block, threshold, 1, descent.max_neighbours
                )

    sorted_cells = (
        join_lookup(cells, points, "id")
        .repartition("cell")
        .sortWithinPartitions("cell", "side", "id")
    )
    return sorted_cells.mapInArrow(
        lambda batches: iter_edge_batches(compare_cells(batches), threshold),
        EDGE_SCHEMA,
    )


def _complete_dense_regions(
    links: DataFrame, points: DataFrame, threshold: float, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return edges that span the components, and each id's count of ``links`` to other vectors and their copies.

    Vectors with full neighbour lists, and the vectors linked to them, form dense regions. Links with at least
    one endpoint in a region are counted exactly; all others come from the neighbour lists. Region members
    are flagged with ``in_region``.
    """
    edge_dfs = []
    degree_dfs = []
    full_list_ids = materializer(
        links.where("is_full AND rank = 1").selectExpr("id AS neighbour")
    )
    if not full_list_ids.isEmpty():
        dense_links = links.where("is_full").unionByName(
            join_lookup(links.where("NOT is_full"), full_list_ids, "neighbour")
        )
        roots = connected_components(
            dense_links.select("id", "neighbour"), materializer
        )
        regions = materializer(
            roots.union(roots.select("root", "root").distinct()).toDF("id", "group")
        )
        labelled_links = join_lookup(
            join_lookup(links, regions, "id", "left"),
            regions.toDF("neighbour", "other"),
            "neighbour",
            "left",
        )
        links = labelled_links.where("group IS NULL AND other IS NULL")
        region_counts = count_region_links(regions, points, threshold, materializer)
        edge_dfs.append(region_counts.selectExpr("id", "group AS neighbour"))
        degree_dfs += [
            region_counts.select("id", "links"),
            regions.selectExpr("id", "true AS in_region"),
        ]
    edge_dfs.append(links.select("id", "neighbour"))
    weighted_links = join_lookup(
        links, points.selectExpr("id AS neighbour", "copies AS links"), "neighbour"
    )
    degree_dfs.append(weighted_links.selectExpr("id", "links", "false AS in_region"))
    degrees = (
        union_by_name(degree_dfs)
        .groupBy("id")
        .agg(F.sum("links").alias("links"), F.max("in_region").alias("in_region"))
    )
    return union_by_name(edge_dfs), materializer(degrees)


def _sample_audit_vectors(
    points: DataFrame,
    count: int,
    degrees: DataFrame,
    descent: NNDescentConfig,
    attempt: int,
) -> DataFrame:
    """Sample vectors to audit, with their discovered ``links`` counts, stratified by dense region membership."""
    num_dense = degrees.where("in_region").count()
    inside_rate, outside_rate = (
        max(descent.audited / max(size, 1), descent.audited_share)
        for size in (num_dense, count - num_dense)
    )
    uniform_hash = F.pmod(F.xxhash64("id", F.lit(attempt)), F.lit(2**32)) / 2**32
    with_degrees = join_lookup(points, degrees, "id", "left").fillna(
        {"links": 0, "in_region": False}
    )
    return with_degrees.where(
        uniform_hash < F.when(F.col("in_region"), inside_rate).otherwise(outside_rate)
    )


def _estimate_recall(
    audit_sample: DataFrame,
    points: DataFrame,
    threshold: float,
    materializer: Materializer,
) -> float | None:
    """Return the mean recall over the audited vectors that have true links, or None if there are none.

    Recall is computed separately for region members, other vectors with a single true neighbour, and the rest.
    The minimum is returned, so that easily found clusters cannot mask missed isolated pairs.
    """

    def count_links(
        queries: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        query_blocks = list(VectorBatch(queries).blocks(TILE))
        link_counts, neighbour_counts = np.zeros((2, len(queries)), np.int64)
        for batch in batches:
            for point_rows, block in VectorBatch(batch).blocks(TILE):
                for query_rows, query_block in query_blocks:
                    if query_block.units.shape[1] == block.units.shape[1]:
                        is_link = query_block.cosines(block) >= threshold
                        link_counts[query_rows] += (
                            is_link @ batch["copies"].to_numpy()[point_rows]
                        )
                        neighbour_counts[query_rows] += is_link.sum(axis=1)
        yield pa.record_batch(
            {"id": queries["id"], "exact": link_counts, "partners": neighbour_counts}
        ).filter(link_counts > 0)

    if audit_sample.isEmpty():
        return None
    counts = map_query_blocks(
        audit_sample,
        points,
        count_links,
        "id long, exact long, partners long",
        materializer,
    )
    totals = counts.groupBy("id").agg(
        F.sum("exact").alias("exact"), F.sum("partners").alias("partners")
    )
    strata = totals.join(audit_sample.drop("embedding"), "id").groupBy(
        "in_region", F.expr("in_region OR partners > 1")
    )
    return (
        strata.agg(F.expr("avg(links / exact) AS recall"))
        .agg(F.min("recall"))
        .first()[0]
    )
