"""Count links in dense regions of similar vectors exactly, without enumerating the pairs.

The number of links in a dense region is quadratic in its size. However, by the triangle inequality, two
vectors within half the threshold angle of the same point must link. The *core* around a region's centroid
therefore needs no comparisons, regardless of its size. Only the remaining members are compared, in tiles,
and each tile emits only counts.

By the same inequality, a vector can link to a member only if its angle to the centroid is at most the
region's radius plus the threshold angle. These external *candidates* (``is_guest``) are compared as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.joins import join_lookup
from lanewise.llm.texts import as_lists, rebatch_by_key
from lanewise.llm.vectors import VectorBatch, iter_comparison_slices
from lanewise.operators.frames import union_by_name
from lanewise.sources.folders import Materializer

# Approximate number of vectors on each side of a comparison tile.
TILE = 512

# Safety margin applied to cosine bounds; much larger than any floating-point rounding error.
MARGIN = 1e-9

# Approximate number of vector elements per broadcast block.
BROADCAST_NUMBERS = 2**22

UNIT_VECTOR_SCHEMA = "id long, group long, copies long, embedding array<double>"

Batches = Iterator[pa.RecordBatch]


def partition_into_cells(
    members: DataFrame, materializer: Materializer, target_filter: str = "true"
) -> DataFrame:
    """Partition a materialized table of ``group``, ``id`` and ``asks`` into bounded cells, keeping all columns.

    Each query row (``asks``) is on ``side`` 1 and shares exactly one ``cell`` with each target row of its group
    on side 2. Only rows matching the SQL condition ``target_filter`` are targets.
    """
    grid_dims = F.expr(f"ceil(count_if(asks) / {TILE}) AS rows"), F.expr(
        f"ceil(count_if({target_filter}) / {TILE}) AS columns"
    )
    with_grid = join_lookup(
        members,
        materializer(
            members.groupBy("group").agg(*grid_dims).where("rows > 0 AND columns > 0")
        ),
        "group",
    )
    queries = with_grid.where("asks").selectExpr(
        "*", "pmod(xxhash64(id), rows)", "explode(sequence(0, columns - 1))", "1"
    )
    targets = with_grid.where(target_filter).selectExpr(
        "*", "explode(sequence(0, rows - 1))", "pmod(xxhash64(id), columns)", "2"
    )
    assigned = queries.union(targets).toDF(*with_grid.columns, "row", "column", "side")
    return assigned.selectExpr(
        *members.columns, "xxhash64(group, row, column) AS cell", "side"
    )


def map_query_blocks(
    queries: DataFrame,
    points: DataFrame,
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
    materializer: Materializer,
) -> DataFrame:
    """Apply ``func`` to all points for each block of ``queries``, a non-empty materialized table of vectors.

    Blocks are broadcast one at a time, so the points are not shuffled and no node has to hold all queries.
    """

    def process_block(block: pa.RecordBatch) -> DataFrame:
        broadcast_block = points.sparkSession.sparkContext.broadcast(block)
        try:
            return materializer(
                points.mapInArrow(
                    lambda batches: func(broadcast_block.value, batches), schema
                )
            )
        finally:
            broadcast_block.destroy()

    num_buckets = math.ceil(
        queries.agg(F.sum(F.size("embedding"))).first()[0] / BROADCAST_NUMBERS
    )
    buckets = (
        queries.where(f"pmod(xxhash64(id), {num_buckets}) = {bucket_id}").toArrow()
        for bucket_id in range(num_buckets)
    )
    return union_by_name(
        process_block(block)
        for bucket in buckets
        for block in bucket.combine_chunks().to_batches()
        if len(block)
    )


def count_region_links(
    regions: DataFrame, points: DataFrame, threshold: float, materializer: Materializer
) -> DataFrame:
    """Count all links with an endpoint in ``regions``, a materialized table mapping ``id`` to region ``group``.

    Each output row has an ``id``, a ``group`` it is connected to, and a partial count of its ``links``.
    Each link is weighted by the ``copies`` of its other endpoint in ``points``.
    """

    def count_cell_links(batches: Batches) -> Batches:
        for batch, cells in rebatch_by_key(batches, "cell"):
            vectors = VectorBatch(batch)
            copies = batch["copies"].to_numpy()
            link_counts = np.zeros(len(batch), np.int64)
            is_query, is_external = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("asks", "is_guest")
            )
            for query_rows, target_rows in iter_comparison_slices(
                batch["side"].to_numpy(), cells
            ):
                is_link = (
                    vectors.block(query_rows).cosines(vectors.block(target_rows))
                    >= threshold
                )
                is_compared_once = (
                    is_external[query_rows, None] | ~is_query[target_rows]
                )
                link_counts[query_rows], link_counts[target_rows] = is_link @ copies[
                    target_rows
                ], copies[query_rows] @ (is_link & is_compared_once)
            yield batch.select(["id", "group"]).append_column(
                "links", pa.array(link_counts)
            ).filter(link_counts > 0)

    members, centroids = _compute_centroids(
        join_lookup(points, regions, "id"), materializer
    )
    candidates = _find_region_candidates(
        members,
        centroids,
        join_lookup(points, regions, "id", "left"),
        threshold,
        materializer,
    )
    is_query = F.col("closeness") <= math.cos(math.acos(threshold) / 2) + MARGIN
    members = members.withColumns({"asks": is_query, "is_guest": F.lit(False)}).drop(
        "closeness"
    )
    core = members.where("NOT asks")
    core_totals = materializer(
        core.groupBy("group").agg(F.sum("copies").alias("total"))
    )
    cells = partition_into_cells(
        members.union(candidates.selectExpr("*", "true AS asks", "true AS is_guest")),
        materializer,
        "NOT is_guest",
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "side")
    core_counts = join_lookup(core, core_totals, "group").selectExpr(
        "id", "group", "total - copies"
    )
    partial_counts = sorted_cells.mapInArrow(
        count_cell_links, "id long, group long, links long"
    ).union(core_counts)
    return materializer(
        partial_counts.groupBy("id", "group").agg(F.sum("links").alias("links"))
    )


def _compute_centroids(
    members: DataFrame, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Materialize the members with their cosine to the centroid (``closeness``), and the centroids (``centre``).

    The bounds hold around any point, so a region whose vectors sum to nearly zero gets an arbitrary centroid.
    """

    def normalise(batches: Batches) -> Batches:
        for batch in batches:
            for rows, block in VectorBatch(batch).blocks(TILE):
                yield batch.select(["id", "group", "copies"]).take(rows).append_column(
                    "embedding", _to_list_array(block.units)
                )

    def dot_product_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"

    units = materializer(members.mapInArrow(normalise, UNIT_VECTOR_SCHEMA))
    sums = (
        units.select("group", F.posexplode("embedding"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    sums = sums.groupBy("group").agg(
        F.expr("sort_array(collect_list((pos, sum))).sum AS sums")
    )
    centroid_expr = f"if({dot_product_sql('sums', 'sums')} > {MARGIN!r}D, sums, array_repeat(1D, size(sums))) AS centre"
    centroids = materializer(sums.selectExpr("group", centroid_expr))
    cosine_expr = f"{dot_product_sql('embedding', 'centre')} / sqrt({dot_product_sql('centre', 'centre')}) AS closeness"
    return (
        materializer(
            join_lookup(units, centroids, "group").selectExpr(
                *units.columns, cosine_expr
            )
        ),
        centroids,
    )


def _find_region_candidates(
    members: DataFrame,
    centroids: DataFrame,
    points: DataFrame,
    threshold: float,
    materializer: Materializer,
) -> DataFrame:
    """Return the external points in range of each ``group``. Cross-region pairs are assigned to the smaller group id."""

    def find_candidates(regions: pa.RecordBatch, batches: Batches) -> Batches:
        region_blocks = list(VectorBatch(regions).blocks(TILE))
        bounds = regions["bound"].to_numpy()
        for batch in batches:
            point_groups = batch["group"].fill_null(np.iinfo(np.int64).max).to_numpy()
            copies = batch["copies"].to_numpy()
            for point_rows, block in VectorBatch(batch).blocks(TILE):
                for region_rows, region_block in region_blocks:
                    if region_block.units.shape[1] == block.units.shape[1]:
                        is_near = (
                            block.units @ region_block.units.T >= bounds[region_rows]
                        )
                        point_idx, region_idx = np.nonzero(
                            is_near
                            & (point_groups[point_rows, None] > region_block.ids)
                        )
                        columns = [
                            block.ids[point_idx],
                            region_block.ids[region_idx],
                            copies[point_rows[point_idx]],
                            _to_list_array(block.units[point_idx]),
                        ]
                        yield pa.record_batch(
                            columns, ["id", "group", "copies", "embedding"]
                        )

    radius = F.acos(F.greatest(F.min("closeness") - MARGIN, F.lit(-1.0)))
    bound = F.cos(F.least(radius + math.acos(threshold), F.pi())) - MARGIN
    region_bounds = join_lookup(
        members.groupBy("group").agg(bound.alias("bound")), centroids, "group"
    )
    region_bounds = materializer(
        region_bounds.selectExpr("group AS id", "centre AS embedding", "bound")
    )
    return map_query_blocks(
        region_bounds, points, find_candidates, UNIT_VECTOR_SCHEMA, materializer
    )


def _to_list_array(units: np.ndarray) -> pa.Array:
    return as_lists(units.ravel(), np.arange(0, units.size + 1, units.shape[1]))
