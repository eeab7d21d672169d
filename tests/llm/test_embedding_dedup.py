from __future__ import annotations

import numpy as np
import pytest

from lanewise.llm import dense_regions, embedding_dedup, queries
from lanewise.llm.embedding_dedup import (
    NNDescentConfig,
    LowRecallError,
    find_embedding_duplicates,
)
from tests.llm.corpora import get_min_reachable_ids, with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = get_min_reachable_ids(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    }


def make_vectors_on_arc(rng, degrees, sizes):
    """Generate near-duplicates at each angle in a random plane. Vectors up to 18.19 degrees apart match."""
    plane = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
    angles = np.radians(np.repeat(degrees, sizes))
    return np.column_stack([np.cos(angles), np.sin(angles)]) @ plane + rng.normal(
        0, 1e-4, (len(angles), 48)
    )


def test_pairs_chains_and_dense_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dense_regions, "TILE", 128)
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1500, 48))
    angles = np.linspace(0, 2.5, 40)[:, None]
    tight_clusters = np.repeat(
        base_vectors[303] + rng.normal(0, 0.15, (3, 48)), [20, 100, 100], axis=0
    )
    parts = [
        base_vectors,
        base_vectors[:200] + rng.normal(0, 0.3, (200, 48)),
        base_vectors[300] + rng.normal(0, 0.2, (400, 48)),
        np.cos(angles) * base_vectors[301] + np.sin(angles) * base_vectors[302],
        base_vectors[0] + rng.normal(0, 0.01, (1200, 48)),
        # Tight clusters that match each other, although every vector's nearest neighbours are in its own cluster.
        tight_clusters + rng.normal(0, 1e-3, (220, 48)),
        np.repeat(base_vectors[:3], 50, axis=0),
    ]
    vectors = rng.permutation(np.vstack(parts))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = get_min_reachable_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    result, recall = find_embedding_duplicates(
        table(spark, enumerate(vectors.tolist()))
    )
    assert set(result.collect()) == {
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    }
    assert recall == 1


def test_single_edges_to_large_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    # Only the vectors at 6 and 24 degrees bridge the clusters, and each outermost vector matches one cluster member.
    arc = make_vectors_on_arc(
        rng, [-24, -6, 6, 24, 36, 54, 0, 30], [1, 1, 1, 1, 1, 1, 2000, 2000]
    )
    vectors = rng.permutation(np.vstack([arc, arc[[0, 2, 2]]]))
    result, _ = find_embedding_duplicates(table(spark, enumerate(vectors.tolist())))
    mismatch_count = len(brute_force_dedup(vectors) - set(result.collect()))
    assert (mismatch_count, result.count()) == (0, len(vectors))


def test_single_edges_between_small_clusters_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.permutation(
        np.vstack(
            [make_vectors_on_arc(rng, [0, 6, 24, 30], [50, 1, 1, 50]) for _ in range(5)]
        )
    )
    result, _ = find_embedding_duplicates(table(spark, enumerate(vectors.tolist())))
    mismatch_count = len(brute_force_dedup(vectors) - set(result.collect()))
    assert (mismatch_count, result.count()) == (0, len(vectors))


def test_invalid_vectors_have_no_matches(spark, spread_out):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (21, None),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, *valid_rows, (None, [1.0, 1.0])]
    result, _ = find_embedding_duplicates(with_clashing_columns(table(spark, rows)))
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, 23]
    ]
    assert sorted(result.collect()) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_recall_audit_raises_when_search_finds_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    monkeypatch.setattr(
        embedding_dedup,
        "_seeds",
        lambda *_: spark.createDataFrame([], embedding_dedup.EDGE_SCHEMA),
    )
    with pytest.raises(LowRecallError):
        find_embedding_duplicates(table(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.1])]))


def test_recall_audit_detects_missed_pairs_despite_dense_cluster(spark, monkeypatch):
    def omit_pairs_on_first_attempt(points, count, config, attempt):
        return original_seeds(
            points if attempt else points.where("id < 600"), count, config, attempt
        )

    original_seeds = embedding_dedup._seeds
    rng = np.random.default_rng(7)
    monkeypatch.setattr(embedding_dedup, "_seeds", omit_pairs_on_first_attempt)
    monkeypatch.setattr(dense_regions, "BROADCAST_NUMBERS", 10_000)
    vectors = np.vstack(
        [make_vectors_on_arc(rng, [0], [size]) for size in [600, 2, 2, 2, 2, 2]]
    )
    result, recall = find_embedding_duplicates(
        table(spark, enumerate(vectors.tolist()))
    )
    mismatch_count = len(brute_force_dedup(vectors) - set(result.collect()))
    assert (mismatch_count, recall) == (0, 1)


def test_audit_sample_scales_with_input_and_includes_vectors_outside_dense_regions(
    spark,
):
    points = spark.range(1_000_000).selectExpr("id", "array(1D) AS embedding")
    degrees = spark.range(100, 1_000_000).selectExpr(
        "id", "64L AS links", "true AS in_region"
    )
    audit_sample = embedding_dedup._sample_audit_vectors(
        points, 1_000_000, degrees, NNDescentConfig(), 0
    )
    counts = dict(audit_sample.groupBy("in_region").count().collect())
    assert counts == {True: pytest.approx(10_000, rel=0.05), False: 100}


def test_recall_is_null_when_no_audited_vector_has_a_match(spark, tmp_path):
    table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = queries.embedding_dedup(spark, str(tmp_path))
    assert [row.audited_recall for row in result.collect()] == [None, None]
    assert dict(result.dtypes)["audited_recall"] == "double"


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, []))[0].collect() == []
