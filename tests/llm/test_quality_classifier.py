from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm.quality_classifier import (
    FourierFeatureMap,
    fit_classifier,
    fit_isotonic_regression,
    compute_text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    junk,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_unseen_documents_and_scores_edge_cases(spark, rng):
    texts = [
        (junk if doc_id % 4 == 0 else prose)(rng, rng.randint(60, 400))
        for doc_id in range(400)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 200_000)]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)),
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    classifier = fit_classifier(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored = classifier.score(docs).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.predicted for row in scored[300:400]] == [0, 1, 1, 1] * 25
    assert scored[-1].score == scored[-2].score == scored[1].score
    assert classifier.filter(docs).collect() == [
        row[:-2] for row in scored if row.predicted
    ]


def test_scores_default_to_one_half_without_labels(spark):
    classifier = fit_classifier(
        create_corpus_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert classifier.score(create_corpus_df(spark, [])).collect() == []
    assert {
        row.score
        for row in classifier.score(create_corpus_df(spark, EDGE_CASE_TEXTS)).collect()
    } == {0.5}


def test_batched_statistics_match_per_text_statistics(rng):
    texts = [*EDGE_CASE_TEXTS, "a a", "a a b", prose(rng, 50)]
    per_text_stats = np.vstack(
        [compute_text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert (compute_text_statistics(pa.array(texts)) == per_text_stats).all()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))
    features = FourierFeatureMap.draw(
        np.zeros(5), np.ones(5), features=20_000, bandwidth=2.0, seed=0
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_decreasing_bins():
    scores, probabilities = fit_isotonic_regression(
        [(2, 0.0, 0), (1, 0.4, 1), (3, 1.8, 0), (2, 2.0, 2)]
    )
    assert scores == pytest.approx([0, 0.55, 1]) and probabilities == pytest.approx(
        [0, 0.25, 1]
    )
