from __future__ import annotations

from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from lanewise.llm import jaccard_join, shingles
from lanewise.llm.components import connected_components
from lanewise.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    compute_signatures,
)
from lanewise.sources.folders import scratch_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus_df,
    create_documents_df,
    generate_random_words,
    get_min_reachable_ids,
    with_clashing_columns,
    split_words,
)


def build_shingle_sets(texts, width):
    tokenized = [split_words(ascii_lower(text or "")) for text in texts]
    return [
        {
            tuple(w[i : i + width])
            for i in range(max(len(w) - width + 1, min(len(w), 1)))
        }
        for w in tokenized
    ]


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(shingle_sets)
            if shingle_set
        ],
        2,
    )
    return {
        (b, a)
        for (a, left), (b, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    }


def apply_random_edits(rng, words, num_edits, vocabulary):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [rng.choice(vocabulary)]
    return words


def test_components_and_links_match_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FIRST_PROBES", 16)
    vocabulary = generate_random_words(rng, 4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length in [4, 12, 31, 66, 130]:
        original = generate_random_words(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, 3), vocabulary))
            for _ in range(60)
        ]
    source_words = generate_random_words(rng, 200)
    texts += [" ".join(source_words[start : start + 59]) for start in range(0, 120, 3)]
    texts += [
        " ".join(rng.choices(vocabulary[:3], k=rng.randint(20, 60))) for _ in range(300)
    ]
    long_doc_words = generate_random_words(rng, 20_000)
    texts += [
        " ".join(long_doc_words),
        "\n".join(long_doc_words[:-1900]).upper(),
        " ".join(long_doc_words[2100:]),
    ]
    rng.shuffle(texts)
    shingle_sets = build_shingle_sets(texts, 3)
    expected = find_similar_pairs(shingle_sets, Fraction(9, 10))
    roots = get_min_reachable_ids(range(len(shingle_sets)), expected)
    components = jaccard_components(create_corpus_df(spark, texts), 3, 0.9)
    assert set(components.collect()) == {
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    }

    members, links = jaccard_links(create_corpus_df(spark, texts), 3, 0.9)
    canonical_ids = dict(members.collect())
    assert canonical_ids == {
        doc_id: shingle_sets.index(s) if s else doc_id
        for doc_id, s in enumerate(shingle_sets)
    }
    assert set(links.collect()) == {
        link for link in expected if all(canonical_ids[i] == i for i in link)
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_share_a_signature_that_passes_positional_filter(rng, threshold):
    for _ in range(1500):
        size = rng.choice([1, 2, 3, 5, 8, 15, 16, 17, 33, 70])
        counts = {
            rng.getrandbits(62): rng.choice([1, 20, 20, 30, 500, 600])
            for _ in range(size)
        }
        unshared = rng.sample(list(counts), int(size * (1 - threshold)))
        split_index = rng.randint(0, len(unshared))
        sets = [
            sorted(counts.keys() - set(excluded))
            for excluded in (unshared[:split_index], unshared[split_index:])
        ]
        frequent = [
            [shingle for shingle in hashes if counts[shingle] > 1] for hashes in sets
        ]
        left, right = (
            compute_signatures(
                np.array(hashes),
                np.array(shared, int),
                np.array([counts[s] for s in shared]),
                threshold,
            )
            for hashes, shared in zip(sets, frequent, strict=True)
        )
        overlap_bound = max(
            min(len(sets[0]) - left[sig], len(sets[1]) - right[sig])
            for sig in left.keys() & right.keys()
        )
        assert overlap_bound >= size - len(unshared)


def test_keeps_one_row_per_component_with_edge_case_ids(spark, rng, spread_out):
    a, b, c, d = (" ".join(generate_random_words(rng, 80)) for _ in range(4))
    rows = [
        (5, a),
        (5, a),
        (7, a + " more"),
        (-3, b),
        (2**62, b),
        (None, b),
        (8, None),
        (9, ""),
    ]
    rows += [(20, c), (20, d), (21, d)]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, a), (-3, b), (None, b), (8, None), (9, ""), (20, max(c, d))]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )


def test_prefilter_buckets_scale_with_corpus_without_changing_results(
    spark, rng, monkeypatch
):
    texts = [" ".join(generate_random_words(rng, 200)) for _ in range(40)]
    texts += [texts[0] + " more", texts[1]]
    docs = create_corpus_df(spark, texts)
    corpus_bytes = sum(map(len, texts))
    expected = {(doc_id, 196) for doc_id in range(2, 40)}
    assert shingles.choose_bucket_counts(docs) == (24, 6)
    assert (
        set(shingles.find_unmatchable_docs(docs, 5, Fraction(4, 5)).collect())
        == expected
    )
    monkeypatch.setattr(shingles, "CORPUS_BYTES_PER_BUCKET", 1)
    assert shingles.choose_bucket_counts(docs) == (corpus_bytes, corpus_bytes)
    assert (
        set(shingles.find_unmatchable_docs(docs, 5, Fraction(4, 5)).collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_corpus_df(spark, [])).collect() == []


def test_connected_components_handles_long_chain_and_large_star(spark, rng, spread_out):
    chain = rng.sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    rng.shuffle(edges)
    with scratch_tables(spark) as materialize:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), materialize
            ).collect()
        )
    assert roots == {
        **dict.fromkeys(range(1, 400), 0),
        **dict.fromkeys([*range(1001, 3000), 5000], 1000),
    }
