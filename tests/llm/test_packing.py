from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lanewise.llm.packing import (
    find_optimal_buckets,
    pack_batches,
    split_token_sequences,
    split_word_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    prose,
    with_clashing_columns,
    split_words,
)


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def test_optimal_buckets_minimize_padding(rng):
    for _ in range(300):
        histogram = {
            rng.randint(1, 60): rng.choice([1, 1, 5, 1000])
            for _ in range(rng.randint(1, 11))
        }
        max_buckets, (*shorter_lengths, max_length) = rng.randint(1, 5), sorted(
            histogram
        )
        candidates = combinations(
            shorter_lengths, min(max_buckets - 1, len(shorter_lengths))
        )
        boundaries = find_optimal_buckets(histogram, max_buckets)
        assert len(boundaries) <= max_buckets
        assert count_padded_tokens(histogram, boundaries) == min(
            count_padded_tokens(histogram, [*c, max_length]) for c in candidates
        )


def test_packs_every_word_exactly_once_within_token_budget(spark, rng, spread_out):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, rng.randint(1, 90)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "one"), (5, "one")]
    sequences = split_word_sequences(
        with_clashing_columns(create_documents_df(spark, rows)), max_tokens=64
    )
    packed = pack_batches(sequences, batch_tokens=256, buckets=4).collect()

    packed_words = [
        (row.doc_id, i, word)
        for row in packed
        for i, word in enumerate(split_words(row.text), row.first_token)
    ]
    assert Counter(packed_words) == Counter(
        (doc_id, i, word)
        for doc_id, text in rows
        for i, word in enumerate(split_words(text))
    )
    boundaries = find_optimal_buckets(Counter(row.n_tokens for row in packed), 4)
    batches = defaultdict(list)
    for row in packed:
        assert row.padded_length == min(
            length for length in boundaries if length >= len(split_words(row.text))
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 256 for (_, length), slots in batches.items())
    assert (
        max(
            Counter(
                key[1] for key, slots in batches.items() if len(slots) < 256 // key[1]
            ).values()
        )
        == 1
    )


def test_packs_token_id_sequences(spark):
    docs = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (2, []), (3, None)], "doc_id long, token_ids array<int>"
    )
    packed = pack_batches(
        split_token_sequences(docs, max_tokens=2), "token_ids", batch_tokens=4
    )
    assert sorted(row.token_ids for row in packed.collect()) == [[1, 2], [3, 4], [5]]
    with pytest.raises(ValueError):
        pack_batches(
            split_token_sequences(docs, max_tokens=5), "token_ids", batch_tokens=4
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_batches(split_word_sequences(create_corpus_df(spark, []))).collect() == []
    )
