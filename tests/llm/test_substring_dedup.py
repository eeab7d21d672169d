from __future__ import annotations

from collections import Counter

from lanewise.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    generate_random_words,
    with_clashing_columns,
    split_words,
)


def brute_force_dedup(rows, window_size):
    def enumerate_ngrams(words):
        return enumerate(
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(
            {ngram: doc_id for _, ngram in enumerate_ngrams(split_words(text))}
        )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def summarize_cleaned_docs(cleaned):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in cleaned.collect()
    )


def test_removes_repeated_fifty_word_passages_from_later_documents(
    spark, rng, spread_out
):
    source_words = generate_random_words(rng, 300)
    long_doc_words = generate_random_words(rng, 30_000)

    def make_excerpt_doc():
        start = rng.randrange(200)
        words = (
            generate_random_words(rng, rng.randint(0, 30))
            + source_words[start : start + rng.choice([49, 50, 51, 90])]
        )
        return "".join(
            word + rng.choice([" ", "\n", "\t "])
            for word in words + generate_random_words(rng, rng.randint(0, 30))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_excerpt_doc() for _ in range(80)),
        "la " * 70,
        "la " * 49,
        "la " * 200,
    ]
    texts += [
        " ".join(long_doc_words[:60] * 2),
        " ".join(long_doc_words[-70:]),
        " ".join(long_doc_words),
    ]
    rows = [
        *enumerate(texts),
        (None, " ".join(source_words)),
        (30, texts[30]),
        (30, make_excerpt_doc()),
        (-1, make_excerpt_doc()),
    ]
    cleaned = drop_repeated_passages(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert summarize_cleaned_docs(cleaned) == Counter(brute_force_dedup(rows, 50))


def test_skewed_prefixes_are_searched_with_longer_prefixes(spark, rng):
    rows = [
        (doc_id, " ".join(rng.choices(["a", "b", "É"], k=rng.randint(5, 60))))
        for doc_id in range(150)
    ]
    cleaned = drop_repeated_passages(
        create_documents_df(spark, rows), window=7, leaves_per_prefix=25
    )
    assert summarize_cleaned_docs(cleaned) == Counter(brute_force_dedup(rows, 7))


def test_preserves_whitespace_between_retained_words(spark):
    cleaned = drop_repeated_passages(
        create_corpus_df(spark, ["a b c", " é\n\na  b c y\tz a b c "]), window=3
    )
    later_doc = cleaned.where("doc_id = 1").first()
    assert (later_doc.text, later_doc.removed) == (" é\n\ny\tz ", [(1, 4), (6, 9)])


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(create_corpus_df(spark, [])).collect() == []
