from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from lanewise.llm.label_model import LabelModel
from lanewise.llm.quality_rules import assess_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    junk,
    get_executed_plan,
    prose,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_cases(spark, rng):
    fragments = ["a", "b", "é", "🙂", "#", "<>", " ", " ", " ", "\n", "\t", "\r", "\v"]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", prose(rng, 60_000)]
    texts += ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (5, "one")]
    assessed = assess_quality(with_clashing_columns(create_documents_df(spark, rows)))[
        0
    ].collect()
    expected = Counter(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in assessed)
        == expected
    )
    assert not any(row.kept and row.base_failed for row in assessed)


def test_drops_junk_but_keeps_prose_with_one_rule_violation(spark, rng):
    bulleted = "\n".join(f"- {line}" for line in prose(rng, 300).split("\n"))
    docs = create_corpus_df(
        spark,
        [
            bulleted,
            *(prose(rng, 200) for _ in range(79)),
            *(junk(rng, 200) for _ in range(20)),
        ],
    )
    assessed, rules = assess_quality(docs)
    assert assessed.where("doc_id = 0").first().objections == "bullets"
    filtered = rules.filter(docs)
    assert {row.doc_id for row in assessed.where("kept").collect()} == set(range(80))
    assert {row.doc_id for row in filtered.collect()} == set(range(80))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(filtered))


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_corpus_df(spark, []))[0].collect() == []


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.7
    )
    patterns = [
        Row(votes=list(pattern), count=count)
        for pattern, count in Counter(map(tuple, votes.tolist())).items()
    ]
    model = LabelModel.fit(list("abcde"), patterns, prior=0.5)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.04)
