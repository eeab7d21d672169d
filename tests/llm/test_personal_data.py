from __future__ import annotations

import hashlib
import re

import pytest

from lanewise.llm import queries
from lanewise.llm.personal_data import SpanClassifier
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

# All addresses, numbers, names and credentials in this file are synthetic test data.
REDACTIONS = {
    "Write to kim.7@mail.example.com today.": "Write to [EMAIL] today.",
    "🙂 from 10.0.0.255, é 4111 1111 1111 1111!": "🙂 from [IP], é [CARD]!",
    "+1 (555) 010-0199": "[PHONE]",
    "kim@10.0.0.1 overlaps": "[EMAIL] overlaps",
    "Contact kim [at] example [dot] org now": "Contact [EMAIL] now",
    "Call (555) 010-0123 or not": "Call [PHONE] or not",
    "Credit card 4111-1111-1111-1112 has a typo": "Credit card [CARD] has a typo",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [IBAN].",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "client 2001:db8::8a2e:370:7334 left": "client [IP] left",
    "Dear Mary Smith, hello": "Dear [NAME], hello",
}
NON_PII_TEXTS = [
    "Order 1234567890123456 shipped",
    "version 300.1.2.3 and 1.2.3",
    "commit 0123456789abcdef0123456789abcdef",
    "The Apache License, Version 2.0 in New York at 12:30:45",
    "invoice 123-45-6789 of 2024-01-15, +1 more",
]


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in REFERENCE_DETECTORS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(
        create_corpus_df(spark, [*REDACTIONS, *NON_PII_TEXTS] * 20)
    )


def test_base_spans_match_reference_detectors(spark, rng, classifier):
    fragments = [*"_@..- +(0🙂\n", "a@b.c", "+49", "007", "255", "256", "4111", "1111"]
    texts = [
        *EDGE_CASE_TEXTS,
        *REDACTIONS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
        "1.2.3.4.5.6.7.8",
    ]
    result = classifier.find(create_corpus_df(spark, texts)).collect()
    base_spans = [[span[:3] for span in row.spans if span.is_base] for row in result]
    assert base_spans == [find_reference_spans(row.text) for row in result]
    assert {span[0] for spans in base_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redacts_voted_spans_and_preserves_non_pii_and_edge_cases(
    spark, rng, classifier
):
    rows = [
        (None, text)
        for text in [
            *REDACTIONS,
            *REDACTIONS,
            *NON_PII_TEXTS,
            *EDGE_CASE_TEXTS,
            prose(rng, 500),
        ]
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    redacted = classifier.redact(docs)
    assert redacted.schema == docs.schema
    assert [row.text for row in redacted.collect()] == [
        REDACTIONS.get(text, text) for _, text in rows
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(redacted))


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(
    spark, classifier
):
    texts = [
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "a@b.org é " * 10_000,
    ]
    redacted = [
        row.text for row in classifier.redact(create_corpus_df(spark, texts)).collect()
    ]
    assert redacted == [*texts[:3], "[EMAIL]", "[EMAIL] é " * 10_000]


def test_labeling_function_that_misses_known_spans_gets_lower_accuracy(spark):
    accuracies = (
        SpanClassifier.fit(create_corpus_df(spark, ["seen at 10.1.2.3"] * 50))
        .models["ip"]
        .accuracies
    )
    assert accuracies["check"] > 0.95 and accuracies["cue"] < 0.6


def test_query_spans_and_checksum_match_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    texts = dict(
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.personal_data(spark, input_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type, _, _ in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert not texts


def test_empty_input_returns_no_rows(spark):
    docs = create_corpus_df(spark, [])
    assert SpanClassifier.fit(docs).find(docs).collect() == []
