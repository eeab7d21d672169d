from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from lanewise.llm.line_dedup import LineIndex, drop_frequent_lines, hash_document_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus_df,
    create_documents_df,
    get_executed_plan,
    with_clashing_columns,
)


def brute_force_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for _, text in rows]
    doc_frequencies = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for (doc_id, text), lines in zip(rows, doc_lines, strict=True):
        retained_lines = [
            line for line in lines if doc_frequencies[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_brute_force_on_edge_cases(spark, rng, spread_out):
    lines = [
        "Menu",
        " menu\t",
        "MENÜ",
        "menü",
        "",
        "  ",
        "\u00a0menu",
        *(f"line {n}" for n in range(60)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(40)]
    long_text = "\n".join(f"menu\nown {n}" for n in range(30_000))
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_text]),
        (None, "menu\nno id"),
        (0, texts[0]),
        (0, "other\nmenu"),
    ]
    cleaned = drop_frequent_lines(
        with_clashing_columns(create_documents_df(spark, rows)), min_documents=3
    )
    assert cleaned.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]
    result = cleaned.collect()
    assert Counter((*row[:2], *row[-2:]) for row in result) == Counter(
        brute_force_dedup(rows, 3)
    )
    assert {value for row in result for value in row[2:-2]} == {"own"}


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(create_corpus_df(spark, []), batches=1).collect() == []


def test_counts_are_compacted_with_their_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "index"), fan_in=2)
    assert index.frequent(2).isEmpty()
    for batch in "abcd":
        index.add(
            batch,
            hash_document_lines(
                create_corpus_df(spark, ["always", f"always\nonly {batch}"])
            ),
        )
    assert [len(runs) for runs in index.state.levels] == [0, 0, 1]
    frequent_line_hash = xxhash.xxh3_128_digest(b"always")
    assert (
        index.frequent(8).collect() == [(frequent_line_hash,)]
        and index.frequent(9).isEmpty()
    )
    assert spark.read.parquet(*index.frequent(8).inputFiles()).collect() == [
        (frequent_line_hash, 7)
    ]


def test_index_compacts_reopens_and_adds_batches_idempotently(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    for batch in ["a", "b", "b", "c"]:
        index = LineIndex(spark, index_dir, fan_in=2)
        index.add(
            batch,
            hash_document_lines(
                create_corpus_df(
                    spark, [f"always\nonly {batch}\nonly {batch}", f"only {batch}"]
                )
            ),
        )
    assert [len(runs) for runs in index.state.levels] == [1, 1]
    assert (
        spark.read.parquet(
            *(f"{index_dir}/{runs[0]}" for runs in index.state.levels)
        ).count()
        == 4
    )
    assert [row.line for row in index.frequent(3).collect()] == [
        xxhash.xxh3_128_digest(b"always")
    ]
    assert index.frequent(4).isEmpty()
    with index._table(index.state.levels[1][0]) as run_table:
        batch = (
            hash_document_lines(create_corpus_df(spark, ["new"]))
            .groupBy("line")
            .count()
        )
        plan = get_executed_plan(
            batch.join(spark.table(run_table).hint("merge"), "line", "left_anti")
        )
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    with pytest.raises(ValueError):
        index.frequent(1)
