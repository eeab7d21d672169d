from __future__ import annotations

import duckdb
import pytest

from lanewise.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, statements.FREQUENT_LINES_SQL),
        (queries.jaccard_join, statements.JACCARD_COMPONENTS_SQL),
        (queries.substring_dedup, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["lines", "shingles", "passages"],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    input_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(input_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(statement)
        result = query(spark, str(input_dir))
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    scored = queries.quality_classifier(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    assert (
        scored.where("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        > 0.97
    )


def test_quality_rules_agree_with_unseen_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assessed = queries.quality_rules(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    assert (
        assessed.where("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.97
    )
