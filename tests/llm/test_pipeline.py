from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    junk,
    prose,
    with_clashing_columns,
    split_words,
)


def write_input(spark, input_dir, rows, labels):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "0L AS n_chars"
    )
    with_clashing_columns(docs).selectExpr("*", "'own' AS n_lines").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )


def test_pipeline_output_reflects_every_stage(spark, rng, tmp_path):
    texts = [
        (junk if doc_id % 4 == 0 else prose)(rng, rng.randint(150, 400))
        for doc_id in range(160)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)]
    expected = {doc_id: text for doc_id, text in enumerate(texts) if doc_id % 4}
    for doc_id in range(1, 60, 4):
        texts[doc_id] += "\nAll rights reserved."
    # Synthetic email address.
    texts[2], expected[2] = (
        f"{texts[2]} Ask kim@example.org now.",
        f"{texts[2]} Ask [EMAIL] now.",
    )
    rows = [
        *enumerate(texts),
        (200, texts[3]),
        (201, texts[6] + " The end."),
        (7, texts[7]),
    ]
    write_input(
        spark,
        tmp_path,
        [*rows, *enumerate(EDGE_CASE_TEXTS, 1000), (None, prose(rng, 200))],
        labels,
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        cleaned = docs
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert cleaned.where("n_chars != length(text) OR n_lines != 'own'").isEmpty()
    packed = sorted(
        (row.doc_id, split_words(row.text))
        for row in docs.where("doc_id < 1000").collect()
    )
    assert packed == [(doc_id, split_words(text)) for doc_id, text in expected.items()]


def test_failed_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def make_stage(text_expr):
        return lambda _, docs, __: docs.selectExpr("doc_id", f"{text_expr} AS text")

    write_input(spark, tmp_path, [(1, "one")], [])
    output_dir = tmp_path / "output"
    failing_stage = make_stage("string(raise_error('stopped'))")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_stage("upper(text)")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(output_dir))
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_stage("reverse(text)"))],
    )
    assert corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), str(output_dir)
    ).collect() == [(1, "ENO")]
    write_input(spark, tmp_path / "other", [], [])
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "other"), str(output_dir)
        )


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    write_input(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
