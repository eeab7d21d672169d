"""Corpus operators as ``(spark, input_dir) -> DataFrame`` queries over whole tables in the input directory.

The queries report on every row. They return the SHA-256 of edited text, which is enough to compare
two runs. Call the operators directly to get the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.byte_bpe import TOKEN_ID_DTYPE, Vocabulary, encode_and_decode
from lanewise.llm.embedding_dedup import NNDescentConfig, find_embedding_duplicates
from lanewise.llm.expressions import WHITESPACE_CHARS, let, null_to_empty
from lanewise.llm.jaccard_join import jaccard_components
from lanewise.llm.line_dedup import drop_frequent_lines
from lanewise.llm.packing import pack_batches, split_word_sequences
from lanewise.llm.personal_data import SpanClassifier
from lanewise.llm.personal_kinds import BASE_KINDS
from lanewise.llm.quality_classifier import fit_classifier
from lanewise.llm.quality_rules import assess_quality
from lanewise.llm.substring_dedup import drop_repeated_passages


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").where(~is_held_out())


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return per-document line counts and text digests."""
    cleaned_df = drop_frequent_lines(
        read_table(spark, input_dir, "documents"), min_documents=10
    )
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's well-formed PII by kind and list all detected spans as ``kind:start:stop``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    def summarize_spans(spans: Column) -> Column:
        base_spans = F.filter(spans, lambda span: span.is_base)
        counts = [
            (F.size(base_spans) - F.size(F.array_remove(base_spans.kind, kind))).cast(
                "long"
            )
            for kind in BASE_KINDS
        ]
        count_cols = [
            count.alias(f"n_{kind}")
            for kind, count in zip(BASE_KINDS, counts, strict=True)
        ]
        return F.struct(
            *count_cols,
            F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
            format_spans(spans).alias("spans"),
        )

    docs = read_table(spark, input_dir, "documents")
    spans_df = SpanClassifier.fit(docs).find(docs)
    return spans_df.select(
        "doc_id", let(F.col("spans"), summarize_spans).alias("summary")
    ).select("doc_id", "summary.*")


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rules."""
    scored_df, _ = assess_quality(read_table(spark, input_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability", "objections"
    )


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard_components(
        read_table(spark, input_dir, "documents"), width=3, threshold=0.9
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop 50-word passages found in an earlier document and return word counts and a digest of the remaining words."""
    cleaned_df = drop_repeated_passages(
        read_table(spark, input_dir, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(
            null_to_empty("text"),
            rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]++|(?<! ))",
            " ",
        )
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def length_bucket_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 words and pack them into batches of 65,536 words."""
    return pack_batches(split_word_sequences(read_table(spark, input_dir, "documents")))


def quality_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, input_dir, "documents")
    scored_df = fit_classifier(docs, read_training_labels(spark, input_dir)).score(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def byte_bpe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized_df = encode_and_decode(
        read_table(spark, input_dir, "documents"), Vocabulary.load()
    )
    return tokenized_df.select(
        "doc_id",
        (F.length("packed_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity threshold of 0.95, with the audited recall."""
    grouped_df, recall = find_embedding_duplicates(
        read_table(spark, input_dir, "embeddings"), NNDescentConfig(threshold=0.95)
    )
    return grouped_df.withColumn("audited_recall", F.lit(recall).cast("double"))
