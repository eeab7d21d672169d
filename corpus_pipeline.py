"""Prepare training batches from raw documents: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns and recompute
``n_chars`` if present. See each stage's operator for how it handles null or blank text, missing or
duplicate ids, and empty tables.

To run as a resumable job: ``spark-submit corpus_pipeline.py --input DIR --output DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.expressions import WHITESPACE_CHARS
from lanewise.llm.jaccard_join import drop_near_duplicates
from lanewise.llm.joins import temp_column_name
from lanewise.llm.line_dedup import drop_frequent_lines
from lanewise.llm.packing import pack_batches, split_word_sequences
from lanewise.llm.personal_data import SpanClassifier
from lanewise.llm.quality_classifier import fit_classifier
from lanewise.llm.queries import read_table, read_training_labels
from lanewise.llm.texts import limit_arrow_batch_size
from lanewise.session import build_session
from lanewise.sources.folders import Folder, scratch_tables, materialize

# Marker file in the output folder that records which input its checkpoints were built from.
INPUT_MARKER_FILE = "input.txt"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the input folder's labels."""
    limit_arrow_batch_size(spark)
    return fit_classifier(docs, read_training_labels(spark, sf_dir)).filter(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left blank as a result."""
    limit_arrow_batch_size(spark)
    prefix = temp_column_name()
    cleaned_df = drop_frequent_lines(docs, min_documents=10, prefix=prefix)
    filtered_df = cleaned_df.where(
        (F.col(f"{prefix}n_dropped") == 0)
        | F.col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return _recompute_n_chars(
        filtered_df.drop(f"{prefix}n_lines", f"{prefix}n_dropped")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder for its type. No documents are dropped."""
    return _recompute_n_chars(SpanClassifier.fit(docs).redact(docs))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences and pack them into training batches."""
    limit_arrow_batch_size(spark)
    return pack_batches(split_word_sequences(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", keep_one_of_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input folder's ``documents`` table, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materializer:
        for _, stage in cleaning_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run the same stages as :func:`run`, checkpointing each under its name in ``output_dir``.

    A stage's folder appears only once it is complete, and a rerun resumes after the last completed stage.
    The input must therefore not change between runs. An output folder built from another input is rejected.
    """
    output = Folder(spark, output_dir)
    docs = read_table(spark, input_dir, "documents")
    if not output.has(INPUT_MARKER_FILE):
        output.publish_text(INPUT_MARKER_FILE, input_dir)
    if (recorded_input_dir := output.read_text(INPUT_MARKER_FILE)) != input_dir:
        raise ValueError(f"{output_dir} holds the stages of {recorded_input_dir}")
    for name, stage in STAGES:
        if not output.has(name):
            with output.temporary_child(temp_name := temp_column_name()) as path:
                stage(spark, docs, input_dir).write.parquet(path)
                output.move(temp_name, name)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder that gets a sub-folder for each stage",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run_with_checkpoints(spark, args.input, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
