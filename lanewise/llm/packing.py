"""Build training batches that minimise padding for a given number of length buckets.

Every sequence in a batch is padded to its bucket's length. Dynamic programming over the corpus's length
histogram finds the bucket lengths that minimise total padding. Each bucket is then split into batches
of as many sequences as fit in the token budget.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.joins import join_lookup, get_shuffle_partitions
from lanewise.llm.texts import Words, chunk_slices, sizes_to_offsets
from lanewise.sources.folders import scratch_tables, materialize

# Columns shared by every sequence DataFrame, in addition to its content column.
SEQUENCE_COLUMNS = ["doc_id", "first_token", "n_tokens"]


def split_word_sequences(docs: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Split each text into sequences of up to ``max_tokens`` words, returning :data:`SEQUENCE_COLUMNS` and ``text``.

    Long texts produce multiple sequences, so no words are lost. Null or blank texts produce none.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                words = Words.of(batch["text"][chunk])
                sequence_counts = -(-words.counts // max_tokens)
                doc_indices = np.repeat(
                    np.arange(len(sequence_counts)), sequence_counts
                )
                starts = (
                    np.arange(len(doc_indices))
                    - sizes_to_offsets(sequence_counts)[doc_indices]
                ) * max_tokens
                lengths = np.minimum(words.counts[doc_indices] - starts, max_tokens)
                texts = words.passages(words.bounds[doc_indices] + starts, lengths)
                columns = [
                    batch["doc_id"][chunk].take(doc_indices),
                    starts,
                    lengths,
                    texts,
                ]
                yield pa.record_batch(columns, [*SEQUENCE_COLUMNS, "text"])

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    return texts.mapInArrow(
        split_partition, "doc_id long, first_token long, n_tokens long, text string"
    )


def split_token_sequences(docs: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Split each document's ``token_ids`` array into sequences, as :func:`split_word_sequences` does for text."""
    encoded = docs.select("doc_id", "token_ids").where(F.array_size("token_ids") > 0)
    starts = F.explode(F.sequence(F.lit(0), F.size("token_ids") - 1, F.lit(max_tokens)))
    token_slice = F.slice("token_ids", F.col("first_token") + 1, max_tokens)
    return encoded.withColumn("first_token", starts).select(
        "doc_id",
        F.col("first_token").cast("long"),
        F.size(token_slice).cast("long").alias("n_tokens"),
        token_slice.alias("token_ids"),
    )


def find_optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` bucket lengths, in ascending order, that minimise total padding.

    ``cost[n]`` is the minimum token count, including padding, for the ``n`` shortest lengths. The optimal
    start of the last bucket is non-decreasing in ``n``, which allows divide-and-conquer optimisation.
    """
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    cumulative_counts = sizes_to_offsets(
        np.array([histogram[length] for length in lengths])
    )
    cost = cumulative_counts * np.array([0, *lengths])
    backpointers = []
    for _ in range(buckets - 1):
        next_cost = np.zeros_like(cost)
        splits = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_split, min(max_split, end - 1) + 1)
                totals = (
                    cost[candidates]
                    + (cumulative_counts[end] - cumulative_counts[candidates])
                    * lengths[end - 1]
                )
                next_cost[end], splits[end] = totals.min(), min_split + totals.argmin()
                stack += [
                    (low, end - 1, min_split, splits[end]),
                    (end + 1, high, splits[end], max_split),
                ]
        cost = next_cost
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return sorted({lengths[end - 1] for end in ends if end})


def pack_batches(
    sequences: DataFrame,
    content_column: str = "text",
    batch_tokens: int = 65536,
    buckets: int = 16,
) -> DataFrame:
    """Assign each sequence to a batch and a slot within it.

    Returns :data:`SEQUENCE_COLUMNS`, ``padded_length``, ``batch_id``, ``slot`` and the content column.

    Batch ids are consecutive from 0. No batch exceeds ``batch_tokens`` including padding, and only the last
    batch of a bucket can be partially filled. Sequences within a bucket are shuffled by hash, which is
    deterministic for a given number of shuffle partitions. Each bucket is ranked in shards with precomputed
    offsets, so even a bucket that holds the entire corpus is distributed across all tasks.

    Duplicate rows and rows without an id are assigned slots like any other. Other columns are dropped.
    Empty input gives empty output.
    """
    if buckets < 1:
        raise ValueError("there must be a bucket")
    sort_key = F.xxhash64(*SEQUENCE_COLUMNS, content_column)
    df = sequences.select(
        *SEQUENCE_COLUMNS,
        F.col(content_column).alias("content"),
        sort_key.alias("order"),
    )
    df = df.withColumn("shard", F.pmod("order", F.lit(get_shuffle_partitions(df))))
    with scratch_tables(df.sparkSession) as materialize_temp:
        counts = materialize_temp(df.groupBy("n_tokens", "shard").count())
        # Group all lengths over the budget into one bin to bound the histogram's size.
        histogram = dict(
            counts.groupBy(F.least("n_tokens", F.lit(batch_tokens + 1)))
            .sum("count")
            .collect()
        )
        if not all(0 < length <= batch_tokens for length in histogram):
            raise ValueError(
                f"every sequence must have from 1 to {batch_tokens} tokens"
            )
        bucket_lengths = find_optimal_buckets(histogram, buckets) or [batch_tokens]
        bucket = F.size(
            F.filter(F.lit(bucket_lengths), lambda length: length < F.col("n_tokens"))
        )
        shard_sizes = counts.groupBy(bucket.alias("bucket"), "shard").agg(
            F.sum("count").alias("size")
        )
        shard_offset = F.sum("size").over(
            Window.partitionBy("bucket").orderBy("shard")
        ) - F.col("size")
        offsets = materialize(
            shard_sizes.select("bucket", "shard", shard_offset.alias("preceding"))
        )

    batch_sizes = [batch_tokens // length for length in bucket_lengths]
    bucket_counts = np.zeros(len(bucket_lengths), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(bucket_lengths, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_id_offsets = sizes_to_offsets(-(-bucket_counts // batch_sizes)).tolist()

    rank_in_shard = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("order", *SEQUENCE_COLUMNS)
    )
    ranked = join_lookup(
        df.withColumn("bucket", bucket).withColumn("in_shard", rank_in_shard),
        offsets,
        ["bucket", "shard"],
    )
    rank = F.col("preceding") + F.col("in_shard") - 1
    batch_size = F.lit(batch_sizes)[F.col("bucket")]
    return ranked.select(
        *SEQUENCE_COLUMNS,
        F.lit(bucket_lengths)[F.col("bucket")].cast("long").alias("padded_length"),
        (
            F.lit(batch_id_offsets)[F.col("bucket")]
            + F.call_function("div", rank, batch_size)
        ).alias("batch_id"),
        (rank % batch_size).alias("slot"),
        F.col("content").alias(content_column),
    )
