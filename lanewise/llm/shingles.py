"""Word shingle sets and a lossless prefilter for documents that cannot match any other document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from lanewise.llm.joins import estimate_corpus_bytes, get_shuffle_partitions
from lanewise.llm.texts import (
    GOLDEN_GAMMA,
    Words,
    as_lists,
    map_column_chunks,
    mix64,
    sizes_to_offsets,
    run_starts,
    iter_text_chunks,
    rebatch_by_key,
)

# Shuffling postings as arrays is much cheaper than one row per posting. A task buffers about this many.
POSTINGS_PER_FLUSH = 2**19
BUCKETS_PER_PARTITION = 8
POSTINGS_SCHEMA = (
    "bucket long, shingle array<long>, doc_id array<long>, size array<int>"
)
UNIQUE_COUNTS_SCHEMA = (
    "bucket long, doc_id array<long>, size array<int>, private array<int>"
)

# Buckets are aggregated in memory, so use at least one per this many corpus bytes, regardless of partition count.
CORPUS_BYTES_PER_BUCKET = 16 * 2**20

# The prefilter samples this multiple of the fraction of shingles that can be unshared in a matching document.
WITNESS_FACTOR = 2

SKETCH_WORDS = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    A shingle is ``width`` ASCII-lowercased words. A shorter text yields one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = words.counts
    pad_offsets = np.arange(len(texts)) * (width - 1)
    # Zero-pad each text so that a short text still fills one shingle.
    length = len(words.starts) + len(texts) * (width - 1)
    padded_hashes = np.zeros(length + width, np.uint64)
    padded_hashes[
        np.arange(len(words.starts)) + np.repeat(pad_offsets, word_counts)
    ] = words.hashes()
    rolling_hashes = padded_hashes[:length]
    for step in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded_hashes[step : length + step]
        )

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    offsets = sizes_to_offsets(sizes)
    shifts = np.repeat(words.bounds[:-1] + pad_offsets - offsets[:-1], sizes)
    shingles = mix64(rolling_hashes[np.arange(offsets[-1]) + shifts]).view(np.int64)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    distinct_idx = run_starts(shingles, np.repeat(np.arange(len(texts)), sizes))
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def shingle_set(text: Column, width: int) -> Column:
    """Return the :func:`shingle_sets` of a text column as an array column."""
    return map_column_chunks(
        lambda texts: as_lists(*shingle_sets(texts, width)), "array<long>", text
    )


def parity_sketch(shingles: Column) -> Column:
    """Build a bitmap of :data:`SKETCH_WORDS` longs per set, where each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two sketches is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo 2017, "Bitmap filter").
    """

    def build_sketches(sets: pa.Array) -> pa.Array:
        n_bits = 64 * SKETCH_WORDS
        set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        bitmap = np.zeros(len(sets) * n_bits, np.uint8)
        np.bitwise_xor.at(
            bitmap, set_idx * n_bits + sets.flatten().to_numpy() % n_bits, np.uint8(1)
        )
        return as_lists(
            np.packbits(bitmap).view(np.int64), np.arange(len(sets) + 1) * SKETCH_WORDS
        )

    return map_column_chunks(build_sketches, "array<long>", shingles)


def min_overlap(size, threshold: Fraction):
    """Return the minimum number of shingles a set of this size must share with another to meet the threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def choose_bucket_counts(docs: DataFrame) -> tuple[int, int]:
    """Return the number of shingle buckets and document buckets for :func:`find_unmatchable_docs`."""
    n_partitions = get_shuffle_partitions(docs)
    min_buckets = -(-estimate_corpus_bytes(docs) // CORPUS_BYTES_PER_BUCKET)
    return max(BUCKETS_PER_PARTITION * n_partitions, min_buckets), max(
        2 * n_partitions, min_buckets
    )


def find_unmatchable_docs(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` and set ``size`` of documents that provably have no match. Ids must be unique.

    Shingles unique to one document come first in frequency order. If a document has more of them than the
    threshold allows, its prefix cannot match any other, which is true of most documents. One hash range
    usually contains enough unique shingles to prove this, so only that range is counted across all documents.
    Documents not proven unmatchable are left to the join, so no match is lost.
    """
    n_shingle_buckets, n_doc_buckets = choose_bucket_counts(docs)
    max_sampled_hash = (
        int(min(WITNESS_FACTOR * (1 - threshold) + Fraction(1, 50), 1) * (2**64 - 1))
        - 2**63
    )

    def sample_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in iter_text_chunks(batches):
            shingles, offsets = shingle_sets(batch["text"], width)
            sampled_idx = np.flatnonzero(shingles <= max_sampled_hash)
            sample_counts = np.diff(np.searchsorted(sampled_idx, offsets))
            sizes = np.diff(offsets).astype(np.int32)
            yield [
                shingles[sampled_idx],
                np.repeat(batch["doc_id"].to_numpy(), sample_counts),
                np.repeat(sizes, sample_counts),
            ]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket postings by shingle. Shingles shared within a flush are emitted once, with size 0, to avoid hot keys."""
        for shingles, ids, sizes in _coalesce_batches(sample_postings(batches)):
            distinct_idx, is_unique = _find_distinct_positions(shingles)
            sizes[distinct_idx[~is_unique]] = 0
            distinct_idx.sort()
            buckets = shingles[distinct_idx] % n_shingle_buckets
            yield _pack_buckets(
                buckets,
                shingle=shingles[distinct_idx],
                doc_id=ids[distinct_idx],
                size=sizes[distinct_idx],
            )

    def find_unique_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch, buckets in rebatch_by_key(batches, "bucket"):
            for bucket in buckets:
                shingles, ids, sizes = _unpack_buckets(batch[bucket])
                distinct_idx, is_unique = _find_distinct_positions(shingles)
                unique_idx = distinct_idx[is_unique & (sizes[distinct_idx] > 0)]
                yield [
                    ids[unique_idx],
                    sizes[unique_idx],
                    np.ones(len(unique_idx), np.int32),
                ]

    def count_unique_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in _coalesce_batches(find_unique_postings(batches)):
            ids, sizes, counts = _sum_counts_by_id(*postings)
            buckets = mix64(ids.view(np.uint64)).view(np.int64) % n_doc_buckets
            yield _pack_buckets(buckets, doc_id=ids, size=sizes, private=counts)

    def select_unmatchable(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, buckets in rebatch_by_key(batches, "bucket"):
            for bucket in buckets:
                ids, sizes, counts = _sum_counts_by_id(*_unpack_buckets(batch[bucket]))
                is_unmatchable = sizes - counts < min_overlap(
                    sizes.astype(np.int64), threshold
                )
                yield pa.record_batch(
                    {"doc_id": ids[is_unmatchable], "size": sizes[is_unmatchable]}
                )

    def partition_by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket")

    counts_df = partition_by_bucket(
        docs.mapInArrow(emit_postings, POSTINGS_SCHEMA)
    ).mapInArrow(count_unique_shingles, UNIQUE_COUNTS_SCHEMA)
    return partition_by_bucket(counts_df).mapInArrow(
        select_unmatchable, "doc_id long, size int"
    )


def _find_distinct_positions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value and a mask of the values that occur exactly once."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    return order[starts], np.diff(starts, append=len(values)) == 1


def _sum_counts_by_id(
    ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(ids)
    starts = run_starts(ids[order])
    return (
        ids[order[starts]],
        sizes[order[starts]],
        np.add.reduceat(counts[order], starts, dtype=np.int32),
    )


def _coalesce_batches(
    batches: Iterable[list[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small column batches into batches of about :data:`POSTINGS_PER_FLUSH` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch[0])
        if n_rows >= POSTINGS_PER_FLUSH:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, n_rows = [], 0
    if n_rows:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into an array."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    starts = run_starts(buckets[order])
    arrays = {
        name: as_lists(column[order], np.append(starts, len(order)))
        for name, column in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **arrays})


def _unpack_buckets(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten the array columns produced by :func:`_pack_buckets`."""
    return [column.flatten().to_numpy() for column in rows.columns[1:]]
