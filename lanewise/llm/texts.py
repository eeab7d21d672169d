"""Vectorized text processing within a task: size-bounded chunking, word tokenization and word hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size. A longer text starts a new chunk and is never split.
CHUNK_BYTES = 2**20
ARROW_BATCH_BYTES = 4 * CHUNK_BYTES

# Words up to this length use a vectorized hash, eight bytes at a time. Longer words are hashed individually.
SHORT_WORD_BYTES = 40
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches that the session sends to Python to a few chunks each.

    By default a batch holds up to 64 MB. The JVM and Python each keep several off-heap copies and do not
    release that memory afterwards. The batch size does not affect results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def runs(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal rows."""
    return [
        slice(start, stop)
        for start, stop in pairwise([*run_starts(*columns).tolist(), len(columns[0])])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at zero and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split an array of texts or lists into chunks of about ``chunk_size`` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    return runs(np.cumsum(sizes + 1, dtype=np.int64) // chunk_size)


def map_column_partitions(
    transform: Callable[[Iterator], Iterator[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``transform`` to each partition's chunks (see :func:`chunk_slices`). It must yield one array per chunk."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            batch[chunk] for batch in batches for chunk in chunk_slices(batch)
        )

    return F.arrow_udf(transform_batches, return_type)(column)


def map_column_chunks(
    function: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply a stateless function to each chunk of a column using :func:`map_column_partitions`."""
    return map_column_partitions(
        lambda arrays: map(function, arrays), return_type, column
    )


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the :func:`chunk_slices` of their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yields each batch with its group slices."""

    def concat_and_group(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[slice]]:
        batch = pa.concat_batches(parts) if len(parts) > 1 else parts[0]
        return batch, runs(batch[key].to_numpy())

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield concat_and_group([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield concat_and_group(pending)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an array of texts and the byte offsets that delimit them."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets, reversing :func:`flatten_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A chunk of texts split into words on ASCII whitespace (space, and tab through carriage return).

    Word ``n`` is ``data[starts[n]:stops[n]]``. Text ``t`` spans the words from ``bounds[t]`` up to
    ``bounds[t + 1]``, and the bytes from ``offsets[t]`` up to the line feed separator before ``offsets[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        data, offsets = flatten_texts(
            pc.binary_join_element_wise(as_bytes(texts), empty, line_feed)
        )
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2].copy()
        return cls(data, offsets, starts, stops, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * GOLDEN_GAMMA
            ^ uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - offset
            block = (
                uint64_view[self.starts[pending_idx] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ block)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.stops[word_idx]]
            )
        return hashes

    def passages(self, first_word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Extract the passages of ``counts`` words starting at ``first_word_idx``. Each count must be at least 1."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[first_word_idx].tolist(),
            self.stops[first_word_idx + counts - 1].tolist(),
            strict=True,
        )
        return pa.array([data[start:stop] for start, stop in spans], pa.binary()).view(
            pa.string()
        )
