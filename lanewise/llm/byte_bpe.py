"""Encode and decode text with a byte-level BPE vocabulary.

Spark distributes the texts, and each partition opens an in-memory DuckDB database. A recursive query applies
BPE merges to many words at once, and an ordered aggregate decodes tokens. Encoded words are cached per
partition to avoid repeated merges. No shuffle is needed, and failed tasks can simply be retried.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.joins import with_struct_fields
from lanewise.llm.texts import (
    as_lists,
    chunk_slices,
    unflatten_texts,
    flatten_texts,
    sizes_to_offsets,
    map_column_partitions,
)
from lanewise.llm.word_split import build_character_class_table, word_offsets

# Limit the vocabulary file size because the vocabulary is broadcast.
MAX_VOCABULARY_BYTES = 32 * 2**20

# Per-task chunk sizes for merging and decoding, and the size limit of the encoded-word cache.
BYTES_PER_MERGE = 2**18
TOKENS_PER_DECODE = 2**18
REMEMBERED_WORDS = 400_000

# The query runs one iteration per merge of its longest word, so words over this length use a heap instead.
MAX_SQL_WORD_LENGTH = 256

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each row is one token of a word, with its byte range [start, stop) and the next token's id. Each iteration
# merges one pair per word. The pair's right row becomes the merged token, since it already has the correct next_id.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, is_final) AS (
    SELECT word, start, start + 1, id, next_id, false FROM letters
    UNION ALL
    SELECT tokens.word,
           CASE WHEN tokens.start = pair.stop THEN pair.start ELSE tokens.start END,
           tokens.stop,
           CASE WHEN tokens.start = pair.stop THEN pair.rank ELSE tokens.id END,
           CASE WHEN tokens.stop = pair.start THEN pair.rank ELSE tokens.next_id END,
           pair.word IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (best >> 32)::INT AS rank, (best >> 16 & 65535)::INT AS start, (best & 65535)::INT AS stop
        FROM (
            SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS best
            FROM tokens JOIN merges USING (id, next_id)
            GROUP BY word
        )
    ) AS pair USING (word)
    WHERE NOT is_final AND tokens.start IS DISTINCT FROM pair.start
)
SELECT word, id FROM tokens WHERE is_final ORDER BY word, start
"""

# Token bytes are stored as Latin-1 strings because a token may not be valid UTF-8.
DECODE_SQL = """
SELECT text, string_agg(spelling, '' ORDER BY position), count(spelling) = count(*)
FROM encoded LEFT JOIN spellings USING (id)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token strings (``spellings``), pair merge rules (``merges``) and each byte's token id."""

    spellings: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray

    @classmethod
    def of_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks, which also serve as ids. All 256 single bytes must be tokens."""
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        ids = pa.array(ranks.values(), pa.int32())
        return cls(
            pa.table(
                {"id": ids, "spelling": [token.decode("latin-1") for token in ranks]}
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["id", "next_id", "rank"],
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        )

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Vocabulary:
        """Load a local file of Base64 tokens and ranks. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


class Codec:
    """Per-partition BPE encoder and decoder, with a DuckDB connection and a cache of encoded words."""

    def __init__(
        self, vocabulary: Vocabulary, connection: duckdb.DuckDBPyConnection
    ) -> None:
        self._vocabulary = vocabulary
        self._database = connection
        connection.from_arrow(vocabulary.merges).create("merges")
        connection.from_arrow(vocabulary.spellings).create("spellings")
        self._kinds = build_character_class_table()
        self._known: dict[bytes, bytes] = {}
        self._pair_ranks: dict[tuple[int, int], int] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = flatten_texts(texts)
        word_boundaries = word_offsets(data, offsets, self._kinds)
        words = unflatten_texts(data, word_boundaries).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        packed, byte_offsets = flatten_texts(encoded.take(words.indices))
        return (
            packed.view(TOKEN_ID_DTYPE),
            byte_offsets[np.searchsorted(word_boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each text to bytes, returning null for any text with an out-of-vocabulary id."""
        text_indices = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        parts_by_text: list[list[bytes | None]] = [[] for _ in offsets[1:]]
        for start in range(0, len(ids), TOKENS_PER_DECODE):
            chunk = slice(start, start + TOKENS_PER_DECODE)
            positions = np.arange(len(ids[chunk]), dtype=np.int32)
            encoded = pa.table(
                {"text": text_indices[chunk], "position": positions, "id": ids[chunk]}
            )
            self._database.register("encoded", encoded)
            for text_index, decoded, is_valid in self._database.execute(
                DECODE_SQL
            ).fetchall():
                parts_by_text[text_index].append(
                    decoded.encode("latin-1") if is_valid else None
                )
        return pa.array(
            [None if None in parts else b"".join(parts) for parts in parts_by_text],
            pa.binary(),
        )

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        cache = self._known
        uncached_words = [word for word in words if word not in cache]
        short_words = [
            word for word in uncached_words if len(word) <= MAX_SQL_WORD_LENGTH
        ]
        short_words_array = pa.array(short_words, pa.large_binary())
        for chunk in chunk_slices(short_words_array, BYTES_PER_MERGE):
            cache.update(
                zip(
                    short_words[chunk],
                    self._merge(short_words_array[chunk]),
                    strict=True,
                )
            )
        cache.update(
            {
                word: self._merge_long(word)
                for word in uncached_words
                if len(word) > MAX_SQL_WORD_LENGTH
            }
        )
        return list(map(cache.get, words))

    def _merge(self, words: pa.Array) -> Sequence[bytes]:
        data, offsets = flatten_texts(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        ids = self._vocabulary.byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        starts = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        self._database.register(
            "letters",
            pa.table(
                {"word": word_indices, "start": starts, "id": ids, "next_id": next_ids}
            ),
        )
        merged = self._database.execute(MERGE_WORDS_SQL).fetchnumpy()
        byte_offsets = (
            sizes_to_offsets(np.bincount(merged["word"])) * TOKEN_ID_DTYPE.itemsize
        )
        return unflatten_texts(
            merged["id"].astype(TOKEN_ID_DTYPE).view(np.uint8), byte_offsets
        ).to_numpy(zero_copy_only=False)

    def _merge_long(self, word: bytes) -> bytes:
        """Apply the same merges in the same order as the SQL query, using a heap for O(n log n) instead of O(n^2)."""
        if not self._pair_ranks:
            left_ids, right_ids, ranks = self._vocabulary.merges.to_pydict().values()
            self._pair_ranks = dict(
                zip(zip(left_ids, right_ids, strict=True), ranks, strict=True)
            )
        ids = [*self._vocabulary.byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = []

        def get_pair_rank(start: int) -> int | None:
            return self._pair_ranks.get((ids[start], ids[next_pos[start]]))

        def push_candidates(*starts: int) -> None:
            for start in starts:
                if (rank := get_pair_rank(start)) is not None:
                    heapq.heappush(heap, (rank, start))

        push_candidates(*range(len(word)))
        while heap:
            rank, start = heapq.heappop(heap)
            if rank == get_pair_rank(start):
                right = next_pos[start]
                ids[start], ids[right] = rank, None
                next_pos[start], prev_pos[next_pos[right]] = next_pos[right], start
                push_candidates(prev_pos[start], start)
        return np.array(
            [token for token in ids if token is not None], TOKEN_ID_DTYPE
        ).tobytes()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full ``text``, without special tokens.

    Null or empty text produces no tokens. Rows are encoded independently, regardless of their other
    columns, and an empty input returns an empty DataFrame.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        return as_lists(ids.astype(np.int32), offsets)

    return docs.withColumn(
        "token_ids", _apply_codec(docs, vocabulary, encode_batch, "array<int>", "text")
    )


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    def decode_batch(codec: Codec, token_lists: pa.Array) -> pa.Array:
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        return codec.decode(
            token_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(lengths)
        )

    return docs.withColumn(
        "decoded", _apply_codec(docs, vocabulary, decode_batch, "binary", "token_ids")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one pass, for round-trip validation of a corpus.

    Adds ``decoded`` and ``packed_ids``. The ids are little-endian uint32, the format that training jobs memory-map.
    """

    def round_trip_batch(codec: Codec, texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        packed = unflatten_texts(
            ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())
        decoded = codec.decode(ids.astype(np.int32), offsets)
        return pa.StructArray.from_arrays([packed, decoded], ["packed_ids", "decoded"])

    return with_struct_fields(
        docs,
        _apply_codec(
            docs,
            vocabulary,
            round_trip_batch,
            "packed_ids binary, decoded binary",
            "text",
        ),
    )


def _apply_codec(
    docs: DataFrame,
    vocabulary: Vocabulary,
    batch_fn: Callable,
    return_type: str,
    column: str,
) -> Column:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as connection:
            codec = Codec(Vocabulary(**broadcast_vocabulary.value), connection)
            yield from (batch_fn(codec, batch) for batch in batches)

    return map_column_partitions(process_partition, return_type, F.col(column))
