from __future__ import annotations

import os
import struct

import duckdb
import pyarrow as pa
import pytest
import tiktoken

from lanewise.llm import byte_bpe
from lanewise.llm.byte_bpe import (
    Codec,
    Vocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from lanewise.llm.texts import as_lists
from lanewise.llm.word_split import SPLIT_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    generate_random_words,
    prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {
        row["spelling"].encode("latin-1"): row["id"]
        for row in vocabulary.spellings.to_pylist()
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_on_edge_cases(
    rng, vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(byte_bpe, "TOKENS_PER_DECODE", 10_000)
    fragments = [
        *"  \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u3000\u200b\x00'.-1²é中🙂\u0301"
    ]
    fragments += ["'s", "'ll", "'r", "e", "l", "the", "<|endoftext|>"]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    long_runs = [
        piece * count
        for piece in ["a", "ab", "=", " ", "\n", "0", "中"]
        for count in [85, 255, 256, 257, 3001]
    ]
    long_runs.append("".join(generate_random_words(rng, 3000)))
    unicode_texts = [
        "".join(chr(rng.randrange(0xD800)) for _ in range(8)) for _ in range(2000)
    ]
    with duckdb.connect() as connection:
        codec = Codec(vocabulary, connection)
        for texts in [
            EDGE_CASE_TEXTS,
            mixed_texts,
            long_runs,
            unicode_texts,
            [None],
            ["'", "s", " ", "l"],
        ]:
            ids, offsets = codec.encode(pa.array(texts, pa.string()))
            assert as_lists(ids, offsets).to_pylist() == list(map(library_ids, texts))
            assert codec.decode(ids, offsets).to_pylist() == [
                (text or "").encode() for text in texts
            ]


def test_encode_decode_round_trips_edge_case_rows(spark, rng, vocabulary, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(rng, 500) * 400]),
        (None, "no id"),
        (5, "one"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    two_step_rows = decode_tokens(
        encode_texts(docs_df, vocabulary), vocabulary
    ).collect()
    fused_rows = encode_and_decode(docs_df, vocabulary).collect()
    for (_, text), two_step_row, fused_row in zip(
        rows, two_step_rows, fused_rows, strict=True
    ):
        assert two_step_row.token_ids == library_ids(text)
        assert fused_row.packed_ids == struct.pack(
            f"<{len(two_step_row.token_ids)}I", *two_step_row.token_ids
        )
        assert two_step_row.decoded == fused_row.decoded == (text or "").encode()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [([64],), ([64, 10**6],), ([None],), ([],), (None,)], "token_ids array<int>"
    )
    decoded_df = decode_tokens(token_ids_df.coalesce(1), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [b"a", None, None, b"", b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_and_decode(create_corpus_df(spark, []), vocabulary).collect() == []
