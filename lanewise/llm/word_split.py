"""Vectorized pre-tokenization: split UTF-8 texts into the words that byte-level BPE encodes independently."""

from __future__ import annotations

import sys

import numpy as np
import regex

# A word is a contraction, a run of letters, digits or symbols with an optional leading space, or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]

OTHER, LETTER, NUMBER, BLANK = range(4)


def build_character_class_table() -> np.ndarray:
    """Build a lookup table that maps each code point to one of the pattern's four character classes."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}+",
        NUMBER: r"\p{N}+",
        BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            class_table[match.start() : match.end()] = char_class
    return class_table


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the start offset of each :data:`SPLIT_PATTERN` match in concatenated texts, plus the final end offset."""
    char_classes = class_table.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = class_table[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]

    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    last_whitespace = np.flatnonzero(
        (char_classes == BLANK) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[last_whitespace + 1] = data[last_whitespace] != 0x20
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)
