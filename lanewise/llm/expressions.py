"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters, for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer inlines a named column wherever it is referenced. Inside a higher-order array function it
    would then be re-evaluated for each element, which is quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 when both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array.

    Spark has no scan function, and a fold that appends copies its array at each step. Precomputing sums
    for blocks of about sqrt(n) elements keeps the cost manageable for long arrays.
    """

    def sum_slice(values: Column, start: Column | int, length: Column) -> Column:
        return F.aggregate(
            F.slice(values, start + 1, length), F.lit(0), lambda acc, value: acc + value
        )

    def scan_in_blocks(values: Column, block_size: Column) -> Column:
        def prefix_sum_at(block_sums: Column, index: Column) -> Column:
            offset = index % block_size
            return sum_slice(
                block_sums, 0, (index / block_size).cast("int")
            ) + sum_slice(values, index - offset, offset + 1)

        block_sums_expr = F.transform(
            F.sequence(F.lit(0), F.size(values) - 1, block_size),
            lambda start: sum_slice(values, start, block_size),
        )
        return let(
            block_sums_expr,
            lambda block_sums: F.transform(
                values, lambda _, index: prefix_sum_at(block_sums, index)
            ),
        )

    return let(
        numbers,
        lambda values: scan_in_blocks(
            values, F.ceil(F.sqrt(F.size(values))).cast("int")
        ),
    )
