"""Allow or block pages by URL, using a few site-level rules and a large blocklist of individual URLs.

Joining every page to a list of millions of URLs would shuffle the whole crawl to find a few matches. A
blocked Bloom filter is 1/40 the size of the list and rules out nearly all pages without a shuffle. Only
candidate matches go on to an exact join. The filter is a table, built and probed with built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.expressions import ascii_lower, null_to_empty
from lanewise.llm.joins import with_join_hint, temp_column_name
from lanewise.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|$)"

# A block is one cache line: eight 64-bit words. A URL sets one bit in each word.
WORDS_PER_BLOCK = 8
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK

# Broadcast limit: 64 MB, or 33 million URLs at 16 bits each. Larger filters use a shuffle join.
MAX_BROADCAST_BLOCKS = 2**20


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), URL_PARTS, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and fragment.
    Lowercases the host and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::(?:80|443))?$", ""
    )
    path = F.rtrim(url_path(url), F.lit("/"))
    params = F.split(F.regexp_extract(url, URL_PARTS, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    query = F.concat(
        F.lit("?"),
        F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit("")),
    )
    return F.concat(F.nullif(host, F.lit("")), path, null_to_empty(query))


@dataclass(frozen=True)
class UrlBlocklist:
    """A materialized table of distinct canonical ``urls`` and the non-empty ``blocks`` of its Bloom filter."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, raw_urls: DataFrame, bits_per_url: float = 16) -> UrlBlocklist:
        """Build a blocklist from a raw ``url`` column. At 16 bits per URL, the false positive rate is about 0.1%."""
        urls = materialize(
            raw_urls.select(canonical_url(F.col("url")).alias("url"))
            .dropna()
            .distinct()
        )
        block_count = max(1, math.ceil(urls.count() * bits_per_url / BITS_PER_BLOCK))
        url = F.col("url")
        words = F.array(*map(F.bit_or, _bloom_bits(url))).alias("words")
        return cls(
            urls,
            materialize(
                urls.groupBy(_bloom_block_index(url, block_count).alias("block")).agg(
                    words
                )
            ),
            block_count,
        )

    def screen(self, rows: DataFrame, canonical: Column, name: str) -> DataFrame:
        """Probe the Bloom filter and add the boolean column ``name``. False means the URL is definitely not listed."""
        block_col = temp_column_name()
        words_col = temp_column_name()
        blocks = self.blocks.toDF(block_col, words_col)
        blocks = (
            F.broadcast(blocks)
            if self.block_count <= MAX_BROADCAST_BLOCKS
            else with_join_hint(blocks)
        )
        joined = rows.join(
            blocks,
            _bloom_block_index(canonical, self.block_count) == F.col(block_col),
            "left",
        )
        bit_checks = [
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bloom_bits(canonical))
        ]
        is_candidate = reduce(
            and_, bit_checks, canonical.isNotNull() & F.col(words_col).isNotNull()
        )
        return joined.withColumn(name, is_candidate).drop(block_col, words_col)

    def mark(self, rows: DataFrame, canonical: Column, name: str) -> DataFrame:
        """Flag blocklisted URLs in the boolean column ``name``. Only Bloom filter candidates are shuffled."""
        screened = self.screen(rows, canonical, name)
        match_col = temp_column_name()
        blocked_urls = with_join_hint(self.urls.toDF(match_col))
        candidates = screened.where(F.col(name)).join(
            blocked_urls, canonical == F.col(match_col), "left"
        )
        return screened.where(~F.col(name)).union(
            candidates.withColumn(name, F.col(match_col).isNotNull()).drop(match_col)
        )


def classify_urls(
    pages: DataFrame, blocklist: UrlBlocklist, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` columns derived from ``url``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and
    the page is blocked only if it is on the blocklist. A URL that is null or has no ``://`` gets an empty
    host and path and is allowed. Duplicate rows get the same verdict, and empty input gives empty output.
    """
    url = F.col("url")
    parsed = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    flagged = blocklist.mark(parsed, F.col("canonical_url"), "listed")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return flagged.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, rule.name) for cond, rule in rule_conditions),
                F.lit(None).cast("string"),
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in rule_conditions),
                blocklist_verdict,
            ),
        }
    )


def _bloom_block_index(canonical: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(canonical), F.lit(block_count))


def _bloom_bits(canonical: Column) -> list[Column]:
    """Return a single-bit mask for each word in a block, each positioned by six bits of a second hash."""
    hashed = F.xxhash64(F.lit(1), canonical)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    ]
    return [F.call_function("shiftleft", one, position) for position in positions]
