"""Small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\v\f\r\n ",
    "one",
    "Two WORDS",
    "two words",
    "ÄÖ äö İ ß\u00a0not\u2003blank \x1f\x00 🙂🙂 中文",
    "line\r\nline\r\n\r\nLINE ",
    "x" * 5000,
]

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "line",
    "count",
    "edits",
    "checksum",
    "size",
    "id",
    "root",
    "part",
    "start",
    "row",
    "x",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    """Generate sentences of random words mixed with English stop words."""
    words = [
        rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else w
        for w in generate_random_words(rng, count)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(rng: random.Random, count: int) -> str:
    """Generate one of four kinds of low-quality text."""
    words = generate_random_words(rng, count)
    variants = [
        " | ".join(words),
        " ".join(word + rng.choice("#$%&") * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join([words[0]] * count),
    ]
    return rng.choice(variants)


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def get_min_reachable_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
