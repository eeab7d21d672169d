"""Join a large DataFrame to a materialized table, choosing the strategy by file size to limit memory use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.sizes import estimate_size_bytes, is_small, hint_shuffle_join

# Text edits are keyed by document id and text checksum, so each row gets its own edits even if its
# id is null or shared with a different text.
ROW_KEY = ["doc_id", "checksum"]

# Maximum on-disk size of the build side per partition, because a hash join cannot spill.
HASHED_PARTITION_BYTES = 32 * 2**20

# Spark's default size estimate for a source of unknown size.
UNKNOWN_BYTES = 2**63 - 1


def row_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("checksum"),
    ]


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the size of the documents' source files, falling back to the total text size if it is unknown."""
    estimate = estimate_size_bytes(docs)
    return (
        estimate
        if estimate < UNKNOWN_BYTES
        else docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    rows = rows.withColumn(name, struct_col)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, tolerating skewed join keys in ``rows``.

    A table too large to broadcast is read directly from its files, which lets adaptive query execution
    split the partition of a hot key. It cannot do so for the output of an aggregation.
    """
    return rows.join(F.broadcast(table) if is_small(table) else table, on, how)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a materialized table's partitions fit in memory, else a sort-merge join, which can spill."""
    fits_in_memory = estimate_size_bytes(
        table
    ) <= HASHED_PARTITION_BYTES * get_shuffle_partitions(table)
    return table.hint("shuffle_hash") if fits_in_memory else hint_shuffle_join(table)


def with_text_join_hint(table: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized per-document table to avoid sorting the texts where possible."""
    return F.broadcast(table) if is_small(table) else with_join_hint(table)


def with_edits(docs: DataFrame, edits: DataFrame, name: str) -> DataFrame:
    """Left-join the materialized ``edits`` on :data:`ROW_KEY` as column ``name``, which is null for unmatched rows."""
    key_col = temp_column_name()
    keyed_edits = edits.select(
        F.struct(*ROW_KEY).alias(key_col), F.col("edits").alias(name)
    )
    return docs.join(
        with_text_join_hint(keyed_edits), F.struct(*row_key()) == F.col(key_col), "left"
    ).drop(key_col)
