"""Deduplicate dimension members created from inconsistently formatted codes, so reports group them together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.functions.codes import normalize_code
from lanewise.operators.frames import (
    aggregate,
    with_labels,
    over,
    union_by_name,
    with_columns,
)
from lanewise.schema import DIM_LANE, FACTS, MEMBER_MERGES, Dimension, Fact
from lanewise.session import concurrently
from lanewise.sources.records import LoadedRecords, Records
from lanewise.sources.store import Store, Transaction
from lanewise.warehouse.dimensions import SOURCE_FEED_BY_DIMENSION


def merge_duplicate_members(store: Store, master_data: Records) -> DataFrame:
    """Merge customers, products, carriers and warehouses whose codes differ only in case or surrounding spaces.

    Each group's survivor is the smallest code in ``master_data``, falling back to the smallest overall, and
    keeps its surrogate key and attributes. Fact rows are remapped to the survivor and the duplicates are
    deleted. Returns the merge log, which is also appended to ``MEMBER_MERGES``.
    """

    def deduplicate_dimensions(fact: Fact) -> list[DataFrame]:
        dimensions = [
            dimension
            for dimension in fact.dimensions
            if dimension in SOURCE_FEED_BY_DIMENSION and dimension is not DIM_LANE
        ]
        return [
            _merge(changes, fact, dimension, master_data) for dimension in dimensions
        ]

    with store.transaction() as changes:
        with concurrently(store.spark) as submit:
            futures = [submit(deduplicate_dimensions, fact) for fact in FACTS]
        return changes.append(
            MEMBER_MERGES,
            union_by_name(df for future in futures for df in future.result()),
        )


def _merge(
    changes: Transaction, fact: Fact, dimension: Dimension, master_data: Records
) -> DataFrame:
    code_column = dimension.key[0]
    id_column = dimension.surrogate
    master_df = master_data.members(dimension).selectExpr(
        code_column, "true AS is_listed"
    )
    members_df = (
        changes.read(dimension)
        .join(master_df, code_column, "left")
        .withColumn("plain", normalize_code(code_column))
    )
    survivor_expr = f"min((is_listed IS NULL, {code_column}, {id_column})) {over(['plain'])} AS survivor"
    duplicates_df = changes.keep(
        members_df.selectExpr(code_column, id_column, survivor_expr).where(
            f"{code_column} != survivor.{code_column}"
        )
    )

    matched_df = LoadedRecords(changes).look_up(
        changes.read(fact),
        duplicates_df.drop(id_column),
        [code_column],
        fact.feed,
        "inner",
    )
    affected_df = changes.keep(matched_df)
    remapped_df = with_columns(
        affected_df, **{name: f"survivor.{name}" for name in (code_column, id_column)}
    )
    changes.upsert(fact, remapped_df, is_prepared=True)
    if not duplicates_df.isEmpty():
        partitions = (
            changes.partitions_of(dimension, duplicates_df)
            if dimension.id_range
            else None
        )
        changes.overwrite(
            dimension,
            partitions,
            changes.read(dimension, partitions).join(
                duplicates_df, code_column, "left_anti"
            ),
        )

    merge_log_df = duplicates_df.join(
        aggregate(affected_df, [code_column], rows="count(*)"), code_column, "left"
    ).selectExpr(
        f"{code_column} AS merged_code",
        f"survivor.{code_column} AS surviving_code",
        "coalesce(rows, 0) AS moved_rows",
    )
    return with_labels(merge_log_df, dimension=dimension.name.removeprefix("dim_"))
