"""Reconcile feeds with dimensions: unknown or misspelled codes, and lanes with conflicting attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.codes import normalize_code
from lanewise.operators.frames import aggregate, union_by_name
from lanewise.schema import (
    DIM_LANE,
    FACT_BY_FEED,
    FEEDS,
    LANE_DETAILS,
    LANE_KEY,
    SHIPMENTS,
    Dimension,
    Feed,
)
from lanewise.sources.records import Records, StagedRecords

# The dimensions that each feed references by a single code column.
CODED_DIMENSIONS_BY_FEED = {
    feed: [
        dimension
        for dimension in FACT_BY_FEED[feed].dimensions
        if dimension is not DIM_LANE
    ]
    for feed in FEEDS
}


def find_unknown_codes(records: Records) -> DataFrame:
    """Return staged codes missing from their dimension, each with its likely correction, if any."""
    staged_dfs, known_dfs = [], []
    for feed, dimensions in CODED_DIMENSIONS_BY_FEED.items():
        for dimension in dimensions:
            code_exprs = [
                f"'{dimension.key[0]}' AS column_name",
                f"{dimension.key[0]} AS staged_code",
            ]
            staged_dfs.append(
                records.versions(feed).selectExpr(*code_exprs, "run_date")
            )
            known_dfs.append(records.members(dimension).selectExpr(*code_exprs))
    keys = ["column_name", "staged_code"]
    counts = aggregate(
        union_by_name(staged_dfs),
        keys,
        staged_rows="count(*)",
        first_run_date="min(run_date)",
    )
    unknown = counts.join(union_by_name(known_dfs), keys, "left_anti").withColumn(
        "plain", normalize_code("staged_code")
    )
    normalized_code = normalize_code("staged_code").alias("plain")
    code_lookup = aggregate(
        union_by_name(known_dfs),
        ["column_name", normalized_code],
        likely_code="min(staged_code)",
    )
    return unknown.join(code_lookup, ["column_name", "plain"], "left").select(
        *keys, "likely_code", "staged_rows", "first_run_date"
    )


def find_lane_conflicts(records: Records) -> DataFrame:
    """Return lanes with conflicting regions or distances. Comparison is exact, and null differs from any value.

    The distinct region and distance counts include null as one value. The lane dimension keeps only the
    latest values, so ``is_erased`` flags lanes where null overwrote a known value.
    """
    variants = aggregate(
        records.versions(SHIPMENTS), [*LANE_KEY, *LANE_DETAILS], staged_rows="count(*)"
    )
    lanes = aggregate(
        variants,
        LANE_KEY,
        staged_rows="sum(staged_rows)",
        origin_regions="count(DISTINCT struct(origin_region))",
        dest_regions="count(DISTINCT struct(dest_region))",
        distances="count(DISTINCT struct(distance_km))",
        min_distance_km="min(distance_km)",
        max_distance_km="max(distance_km)",
    )
    count_cols = dict(
        zip(LANE_DETAILS, ["origin_regions", "dest_regions", "distances"], strict=True)
    )
    is_erased = " OR ".join(
        f"{attribute} IS NULL AND {count_col} > 1"
        for attribute, count_col in count_cols.items()
    )
    conflicts = lanes.where(f"greatest({', '.join(count_cols.values())}) > 1").join(
        records.lanes(), LANE_KEY
    )
    return conflicts.selectExpr(
        *lanes.columns, "distance_km AS kept_distance_km", f"{is_erased} AS is_erased"
    )


def with_codes_corrected(staged: StagedRecords, reference: Records) -> StagedRecords:
    """Replace misspelled codes in ``staged`` with the matching dimension codes from ``reference``.

    Without this step, strings are compared exactly and a load treats ``' acme'`` and ``'ACME'`` as separate carriers.
    """

    def apply_corrections(feed: Feed, df: DataFrame) -> DataFrame:
        for dimension in CODED_DIMENSIONS_BY_FEED[feed]:
            code_col = dimension.key[0]
            corrections = _find_corrections(staged.versions(feed), reference, dimension)
            df = staged.salt(dimension.key, feed).join(
                df, corrections, "left", may_be_small=True
            )
            df = df.withColumn(code_col, F.coalesce("likely_code", code_col)).select(
                *feed.columns
            )
        return df

    return staged.transformed(apply_corrections, same_drops=True)


def _find_corrections(
    df: DataFrame, reference: Records, dimension: Dimension
) -> DataFrame:
    code_col = dimension.key[0]
    members = reference.members(dimension)
    unknown = (
        df.select(code_col)
        .distinct()
        .join(members, code_col, "left_anti")
        .withColumn("plain", normalize_code(code_col))
    )
    code_lookup = aggregate(
        members,
        [normalize_code(code_col).alias("plain")],
        likely_code=f"min({code_col})",
    )
    return unknown.join(code_lookup, "plain").drop("plain")
