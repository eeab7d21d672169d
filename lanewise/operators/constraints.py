"""Validate the primary keys, foreign keys and allowed values that the schema declares but files do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.measures import any_of, explode_labels, explode_matching_labels
from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import (
    aggregate,
    with_labels,
    single_row_frame,
    union_by_name,
)
from lanewise.schema import DIM_SERVICE_LEVEL, FEEDS, ORDERS, Feed
from lanewise.session import concurrently
from lanewise.sources.folders import Materializer
from lanewise.sources.records import Records

CONTENT_CHECKS = ("primary_key", "foreign_key", "calendar", "value_list")
ALL_CHECKS = (*CONTENT_CHECKS, "not_null")


def find_violations(records: Records, materialize: Materializer) -> DataFrame:
    """Return the raw rows from all feeds that fail a check, once per failed ``check_name``.

    ``violations`` is the number of raw rows each output row represents. A duplicate primary key is reported
    with its key columns only, and counts the rows after the first. The result is valid only while the
    context that provides ``materialize`` is open.
    """
    parents = {parent for feed in FEEDS for parent in feed.parents}
    with concurrently(records.spark) as submit:
        futures = {
            parent: submit(materialize, _find_missing_keys(records, parent))
            for parent in parents
        }
    missing_keys = {parent: future.result() for parent, future in futures.items()}
    return union_by_name(
        with_labels(df, table_name=feed)
        for feed in FEEDS
        for df in (
            _find_invalid_rows(records, feed, missing_keys),
            _find_duplicate_keys(records, feed),
        )
    )


def count_violations(
    violations: DataFrame, checks: Sequence[str] = ALL_CHECKS
) -> DataFrame:
    """Sum the output of :func:`find_violations` per feed and check, including those with zero violations."""
    keys = ["table_name", "check_name"]
    feeds = single_row_frame(violations.sparkSession).select(
        explode_labels(FEEDS).alias("table_name")
    )
    zero_counts = feeds.select(
        "table_name",
        explode_labels(checks).alias("check_name"),
        F.expr("0L AS violations"),
    )
    observed_counts = violations.where(F.col("check_name").isin(*checks)).select(
        *keys, "violations"
    )
    return aggregate(
        union_by_name([observed_counts, zero_counts]),
        keys,
        violations="sum(violations)",
    )


def _find_duplicate_keys(records: Records, feed: Feed) -> DataFrame:
    duplicate_counts = aggregate(
        records.versions(feed), [*feed.key, "run_date"], violations="count(*) - 1"
    )
    return duplicate_counts.where("violations > 0").selectExpr(
        "'primary_key' AS check_name", "*"
    )


def _find_missing_keys(records: Records, parent: Feed) -> DataFrame:
    """Return foreign key values missing from ``parent``. As long as there are few, full rows need no shuffle."""
    child_keys = union_by_name(
        records.versions(feed).select(*parent.key)
        for feed in FEEDS
        if parent in feed.parents
    )
    parent_keys = records.versions(parent).selectExpr(*parent.key, "true AS is_sent")
    keys = aggregate(
        union_by_name([child_keys, parent_keys]),
        parent.key,
        **{f"not_in_{parent}": "count(is_sent) = 0"},
    )
    return keys.where(f"not_in_{parent}")


def _find_invalid_rows(
    records: Records, feed: Feed, missing_keys: Mapping[Feed, DataFrame]
) -> DataFrame:
    df = records.salt(feed.key, feed).fold_hot_copies(records.versions(feed))
    orphan_conditions = [f"not_in_{parent}" for parent in feed.parents]
    for parent in feed.parents:
        df = records.look_up(df, missing_keys[parent], parent.key, feed)
    if feed is ORDERS:
        df = with_dimension_attributes(df, records, DIM_SERVICE_LEVEL, feed=feed)
        orphan_conditions.append("service_level_id IS NULL")
    checks = {
        "foreign_key": any_of(orphan_conditions),
        "calendar": any_of(
            ~records.calendar.holds(date_col) for date_col in feed.dates
        ),
        "value_list": any_of(
            ~F.col(name).isin(*allowed) for name, allowed in feed.value_lists.items()
        ),
        "not_null": any_of(f"{name} IS NULL" for name in feed.required),
    }
    return df.where(any_of(checks.values())).select(
        explode_matching_labels(checks).alias("check_name"),
        F.expr("copies AS violations"),
        *feed.columns,
    )
