"""Merge a feed's drops into its fact table.

Multiple drops are merged in a single pass, with the same result as loading them day by day. Each parent
record stores its ``first_run_date``, which determines whether it existed when a child row arrived.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import date_id, month_id
from lanewise.operators.frames import union_by_name
from lanewise.operators.sizes import filter_by_keys, prefilter_by_id
from lanewise.schema import (
    DIM_SERVICE_LEVEL,
    EVENTS,
    FACT_BY_FEED,
    ORDERS,
    Dimension,
    Fact,
    Feed,
)
from lanewise.sources.records import Records, read_calendar
from lanewise.sources.store import Snapshot, Transaction
from lanewise.warehouse.options import LoadOptions
from lanewise.warehouse.verdicts import classify_rows


@dataclass(frozen=True)
class Batch:
    """The ``drops`` for a sorted sequence of ``days``, loaded together.

    ``outside_parents`` supplies parent facts that are not in this store. Each DataFrame has the parent's
    key and ``first_run_date``, e.g. the output of ``screening.get_first_accepted_dates`` or a fact from
    another store. ``is_retry`` marks a batch of reprocessed rows, which never updates existing dimension members.
    """

    drops: Records
    days: Sequence[date]
    options: LoadOptions
    outside_parents: Mapping[Feed, DataFrame] = field(default_factory=dict)
    is_retry: bool = False


def merge_fact(changes: Transaction, fact: Fact, batch: Batch) -> DataFrame:
    """Merge a batch into ``fact``. Its parent facts and dimensions must already be up to date.

    Returns the feed's distinct rows, each with its ``outcome`` and, if rejected, the ``reason``.
    An older drop never overwrites a newer stored version of a record.
    """
    feed, drops = fact.feed, batch.drops
    incoming_df = drops.salt(feed.key, feed).without_hot_copies(drops.versions(feed))
    existing_df = _read_existing_rows(changes, fact, batch)
    df = union_by_name(
        [
            incoming_df.selectExpr("*", "false AS is_stored"),
            existing_df.selectExpr("*", "true AS is_stored"),
        ]
    )

    # Reuse the last join's partitioning so that classifying the rows needs no extra shuffle.
    partition_keys = feed.key
    for parent in feed.parents:
        salt = drops.salt(parent.key, feed)
        df = salt.deal(df).join(
            salt.repeat(_get_parent_keys(changes, fact, parent, batch)),
            salt.keys,
            "left",
        )
        partition_keys = salt.keys + feed.key
    if feed is ORDERS:
        df = _with_member_id(df, changes, DIM_SERVICE_LEVEL, drops, feed)
    df = with_calendar_ids(
        classify_rows(df, fact, partition_keys, batch.options, read_calendar(changes)),
        fact,
    )

    for dimension in fact.dimensions:
        if dimension is not DIM_SERVICE_LEVEL:
            df = _with_member_id(df, changes, dimension, drops, feed)
    df = df.selectExpr(
        *dict.fromkeys(fact.columns + feed.columns), "outcome", "reason", "is_written"
    )
    classified_df = changes.prepare(fact, df)
    if feed.immutable or changes.is_blank(fact):
        changes.append_kept(fact, classified_df.where("is_written"))
    else:
        changes.upsert(fact, classified_df.where("is_written"), is_prepared=True)
    return classified_df.where("outcome IS NOT NULL")


def with_calendar_ids(df: DataFrame, fact: Fact) -> DataFrame:
    """Add the fact's date keys and, if it is partitioned, its month partition column."""
    id_exprs = {
        name: date_id(source_column) for name, source_column in fact.date_ids.items()
    }
    if fact.partition:
        id_exprs[fact.partition] = month_id(*fact.date_ids.values())
    return df.withColumns(id_exprs)


def _read_existing_rows(snapshot: Snapshot, fact: Fact, batch: Batch) -> DataFrame:
    """Read the stored rows whose keys appear in the batch. Events are limited to the lookback window."""
    if fact.feed is EVENTS:
        window_start = f"DATE '{batch.days[0]}' - {batch.options.window_days - 1}"
        window_end = f"DATE '{batch.days[-1]}'"
        df = snapshot.read(fact).where(
            F.col("event_month_id").between(
                month_id(window_start), month_id(window_end)
            )
        )
        df = df.where(
            F.col("event_date_id").between(date_id(window_start), date_id(window_end))
        )
    else:
        df = snapshot.read_around(fact, batch.drops.versions(fact.feed))
    if not snapshot.is_blank(fact):
        df = filter_by_keys(df, batch.drops.keys(fact.feed))
    base_columns = [*fact.key, *fact.id_columns, "first_run_date", "last_run_date"]
    if fact.feed.immutable:
        return df.selectExpr(*base_columns)
    return df.selectExpr(*base_columns, *fact.tracked, "last_run_date AS run_date")


def _get_parent_keys(
    snapshot: Snapshot, fact: Fact, parent: Feed, batch: Batch
) -> DataFrame:
    """Return the key, ID columns and first run date of each parent record."""
    incoming_df = batch.drops.versions(fact.feed)
    external_parents = batch.outside_parents
    parent_df = (
        external_parents[parent]
        if parent in external_parents
        else snapshot.read_around(FACT_BY_FEED[parent], incoming_df)
    )
    # An initial load needs nearly all parents, so prefilter only on incremental loads, which need few.
    if not snapshot.is_blank(fact):
        parent_df = prefilter_by_id(parent_df, incoming_df, parent.key[0])
    return parent_df.selectExpr(
        *parent.key,
        *FACT_BY_FEED[parent].id_columns,
        f"first_run_date AS {parent}_since",
    )


def _with_member_id(
    df: DataFrame, snapshot: Snapshot, dimension: Dimension, drops: Records, feed: Feed
) -> DataFrame:
    lookup_df = snapshot.read(dimension).select(*dimension.key, dimension.surrogate)
    return drops.look_up(df, lookup_df, dimension.key, feed)
