"""Dry-run validation: determine what loading all drops in order would accept and reject, without writing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import aggregate
from lanewise.schema import (
    DIM_SERVICE_LEVEL,
    FACT_BY_FEED,
    FEEDS,
    ORDERS,
    SCREENING_QUARANTINE,
    Feed,
)
from lanewise.sources.records import Records
from lanewise.sources.store import Store
from lanewise.warehouse.options import DEFAULT_OPTIONS, LoadOptions
from lanewise.warehouse.quarantine import raise_on_invalid_rows, get_rejected_rows
from lanewise.warehouse.verdicts import rejection_reason


def screen_drops(
    store: Store, drops: Records, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the distinct rows that the load would reject to ``SCREENING_QUARANTINE`` and return them.

    With ``options.strict``, raises without committing anything if a strict load would fail.
    """
    with store.transaction() as txn:
        validated_by_feed = {
            feed: _with_rejection_reason(drops, feed, options).distinct()
            for feed in FEEDS
        }
        rejected_df = txn.replace(
            SCREENING_QUARANTINE, get_rejected_rows(validated_by_feed)
        )
        if options.strict:
            raise_on_invalid_rows(rejected_df)
    return rejected_df


def get_first_accepted_dates(
    drops: Records, feed: Feed, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each record key the load would accept, with its earliest accepted run date as ``first_run_date``."""
    accepted_df = _with_rejection_reason(drops, feed, options).where("reason IS NULL")
    return aggregate(accepted_df, feed.key, first_run_date="min(run_date)")


def _with_rejection_reason(
    drops: Records, feed: Feed, options: LoadOptions
) -> DataFrame:
    df = drops.versions(feed)
    if feed is ORDERS:
        df = with_dimension_attributes(df, drops, DIM_SERVICE_LEVEL, feed=feed)
    if feed.parents:
        df = drops.salt(feed.key, feed).without_hot_copies(df)
    for parent in feed.parents:
        parent_df = get_first_accepted_dates(drops, parent, options).withColumnRenamed(
            "first_run_date", f"{parent}_since"
        )
        df = drops.salt(parent.key, feed).join(df, parent_df, "left")
    return df.select(
        *feed.columns,
        rejection_reason(FACT_BY_FEED[feed], options, drops.calendar).alias("reason"),
    )
