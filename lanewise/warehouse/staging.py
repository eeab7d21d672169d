"""Land the feed files in staging tables that are partitioned by run date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lanewise.functions.dates import in_run_dates
from lanewise.functions.measures import first_matching_label
from lanewise.operators.frames import (
    aggregate,
    with_labels,
    single_row_frame,
    union_by_name,
)
from lanewise.schema import FEEDS, LANDING_AUDIT, STAGING_QUARANTINE, TEXT_WIDTHS, Feed
from lanewise.session import concurrently
from lanewise.sources.feeds import FeedFolder, InvalidFeedError
from lanewise.sources.records import StagedRecords, fingerprint_expr, read_calendar
from lanewise.sources.store import Store, Snapshot, Transaction
from lanewise.warehouse.quarantine import replace_quarantined

# Store metadata key for the fingerprints of the staged drops.
LANDED_DROPS_KEY = "landed_drops"


def land_drops(
    store: Store, folder: FeedFolder, run_dates: Sequence[date] | None = None
) -> None:
    """Stage the folder's drops, optionally filtered to ``run_dates``, and record row counts in ``LANDING_AUDIT``.

    Exact duplicates are removed and rows with over-length strings are quarantined. Each drop overwrites
    any data staged for the same feed and date. A missing column, or a null in a required column,
    raises :class:`InvalidFeedError` before any feed is staged.
    """
    source_records = StagedRecords(store.spark, folder.read)
    drops = (
        source_records
        if run_dates is None
        else source_records.where(in_run_dates(run_dates))
    )
    with concurrently(store.spark) as submit:
        validation_futures = {
            feed: submit(
                _validate_and_summarize_drops, folder, feed, drops.versions(feed)
            )
            for feed in FEEDS
        }
    summaries = {
        feed: future.result()
        for feed, future in validation_futures.items()
        if future.result()
    }
    if not summaries:
        return

    with store.transaction() as txn:
        with concurrently(store.spark) as submit:
            write_futures = {
                feed: submit(_stage_feed, txn, feed, drops, summaries[feed])
                for feed in summaries
            }
        rejected_by_feed = {
            feed: future.result() for feed, future in write_futures.items()
        }
        landed_dates = {
            feed: [drop.day for drop in feed_summaries]
            for feed, feed_summaries in summaries.items()
        }
        counts_df = union_by_name(
            _build_landing_counts(txn, feed, summaries[feed], rejected_by_feed[feed])
            for feed in summaries
        )
        with concurrently(store.spark) as submit:
            submit(
                replace_quarantined,
                txn,
                STAGING_QUARANTINE,
                rejected_by_feed,
                landed_dates,
            )
            submit(txn.upsert, LANDING_AUDIT, counts_df)
        digests = dict(txn.notes.get(LANDED_DROPS_KEY, {}))
        for feed, feed_summaries in summaries.items():
            digests |= {
                str(drop.day): digests.get(str(drop.day), {}) | {feed.name: drop.digest}
                for drop in feed_summaries
            }
        txn.notes[LANDED_DROPS_KEY] = digests


def read_landed_drops(tables: Snapshot) -> StagedRecords:
    """Return the staged drops with the warehouse's dimensions. A replay reads only the drops it loads."""
    digests = {
        date.fromisoformat(day): feed_digests
        for day, feed_digests in tables.notes.get(LANDED_DROPS_KEY, {}).items()
    }
    return StagedRecords(
        tables.spark, tables.snapshot().read, read_calendar(tables), lambda *_: digests
    )


def _validate_and_summarize_drops(
    folder: FeedFolder, feed: Feed, rows: DataFrame
) -> list[Row]:
    """Check for missing columns and nulls in required columns, then return one summary row per drop."""
    folder.check_columns(feed)
    summary_aggs = {
        "received": "count(*)",
        "too_long": F.count(_width_rejection_reason(feed)),
        "digest": fingerprint_expr(feed),
    }
    null_count_aggs = {name: f"count_if({name} IS NULL)" for name in feed.required}
    summaries = aggregate(
        rows, [F.expr("run_date AS day")], **summary_aggs, **null_count_aggs
    ).collect()
    columns_with_nulls = [
        name for name in feed.required if any(drop[name] for drop in summaries)
    ]
    if columns_with_nulls:
        raise InvalidFeedError(f"{feed} has nulls in {', '.join(columns_with_nulls)}")
    return summaries


def _stage_feed(
    changes: Transaction, feed: Feed, drops: StagedRecords, found: Sequence[Row]
) -> DataFrame:
    """Stage one feed and return the distinct rejected rows with their ``reason``."""
    validated_df = drops.versions(feed).withColumn(
        "reason", _width_rejection_reason(feed)
    )
    changes.clear(feed, [drop.day for drop in found])
    # A single shuffle by run date both deduplicates the rows and limits the number of files per partition.
    changes.append(
        feed,
        drops.salt(["run_date"], feed)
        .gather(validated_df.where("reason IS NULL"))
        .distinct(),
    )
    affected_drops_df = validated_df.where(
        in_run_dates([drop.day for drop in found if drop.too_long])
    )
    return changes.keep(affected_drops_df.where("reason IS NOT NULL").distinct())


def _width_rejection_reason(feed: Feed) -> Column:
    """Return a rejection reason naming the first string column that exceeds its declared width, or null."""
    widths = {name: TEXT_WIDTHS[name] for name in feed.columns if name in TEXT_WIDTHS}
    reasons = {
        f"too_long:{name}": f"length({name}) > {width}"
        for name, width in widths.items()
    }
    return first_matching_label(reasons).cast("string")


def _build_landing_counts(
    tables: Snapshot, feed: Feed, found: Sequence[Row], rejected_df: DataFrame
) -> DataFrame:
    received_sql = ", ".join(f"(DATE '{drop.day}', {drop.received}L)" for drop in found)
    input_dfs = [
        single_row_frame(tables.spark).selectExpr(
            f"inline(array({received_sql})) AS (run_date, received)"
        ),
        tables.read(feed, [drop.day for drop in found]).selectExpr(
            "run_date", "true AS is_staged"
        ),
        rejected_df.select("run_date", "reason"),
    ]
    counts_df = aggregate(
        union_by_name(input_dfs),
        ["run_date"],
        received_rows="sum(received)",
        copy_rows="sum(received) - count(reason) - count(is_staged)",
        rejected_rows="count(reason)",
        staged_rows="count(is_staged)",
    )
    return with_labels(counts_df, table_name=feed)
