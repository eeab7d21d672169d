"""Incremental load: merge drops into dimensions and facts, quarantine rejected rows and audit the run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import in_run_dates
from lanewise.schema import (
    DIM_LANE,
    DIM_SERVICE_LEVEL,
    FACT_BY_FEED,
    FACT_ORDERS,
    FACTS,
    LOAD_QUARANTINE,
    RECOVERED_ROWS,
    Dimension,
    Fact,
    Feed,
)
from lanewise.session import concurrently
from lanewise.sources.records import StagedRecords
from lanewise.sources.store import Store, Transaction
from lanewise.warehouse import quarantine
from lanewise.warehouse.audit import Runs, audited
from lanewise.warehouse.dimensions import SOURCE_FEED_BY_DIMENSION, upsert_members
from lanewise.warehouse.facts import Batch, merge_fact
from lanewise.warehouse.options import DEFAULT_OPTIONS, LoadOptions

log = logging.getLogger(__name__)

DAILY_LOAD = "daily_load"

# Number of drops a replay merges per commit, which bounds the work lost if it is interrupted.
DROPS_PER_COMMIT = 92

# Metadata key for the date of the latest drop that supplied lane regions and distances.
LANES_AS_OF_KEY = "lanes_as_of"

# Metadata keys for each loaded drop's fingerprints and for the earliest drop loaded out of order.
LOADED_DROPS_KEY = "loaded_drops"
RETRY_AFTER_KEY = "retry_after"

AfterMergeHook = Callable[[Transaction, Fact, DataFrame], None]


class WarehouseNotInitializedError(RuntimeError):
    """Raised when loading into a store that has not been bootstrapped."""


def daily_load(
    store: Store,
    drops: StagedRecords,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
    after_merge: AfterMergeHook | None = None,
) -> None:
    """Load the drop for ``run_date``. Reruns are idempotent, except that each is audited as a new run."""
    load_drops(store, drops, [run_date], options, after_merge=after_merge)


def replay(
    store: Store,
    drops: StagedRecords,
    first: date = date.min,
    last: date = date.max,
    options: LoadOptions = DEFAULT_OPTIONS,
    drops_per_commit: int = DROPS_PER_COMMIT,
) -> date | None:
    """Load the drops from ``first`` to ``last`` that are new or have changed since they were loaded.

    Late-arriving and corrected rows are merged, and newer versions still take precedence. Records missing
    from a corrected drop are not deleted. An out-of-order drop may contain the parents of rows quarantined
    from later drops, so those rows are retried before loading continues. Returns the earliest run date
    that may have affected the facts, or None if there was nothing to do.
    """

    def load_in_batches(days: list[date]) -> None:
        for offset in range(0, len(days), drops_per_commit):
            load_drops(store, drops, days[offset : offset + drops_per_commit], options)

    store.refresh()
    loaded_fingerprints = store.notes.get(LOADED_DROPS_KEY, {})
    high_watermark = max(loaded_fingerprints, default="")
    pending_days = [
        day
        for day, fingerprint in drops.fingerprints(first, last).items()
        if loaded_fingerprints.get(str(day)) != fingerprint
    ]
    load_in_batches([day for day in pending_days if str(day) < high_watermark])
    retry_cutoffs = (
        [date.fromisoformat(store.notes[RETRY_AFTER_KEY])]
        if RETRY_AFTER_KEY in store.notes
        else []
    )
    for day in retry_cutoffs:
        with audited_repair(store, "retry_after_reload", options) as (changes, run):
            retry_quarantined(changes, run, options, after=day)
            del changes.notes[RETRY_AFTER_KEY]
    load_in_batches([day for day in pending_days if str(day) >= high_watermark])
    return min(pending_days + retry_cutoffs, default=None)


def load_drops(
    store: Store,
    drops: StagedRecords,
    days: Iterable[date],
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    facts: Sequence[Fact] = FACTS,
    job: str = DAILY_LOAD,
    outside_parents: Mapping[Feed, DataFrame] | None = None,
    after_merge: AfterMergeHook | None = None,
    are_whole: bool = True,
) -> None:
    """Load the drops for ``days`` in one pass and one commit, with the same result as loading them sequentially.

    ``facts`` must list parents before their children, and loading a subset requires a distinct ``job``
    name. For ``outside_parents``, see :class:`Batch`. ``after_merge(changes, fact, classified_df)`` is called
    inside the transaction for each fact. ``are_whole`` marks complete drops, which replace those previously
    loaded for the same days; streaming micro-batches are only partial drops.
    """
    days = sorted(set(days))
    if not days:
        return
    store.refresh()
    if FACT_ORDERS in facts and not store.has(DIM_SERVICE_LEVEL):
        raise WarehouseNotInitializedError(
            f"{store.root} has no service levels, so every order would be rejected; bootstrap it first"
        )
    log.info("%s: loading %d drops, %s to %s", job, len(days), days[0], days[-1])
    with audited(store, job, days, options.window_days) as (changes, runs):
        batch = Batch(
            drops.where(in_run_dates(days)), days, options, outside_parents or {}
        )
        classified_by_fact = _merge_facts(changes, batch, facts, after_merge)
        with concurrently(store.spark) as submit:
            submit(runs.record_counts, changes, classified_by_fact)
            classified_by_feed = {
                fact.feed: df for fact, df in classified_by_fact.items()
            }
            if are_whole:
                quarantine.replace_quarantined(
                    changes,
                    LOAD_QUARANTINE,
                    classified_by_feed,
                    dict.fromkeys(classified_by_feed, days),
                )
            else:
                quarantine.append_to_quarantine(changes, classified_by_feed, days)
        if job == DAILY_LOAD:
            _record_loaded_drops(changes, drops, days)
    log.info("%s: committed version %d of %s", job, store.version, store.root)


def audited_repair(
    store: Store, job: str, options: LoadOptions
) -> AbstractContextManager[tuple[Transaction, Runs]]:
    """Open an audited transaction for a job not tied to a drop, recorded as a single run dated today (UTC)."""
    return audited(store, job, [datetime.now(timezone.utc).date()], options.window_days)


def retry_quarantined(
    changes: Transaction,
    run: Runs,
    options: LoadOptions,
    facts: Sequence[Fact] = FACTS,
    after: date = date.min,
    outside_parents: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Reprocess quarantined rows from drops later than ``after``, under the ``run`` from :func:`audited_repair`.

    The quarantine holds every rejected row, so this is equivalent to reloading those drops at a fraction
    of the cost. Rows that are now accepted move from the quarantine to ``RECOVERED_ROWS``.
    """
    quarantined_records = quarantine.read_quarantined_records(changes).where(
        f"run_date > DATE '{after}'"
    )
    days = quarantined_records.drop_dates(fact.feed for fact in facts)
    batch = Batch(
        quarantined_records,
        days or run.days,
        options,
        outside_parents or {},
        is_retry=True,
    )
    classified_by_fact = _merge_facts(changes, batch, facts, None)
    classified_by_feed = {fact.feed: df for fact, df in classified_by_fact.items()}
    retried_df = quarantine.union_feed_rows(
        classified_by_feed,
        "reason",
        "if(is_written, 'inserted', 'superseded') AS outcome",
    )
    audit_dfs = {
        fact: df.withColumn("run_date", F.lit(run.days[0]))
        for fact, df in classified_by_fact.items()
    }
    with concurrently(changes.spark) as submit:
        submit(run.record_counts, changes, audit_dfs)
        quarantine.replace_quarantined(
            changes,
            LOAD_QUARANTINE,
            classified_by_feed,
            dict.fromkeys(classified_by_feed, days),
        )
        changes.append_kept(RECOVERED_ROWS, retried_df.where("reason IS NULL"))


def _record_loaded_drops(
    changes: Transaction, drops: StagedRecords, days: Sequence[date]
) -> None:
    loaded = changes.notes.get(LOADED_DROPS_KEY, {})
    incoming = drops.fingerprints(days[0], days[-1])
    changed = {
        str(day): incoming[day]
        for day in days
        if day in incoming and loaded.get(str(day)) != incoming[day]
    }
    if changed and min(changed) < max(loaded, default=""):
        changes.notes[RETRY_AFTER_KEY] = min(
            *changed, changes.notes.get(RETRY_AFTER_KEY, str(date.max))
        )
    changes.notes[LOADED_DROPS_KEY] = loaded | changed


def _merge_facts(
    changes: Transaction,
    batch: Batch,
    facts: Sequence[Fact],
    after_merge: AfterMergeHook | None,
) -> dict[Fact, DataFrame]:
    """Merge each fact as soon as its dimensions and parents are merged, and return the classified rows per fact."""

    def run_merge(fact: Fact) -> DataFrame:
        classified_df = merge_fact(changes, fact, batch)
        if batch.options.strict:
            quarantine.raise_on_invalid_rows(
                quarantine.get_rejected_rows({fact.feed: classified_df})
            )
        if after_merge:
            after_merge(changes, fact, classified_df)
        return classified_df

    futures: dict[Fact, Future] = {}
    with concurrently(changes.spark) as submit:
        for fact in facts:
            dependencies = [
                futures[FACT_BY_FEED[parent]]
                for parent in fact.feed.parents
                if FACT_BY_FEED[parent] in futures
            ]
            dependencies += [
                submit(_merge_dimension, changes, table, batch)
                for table in fact.dimensions
                if table in SOURCE_FEED_BY_DIMENSION
            ]
            futures[fact] = submit(run_merge, fact, after=dependencies)
    return {fact: future.result() for fact, future in futures.items()}


def _merge_dimension(changes: Transaction, dimension: Dimension, batch: Batch) -> None:
    """Upsert the batch's dimension members. An older drop never overwrites lane attributes from a newer one."""
    only_new = batch.options.keep_names or batch.is_retry
    if dimension is DIM_LANE and not batch.is_retry:
        batch_end = str(batch.days[-1])
        as_of = changes.notes.get(LANES_AS_OF_KEY, "")
        only_new, changes.notes[LANES_AS_OF_KEY] = batch_end < as_of, max(
            batch_end, as_of
        )
    upsert_members(changes, dimension, batch.drops, only_new)
