"""Validate each row in a load and classify it as inserted, updated, unchanged or rejected.

A record's existing row, flagged ``is_stored``, is treated as one more version alongside the incoming rows.
A single window per record then distinguishes inserts from updates across any number of drops. A record
has at most one version per drop, which keeps the window partitions small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import Calendar, in_event_window
from lanewise.functions.measures import any_of, first_matching_label
from lanewise.operators.frames import over, with_columns
from lanewise.schema import DIM_SERVICE_LEVEL, EVENTS, FACT_PROMISES, Fact
from lanewise.warehouse.options import LoadOptions

OUTCOMES = ("inserted", "updated", "unchanged", "rejected")


def rejection_reason(fact: Fact, options: LoadOptions, calendar: Calendar) -> Column:
    """Return the first applicable rejection reason for a row, or null if the row is accepted.

    Orders must include a ``service_level_id`` column. Other rows must include ``<parent>_since``, the
    run date on which each parent was first accepted.
    """
    feed = fact.feed
    reasons = {"missing_value": any_of(f"{name} IS NULL" for name in feed.required)}
    if feed is EVENTS:
        reasons["outside_window"] = ~in_event_window(options.window_days)
    reasons["outside_calendar"] = any_of(
        ~calendar.holds(date_col) for date_col in feed.dates
    )
    if DIM_SERVICE_LEVEL in fact.dimensions:
        reasons["unknown_service_level"] = F.expr("service_level_id IS NULL")
    missing_parent_checks = [f"{parent}_since IS NULL" for parent in feed.parents]
    late_parent_checks = (
        []
        if options.accept_late_parents
        else [f"{parent}_since > run_date" for parent in feed.parents]
    )
    reasons["missing_parent"] = any_of(missing_parent_checks + late_parent_checks)
    return first_matching_label(reasons)


def classify_rows(
    df: DataFrame,
    fact: Fact,
    key_cols: Sequence[str],
    options: LoadOptions,
    calendar: Calendar,
) -> DataFrame:
    """Deduplicate the incoming rows and add ``reason``, ``outcome`` and an ``is_written`` flag for rows to write.

    ``key_cols`` are the columns that identify a record. A stored row is returned, with a null outcome,
    only if it needs to be rewritten.
    """
    df = df.withColumn(
        "reason",
        F.when(F.expr("NOT is_stored"), rejection_reason(fact, options, calendar)),
    )
    # Partition by reason as well, so that rejected rows are excluded from a record's version history.
    partition_cols = [*key_cols, "reason"]
    if fact.feed.immutable:
        return _classify_first_write_wins(df, partition_cols)
    is_stale = "false"
    if fact is FACT_PROMISES and options.keep_newest_promise:
        is_stale = f"NOT is_stored AND promise_updated_at < max(promise_updated_at) {over(partition_cols, 'run_date')}"
    df = _with_version_history(
        with_columns(df, is_stale=is_stale), fact, [*partition_cols, "is_stale"]
    )
    if options.accept_late_parents:
        # A row that arrived before its parent must not backdate a stored record's first_run_date.
        df = with_columns(df, first_run_date="coalesce(stored_first, first_run_date)")
    return _classify_last_write_wins(df)


def _classify_first_write_wins(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Classify immutable events. A stored event has a null ``run_date``, so it sorts before all incoming rows."""
    ordered_window = over(partition_cols, "run_date")
    running_window = over(partition_cols, "run_date ROWS UNBOUNDED PRECEDING")
    df = with_columns(
        df,
        is_copy=f"run_date <=> lag(run_date) {ordered_window}",
        is_written=f"reason IS NULL AND row_number() {ordered_window} = 1",
        first_run_date=f"first(if(is_stored, first_run_date, run_date)) {running_window}",
    )
    outcome = first_matching_label(
        {"rejected": "reason IS NOT NULL", "inserted": "is_written"},
        otherwise="unchanged",
    )
    return with_columns(
        df.where("NOT is_stored AND NOT is_copy"),
        outcome=outcome,
        last_run_date="first_run_date",
    )


def _with_version_history(
    df: DataFrame, fact: Fact, partition_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate versions and add columns derived from each record's history. Stored rows sort first on date ties."""
    order_by = "run_date, is_stored DESC"
    ordered_window = over(partition_cols, order_by)
    full_window = over(
        partition_cols,
        f"{order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    return with_columns(
        df,
        is_copy=f"run_date <=> lag(if(is_stored, NULL, run_date)) {ordered_window}",
        equals_previous=" AND ".join(
            f"{name} <=> lag({name}) {ordered_window}" for name in fact.tracked
        ),
        is_latest=f"if(is_stored, last(is_stored) {full_window}, run_date = max(run_date) {full_window})",
        stored_first=f"max(first_run_date) {full_window}",
        stored_last=f"max(last_run_date) {full_window}",
        first_run_date=f"min(coalesce(first_run_date, run_date)) {full_window}",
        **{name: f"max({name}) {full_window}" for name in fact.id_columns},
    ).where("NOT is_copy")


def _classify_last_write_wins(df: DataFrame) -> DataFrame:
    """Classify the output of :func:`_with_version_history`. Rows older than the stored version never overwrite it."""
    outcomes = {
        "rejected": "reason IS NOT NULL",
        "unchanged": "is_stale OR equals_previous OR run_date < stored_last",
        "inserted": "stored_last IS NULL AND run_date = first_run_date",
    }
    df = df.withColumn(
        "outcome",
        F.when(
            F.expr("NOT is_stored"), first_matching_label(outcomes, otherwise="updated")
        ),
    )
    is_latest_valid = "reason IS NULL AND NOT is_stale AND is_latest"
    is_already_stored = "first_run_date <=> stored_first AND run_date <=> stored_last AND NOT outcome <=> 'updated'"
    df = with_columns(
        df,
        is_written=f"{is_latest_valid} AND NOT ({is_already_stored})",
        last_run_date="run_date",
    )
    return df.where("is_written OR NOT is_stored")
