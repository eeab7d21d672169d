"""Quarantine rejected rows in full, with their rejection reason, so that no data is silently dropped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import in_run_dates
from lanewise.functions.measures import any_of
from lanewise.operators.frames import conform_to_schema, with_labels, union_by_name
from lanewise.schema import (
    FEED_COLUMN_TYPES,
    LOAD_QUARANTINE,
    RECOVERED_ROWS,
    QUARANTINE_SCHEMA,
    Feed,
    Table,
)
from lanewise.sources.records import StagedRecords
from lanewise.sources.store import Snapshot, Transaction


class BrokenReferenceError(ValueError):
    """Raised in strict mode when a row has an unresolved reference or is missing a required value."""


def union_feed_rows(judged: Mapping[Feed, DataFrame], *outcome_exprs: str) -> DataFrame:
    """Union the rows of several feeds, selecting ``outcome_exprs`` and labeling each row with its ``table_name``."""
    return union_by_name(
        with_labels(df.selectExpr(*outcome_exprs, *feed.columns), table_name=feed)
        for feed, df in judged.items()
    )


def get_rejected_rows(judged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the rows from all feeds that have a rejection ``reason``, conformed to the quarantine schema."""
    return conform_to_schema(
        union_feed_rows(judged, "reason").where("reason IS NOT NULL"), QUARANTINE_SCHEMA
    )


def replace_quarantined(
    changes: Transaction,
    table: Table,
    judged: Mapping[Feed, DataFrame],
    days: Mapping[Feed, Sequence[date]],
) -> None:
    """Replace the quarantined rows for each feed's ``days`` with the output of :func:`get_rejected_rows`.

    A row therefore leaves the quarantine once it is accepted or its drop is redelivered without it.
    """
    months = _distinct_months(day for feed_days in days.values() for day in feed_days)
    is_replaced = any_of(
        (F.col("table_name") == feed.name) & in_run_dates(feed_days)
        for feed, feed_days in days.items()
        if feed_days
    )
    rejected_df = get_rejected_rows(judged)
    retained_df = changes.read(table, months).where(~is_replaced)
    if not changes.is_blank(RECOVERED_ROWS):
        rejected_df = changes.keep(
            _exclude_rows(rejected_df, changes.read(RECOVERED_ROWS, months))
        )
    changes.clear(table, months)
    changes.append_kept(table, union_by_name([retained_df, rejected_df]))


def append_to_quarantine(
    changes: Transaction, judged: Mapping[Feed, DataFrame], days: Sequence[date]
) -> None:
    """Append the rejected rows from partial drops, skipping any that are already quarantined or recovered."""
    existing_df = union_by_name(
        changes.read(table, _distinct_months(days))
        for table in (LOAD_QUARANTINE, RECOVERED_ROWS)
    )
    changes.append(
        LOAD_QUARANTINE,
        _exclude_rows(
            get_rejected_rows(judged), existing_df.where(in_run_dates(days))
        ).hint("rebalance"),
    )


def read_quarantined_records(snapshot: Snapshot) -> StagedRecords:
    """Return the quarantined rows as staged records that can be reloaded."""
    quarantined_df = snapshot.read(LOAD_QUARANTINE)
    return StagedRecords(
        snapshot.spark,
        lambda feed: quarantined_df.where(f"table_name = '{feed}'").select(
            *feed.columns
        ),
    )


def raise_on_invalid_rows(rejected_df: DataFrame) -> None:
    """Raise on any row from :func:`get_rejected_rows`, except events outside the window, which are expected."""
    invalid_row = rejected_df.where("reason != 'outside_window'").first()
    if invalid_row:
        raise BrokenReferenceError(
            {
                name: str(value)
                for name, value in invalid_row.asDict().items()
                if value is not None
            }
        )


def _distinct_months(days: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in days}


def _exclude_rows(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on row content. Other feeds' columns are null, so compare a single struct for null-safe equality."""
    content_expr = f"struct(table_name, {', '.join(FEED_COLUMN_TYPES)}) AS content"
    return (
        df.selectExpr("*", content_expr)
        .join(excluded_df.selectExpr(content_expr), "content", "left_anti")
        .drop("content")
    )
