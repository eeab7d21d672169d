"""Create the star schema and seed its dimensions and calendar."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import Calendar
from lanewise.operators.calendar import calendar_days
from lanewise.schema import (
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    FEEDS,
    LANDING_AUDIT,
    LOAD_QUARANTINE,
    RUN_AUDIT,
    STAGING_QUARANTINE,
    TABLE_AUDIT,
    Dimension,
)
from lanewise.session import concurrently
from lanewise.sources.records import CALENDAR, Records, read_calendar
from lanewise.sources.store import Store, Transaction
from lanewise.warehouse.staging import LANDED_DROPS_KEY

WAREHOUSE_TABLES = (DIM_DATE, *DIMENSIONS, *FACTS, RUN_AUDIT, TABLE_AUDIT)
STAGING_TABLES = (*FEEDS, STAGING_QUARANTINE, LANDING_AUDIT)


def bootstrap(
    store: Store,
    seeds: Records,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    reset: bool = False,
    calendar: Calendar | None = None,
) -> None:
    """Create any missing tables, populate the calendar and merge ``seeds`` into the dimensions.

    This is idempotent. ``reset`` recreates the warehouse, discarding its audit and derived tables.
    Staging is preserved so that its drops can be replayed, and streams are not rewound.
    ``calendar`` defaults to the existing calendar, or to the seed calendar for a new warehouse.
    """
    with store.transaction() as txn, concurrently(store.spark) as submit:
        calendar = calendar or (
            read_calendar(txn) if CALENDAR in txn.notes else seeds.calendar
        )
        if reset:
            txn.forget_all_but(STAGING_TABLES, [LANDED_DROPS_KEY])
        txn.create(*WAREHOUSE_TABLES, LOAD_QUARANTINE, *STAGING_TABLES)
        submit(fill_calendar, txn, calendar)
        for dimension in dimensions:
            submit(seed_dimension, txn, dimension, seeds.members(dimension))


def fill_calendar(changes: Transaction, calendar: Calendar) -> None:
    """Extend the date dimension to cover ``calendar``, filling any gap between it and the existing range."""
    existing = read_calendar(changes) if CALENDAR in changes.notes else None
    calendar = calendar.including(existing or calendar)
    if calendar != existing:
        dates_df = calendar_days(changes.spark, calendar)
        changes.append(
            DIM_DATE,
            dates_df.where(~existing.holds("calendar_date")) if existing else dates_df,
        )
        changes.notes[CALENDAR] = [str(calendar.first), str(calendar.last)]


def seed_dimension(
    changes: Transaction, dimension: Dimension, members: DataFrame
) -> None:
    """Merge master data into a dimension by natural key.

    Existing members keep their surrogate keys because facts reference them. A new member keeps its
    supplied surrogate key unless a load has already assigned it to another member.
    """
    if changes.is_blank(dimension):
        required_id = F.coalesce(
            dimension.surrogate,
            F.raise_error(f"a first member of {dimension} has no id"),
        )
        changes.overwrite(
            dimension, None, members.withColumn(dimension.surrogate, required_id)
        )
        return
    stored_df = changes.read(dimension)
    id_col = dimension.surrogate
    content_expr = (
        f"struct({', '.join(name for name in dimension.columns if name != id_col)})"
    )
    lookup_df = stored_df.selectExpr(
        *dimension.key, f"{id_col} AS stored_id", f"{content_expr} AS stored_content"
    )
    changed_df = members.join(lookup_df, dimension.key, "left").where(
        f"NOT {content_expr} <=> stored_content"
    )
    if changed_df.isEmpty():
        return
    changed_df = changed_df.join(
        stored_df.selectExpr(id_col, "true AS is_taken"), id_col, "left"
    ).selectExpr(
        f"coalesce(stored_id, if(is_taken, NULL, {id_col})) AS {id_col}",
        *(name for name in dimension.columns if name != id_col),
    )
    # Upsert members that have a surrogate key first, so that newly generated keys are greater than all of theirs.
    changes.upsert(dimension, changed_df.where(f"{id_col} IS NOT NULL"))
    changes.upsert(dimension, changed_df.where(f"{id_col} IS NULL"))


def compact(store: Store) -> None:
    """Compact the small files left by repeated appends (e.g. to the event and audit tables). Data is unchanged."""
    with store.transaction() as txn, concurrently(store.spark) as submit:
        for name, metadata in list(txn.tables.items()):
            write_counts = Counter(
                folder.partition("/")[2].partition("=")[2]
                for folder in metadata.folders
            )
            if fragmented := [
                partition for partition, count in write_counts.items() if count > 1
            ]:
                partitions = fragmented if metadata.partition else None
                submit(txn.overwrite, name, partitions, txn.read(name, partitions))
