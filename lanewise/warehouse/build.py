"""End-to-end pipeline from a directory of daily drops to the daily OTIF metric."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lanewise.schema import DIMENSIONS
from lanewise.session import concurrently
from lanewise.sources.records import StagedRecords
from lanewise.sources.store import Store
from lanewise.warehouse.headline import update_otif_incrementally, get_current_otif
from lanewise.warehouse.load import replay
from lanewise.warehouse.options import DEFAULT_OPTIONS, LoadOptions
from lanewise.warehouse.setup import bootstrap


def build_warehouse(
    store: Store,
    drops: StagedRecords,
    options: LoadOptions = DEFAULT_OPTIONS,
    since: date = date.min,
) -> DataFrame:
    """Bootstrap the warehouse, load new and corrected drops, then write and return the daily OTIF.

    Each step skips completed work, so the job is safe to rerun after an interruption or on a daily
    schedule. Drops dated before ``since`` are never read, even for change detection.
    """
    store.refresh()
    with concurrently(store.spark) as submit:
        submit(drops.fingerprints, since)
        bootstrap(
            store,
            drops,
            [dimension for dimension in DIMENSIONS if store.is_blank(dimension)],
        )
    return _load_and_report(store, drops, options, since)


def apply_corrections(
    store: Store,
    drops: StagedRecords,
    options: LoadOptions = DEFAULT_OPTIONS,
    since: date = date.min,
) -> DataFrame:
    """Load changed drops and return the before and after OTIF line counts per promised delivery date."""
    before_df = get_current_otif(store).selectExpr(
        "promised_delivery_date", "otif_lines AS otif_lines_before"
    )
    after_df = _load_and_report(store, drops, options, since).withColumnRenamed(
        "otif_lines", "otif_lines_after"
    )
    comparison_df = after_df.join(before_df, "promised_delivery_date", "full").fillna(0)
    return comparison_df.select(
        "promised_delivery_date", "order_lines", "otif_lines_before", "otif_lines_after"
    )


def _load_and_report(
    store: Store, drops: StagedRecords, options: LoadOptions, since: date
) -> DataFrame:
    previous_snapshot = store.snapshot()
    if earliest_date := replay(store, drops, since, options=options):
        update_otif_incrementally(store, previous_snapshot, earliest_date)
    return get_current_otif(store)
