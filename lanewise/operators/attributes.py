"""Enrich rows with dimension attributes looked up by code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.schema import (
    DIM_CUSTOMER,
    DIM_SERVICE_LEVEL,
    DIM_WAREHOUSE,
    ORDERS,
    Dimension,
    Feed,
)
from lanewise.sources.records import Records

# Aliases for attributes whose names would collide or be ambiguous after joining several dimensions.
REPORT_COLUMN_ALIASES = {
    DIM_CUSTOMER: {"country": "customer_country", "region": "customer_region"},
    DIM_WAREHOUSE: {
        "country": "warehouse_country",
        "region": "warehouse_region",
        "city": "warehouse_city",
    },
    DIM_SERVICE_LEVEL: {"promised_days": "service_level_days"},
}


def with_dimension_attributes(
    df: DataFrame, records: Records, *dimensions: Dimension, feed: Feed | None = None
) -> DataFrame:
    """Add each dimension's attributes to ``df``. The label of an unknown code defaults to the code itself.

    ``feed`` is the source feed of the codes; see :meth:`Records.look_up`.
    """
    for dimension in dimensions:
        df = records.look_up(
            df, _get_dimension_attributes(records, dimension), dimension.key, feed
        )
    return df.withColumns(
        {d.label: F.expr(f"coalesce({d.label}, {d.key[0]})") for d in dimensions}
    )


def join_service_level(orders: DataFrame, records: Records) -> DataFrame:
    """Inner join orders to the service level dimension, dropping orders with an unknown service level."""
    return records.look_up(
        orders,
        _get_dimension_attributes(records, DIM_SERVICE_LEVEL),
        DIM_SERVICE_LEVEL.key,
        ORDERS,
        "inner",
    )


def _get_dimension_attributes(records: Records, dimension: Dimension) -> DataFrame:
    return records.members(dimension).withColumnsRenamed(
        REPORT_COLUMN_ALIASES.get(dimension, {})
    )
