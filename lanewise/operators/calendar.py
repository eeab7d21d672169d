"""The date dimension and other date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.dates import Calendar, date_id, date_parts
from lanewise.operators.frames import aggregate
from lanewise.schema import DIM_DATE, ORDERS
from lanewise.sources.records import Records


def days(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date`` inclusive, in ``output_col``."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS {output_col}")


def calendar_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension."""
    part_names = [
        name for name in DIM_DATE.columns if name not in ("date_id", "calendar_date")
    ]
    return days(spark, calendar.first, calendar.last, "calendar_date").select(
        date_id("calendar_date").alias("date_id"),
        "calendar_date",
        *date_parts("calendar_date", *part_names),
    )


def days_spanned(df: DataFrame, output_col: str, calendar: Calendar) -> DataFrame:
    """Return every date from the earliest to the latest ``run_date`` in ``df``, ignoring those outside the calendar."""
    date_range = df.where(calendar.holds("run_date")).selectExpr(
        "sequence(min(run_date), max(run_date)) AS days"
    )
    return date_range.selectExpr(f"explode(days) AS {output_col}")


def order_volume(dim_date: DataFrame, records: Records) -> DataFrame:
    """Add ``orders_created``, the number of orders placed each day, to the date dimension."""
    order_dates = records.current(ORDERS).selectExpr(
        "date(order_created_at) AS calendar_date"
    )
    daily_counts = aggregate(order_dates, ["calendar_date"], orders="count(*)")
    return dim_date.join(daily_counts, "calendar_date", "left").selectExpr(
        *dim_date.columns, "coalesce(orders, 0) AS orders_created"
    )
