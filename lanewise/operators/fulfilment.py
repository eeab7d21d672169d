"""Warehouse fulfilment metrics: on-time dispatch and fill rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import days_between, week_start
from lanewise.functions.measures import average, rate
from lanewise.functions.otif import IN_FULL, IS_CANCELLED
from lanewise.operators import status
from lanewise.operators.attributes import with_dimension_attributes
from lanewise.operators.frames import aggregate
from lanewise.operators.sizes import hint_shuffle_join
from lanewise.schema import DIM_PRODUCT, LINE_KEY, ORDER_LINES, SHIPMENT_LINES
from lanewise.sources.records import Records


def dispatch_performance(records: Records) -> DataFrame:
    """Count legs dispatched on time, dispatched late or awaiting dispatch, per warehouse and promised ship week."""
    legs = status.build_legs(records, status.shipment_headers(records)).where(
        "warehouse_code IS NOT NULL"
    )
    promised_lines = status.promised_lines(records).where(
        records.calendar.holds("promised_ship_date")
    )
    legs = records.salt(LINE_KEY, SHIPMENT_LINES).join(legs, promised_lines)
    return aggregate(
        legs.withColumn(
            "days_late", days_between("promised_ship_date", "actual_ship_at")
        ),
        ["warehouse_code", week_start("promised_ship_date").alias("week_start")],
        shipment_lines="count(*)",
        on_time_lines="count_if(days_late <= 0)",
        late_lines="count_if(days_late > 0)",
        waiting_lines="count_if(days_late IS NULL)",
        on_time_rate=rate("count_if(days_late <= 0)", "count(*)"),
        avg_days_late=average("sum(greatest(days_late, 0))", "count_if(days_late > 0)"),
    )


def fill_rates(records: Records) -> DataFrame:
    """Compute line and unit fill rates per product. Over-shipping one line does not offset a shortfall on another.

    Uncancelled lines with a positive quantity count once they are at least partly shipped or are due.
    A line is due if its promised ship date is null, or is on or before the latest order line ``run_date``.
    ``unshipped_lines`` are due and count as unfilled. ``waiting_lines`` are not yet due and are excluded from both rates.
    """
    as_of_date = records.versions(ORDER_LINES).selectExpr("max(run_date)").first()[0]
    is_due = F.coalesce(F.col("promised_ship_date") <= F.lit(as_of_date), F.lit(True))
    shipped = aggregate(
        records.joined(SHIPMENT_LINES, LINE_KEY),
        LINE_KEY,
        total_shipped_qty="sum(shipped_qty)",
    )
    lines = status.promised_lines(records).where(
        f"ordered_qty > 0 AND NOT {IS_CANCELLED}"
    )
    lines = lines.join(hint_shuffle_join(shipped), LINE_KEY, "left")
    per_product = aggregate(
        lines.withColumn("counts", is_due | F.isnotnull("total_shipped_qty")),
        ["sku"],
        order_lines="count_if(counts)",
        in_full_lines=f"count_if({IN_FULL})",
        unshipped_lines="count_if(counts AND total_shipped_qty IS NULL)",
        waiting_lines="count_if(NOT counts)",
        ordered_units="sum(if(counts, ordered_qty, 0))",
        filled_units="sum(least(greatest(total_shipped_qty, 0), ordered_qty))",
    )
    return with_dimension_attributes(per_product, records, DIM_PRODUCT).select(
        "sku",
        "product_category",
        *per_product.drop("sku").columns,
        rate("in_full_lines", "order_lines").alias("line_fill_rate"),
        rate("filled_units", "ordered_units").alias("unit_fill_rate"),
    )
