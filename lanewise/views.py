"""Expose warehouse tables and reports as Spark SQL temporary views."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from lanewise.operators import dashboards, kpis, marts, rollups, rules
from lanewise.operators.status import line_status, compute_shipped_leg_status
from lanewise.schema import DIM_CARRIER, DIM_WAREHOUSE
from lanewise.sources.records import LoadedRecords, Records
from lanewise.sources.store import Snapshot


def _build_mart_report(
    report: Callable[[DataFrame, Records], DataFrame], records: Records
) -> DataFrame:
    return report(marts.build_mart_rows(records), records)


def _daily_trend(records: Records) -> DataFrame:
    return dashboards.daily_trend(
        marts.build_mart_rows(records, shipments=False), records.calendar
    )


# Reports computed from the fact tables at query time.
REPORT_VIEWS: dict[str, Callable[[Records], DataFrame]] = {
    "vw_line_status": kpis.line_status_report,
    "vw_otif_daily": lambda records: kpis.daily_otif(
        line_status(records), records.calendar
    ),
    "vw_carrier_performance": lambda records: kpis.carrier_performance(
        compute_shipped_leg_status(records, DIM_CARRIER)
    ),
    "vw_warehouse_performance": lambda records: kpis.warehouse_performance(
        compute_shipped_leg_status(records, DIM_WAREHOUSE)
    ),
    "vw_lane_performance": lambda records: kpis.lane_performance(
        compute_shipped_leg_status(records)
    ),
    **{f"vw_{rule.name}": rule.violations for rule in rules.RULES},
    "vw_dq_kpi_risk_summary": lambda records: rules.risk_summary(line_status(records)),
    "vw_order_delivery": marts.wide_mart,
    **{
        f"vw_{name}": partial(_build_mart_report, rollup)
        for name, rollup in rollups.ROLLUPS.items()
    },
    "vw_tracking_events": marts.tracking_events,
    "vw_data_quality": rules.issue_counts,
    "vw_executive_cards": lambda records: dashboards.executive_cards(
        marts.build_mart_rows(records)
    ),
    "vw_daily_trend": _daily_trend,
    "vw_carrier_ranking": partial(_build_mart_report, dashboards.carrier_ranking),
    "vw_bottom_lanes": lambda records: dashboards.bottom_lanes(
        marts.build_mart_rows(records)
    ),
    "vw_customer_geography": partial(_build_mart_report, dashboards.customer_geography),
    "vw_service_level_split": lambda records: dashboards.service_level_split(
        marts.build_mart_rows(records, shipments=False)
    ),
}


def register_views(snapshot: Snapshot, names: Iterable[str] | None = None) -> None:
    """Register the named tables and ``REPORT_VIEWS`` (all by default) as temporary views over ``snapshot``."""
    records = LoadedRecords(snapshot)
    for name in [*snapshot.tables, *REPORT_VIEWS] if names is None else names:
        df = (
            REPORT_VIEWS[name](records) if name in REPORT_VIEWS else snapshot.read(name)
        )
        df.createOrReplaceTempView(name)


def query(snapshot: Snapshot, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the warehouse, registering only the views it references."""
    register_views(
        snapshot,
        set(re.findall(r"\w+", statement.lower())) & {*snapshot.tables, *REPORT_VIEWS},
    )
    return snapshot.spark.sql(statement)
