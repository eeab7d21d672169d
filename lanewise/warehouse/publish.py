"""Publish the KPI tables, data quality results, marts and post-load report.

Each job replaces its tables in one commit, so readers never see tables from different runs. Shared
intermediate results are materialized once and read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.functions.measures import any_of
from lanewise.operators import kpis, marts, rollups, rules, status
from lanewise.operators.frames import (
    aggregate,
    existing_columns,
    single_row_frame,
    row_counts,
    union_by_name,
)
from lanewise.operators.sizes import is_small
from lanewise.schema import (
    EVENTS,
    FACT_BY_FEED,
    FACT_ORDER_LINES,
    FEEDS,
    LINE_KEY,
    PROMISES,
    SHIPMENT_LINES,
    Feed,
)
from lanewise.session import concurrently
from lanewise.sources.records import LoadedRecords, Records
from lanewise.sources.store import Store, Transaction

REPORT_KINDS = ("kpis", "quality", "marts")
RULE_SUMMARY = "dq_rule_summary"
KPI_TABLES = (
    "line_status",
    "otif_daily",
    "carrier_performance",
    "warehouse_performance",
    "lane_performance",
)
MART_TABLES = ("order_delivery", *rollups.ROLLUPS, "tracking_events", "data_quality")

# Columns used to group shipment legs in the performance tables.
SHIPMENT_NAME_COLUMNS = ("carrier_name", "warehouse_name", "origin_city", "dest_city")

# Marts with up to this many days are written directly by the join tasks, one file per task and day, which
# avoids their largest shuffle. With more days the files would be too small, so rows are repartitioned by day.
MAX_UNGATHERED_DAYS = 200

# Number of promised delivery dates in the post-load report's OTIF sample.
SAMPLE_DAYS = 10


def publish_kpis(store: Store, records: Records) -> None:
    """Write the ``KPI_TABLES``."""
    publish_reports(store, records, ["kpis"])


def publish_quality(store: Store, records: Records) -> DataFrame:
    """Write each rule's violations and the KPI risk summary, and return the stored rule summary."""
    publish_reports(store, records, ["quality"])
    return store.read(RULE_SUMMARY)


def publish_marts(store: Store, records: Records) -> None:
    """Write the ``MART_TABLES``. The two detail marts are partitioned by day so date filters can prune partitions."""
    publish_reports(store, records, ["marts"])


def publish_reports(
    store: Store, records: Records, kinds: Iterable[str] = REPORT_KINDS
) -> None:
    """Write the requested kinds of report from the same records, concurrently and in one commit."""
    writers = {"kpis": _write_kpis, "quality": _write_quality, "marts": _write_marts}
    selected_writers = [writers[kind] for kind in set(kinds)]
    with store.transaction() as changes, concurrently(store.spark) as submit:
        for writer in (
            [_write_all_reports]
            if len(selected_writers) == len(writers)
            else selected_writers
        ):
            submit(writer, changes, records)


def publish_load_report(store: Store) -> DataFrame:
    """Write the post-load report and return its row counts per fact table and event type."""
    with store.transaction() as changes:
        records = LoadedRecords(changes)
        materialize = changes.keep
        with concurrently(store.spark) as submit:
            counts_future = submit(
                lambda: changes.replace(
                    "report_row_counts", _count_stored_rows(records)
                )
            )
            legs = submit(lambda: materialize(_get_enriched_legs(records)))
            lines = materialize(
                status.line_status(records).select(
                    *kpis.LINE_STATUS_COLUMNS, "promised_ship_date"
                )
            )
        legs = _with_otif_flag(legs.result(), lines, records)
        daily_df = kpis.daily_otif(lines, records.calendar)
        tables = {
            "report_first_days": daily_df.orderBy("promised_delivery_date").limit(
                SAMPLE_DAYS
            ),
            "report_carriers": kpis.carrier_performance(legs).orderBy(
                "otif_rate", ascending=False
            ),
            "report_warehouses": kpis.warehouse_performance(legs).orderBy(
                "otif_rate", ascending=False
            ),
            "report_kpi_risks": rules.risk_summary(lines),
        }
        _replace_tables(changes, tables)
    return counts_future.result()


def _write_all_reports(changes: Transaction, records: Records) -> None:
    """Write all reports, sharing one pass over lines and legs between the KPIs, rules and data quality mart."""
    with concurrently(changes.spark) as submit:
        submit(_write_detail_marts, changes, records)
        base_df = rules.lines_and_legs(
            records,
            status.get_enriched_shipments(records).select(
                "shipment_id", *SHIPMENT_NAME_COLUMNS
            ),
        )
        rule_columns = [name for rule in rules.RULES for name in rule.columns]
        required_columns = [
            "kind",
            "has_order",
            "line_qty",
            "line_legs",
            *SHIPMENT_NAME_COLUMNS,
            *kpis.LINE_STATUS_COLUMNS,
            *rule_columns,
        ]
        base_df = changes.keep(
            base_df.select(*existing_columns(base_df, required_columns))
        )
        status_df = rules.with_line_status(base_df)
        lines = status_df.where(rules.IS_LINE)
        legs = status_df.where(f"NOT {rules.IS_LINE}")
        report_df = lines.select(
            *records.id_columns(FACT_ORDER_LINES), *kpis.LINE_STATUS_COLUMNS
        )
        submit(
            _replace_tables,
            changes,
            {"line_status": report_df, **_build_kpi_summaries(lines, legs, records)},
        )
        _write_quality(changes, records, base_df)
        violations = {rule.name: changes.read(rule.name) for rule in rules.RULES}
        changes.replace("data_quality", rules.issue_counts(records, lines, violations))


def _write_kpis(changes: Transaction, records: Records) -> None:
    with concurrently(changes.spark) as submit:
        lines = submit(changes.replace, "line_status", kpis.line_status_report(records))
        legs = submit(changes.keep, _get_enriched_legs(records))
    legs = _with_otif_flag(legs.result(), lines.result(), records)
    _replace_tables(changes, _build_kpi_summaries(lines.result(), legs, records))


def _build_kpi_summaries(
    lines: DataFrame, legs: DataFrame, records: Records
) -> dict[str, DataFrame]:
    return {
        "otif_daily": kpis.daily_otif(lines, records.calendar),
        "carrier_performance": kpis.carrier_performance(legs),
        "warehouse_performance": kpis.warehouse_performance(legs),
        "lane_performance": kpis.lane_performance(legs),
    }


def _write_quality(
    changes: Transaction, records: Records, lines_and_legs: DataFrame | None = None
) -> None:
    """Write the data quality tables.

    Two passes, one over lines and one over events, collect per-rule counts and materialize the flagged rows.
    """
    flagged_dfs, rule_counts = {}, {}
    violation_exprs = {
        rule.name: f"{rule.applies_to} AND ({rule.broken_when})" for rule in rules.RULES
    }

    def evaluate_rules(
        build_source: Callable[[Records], DataFrame], *risk_conditions: str
    ) -> None:
        source_rules = [rule for rule in rules.RULES if rule.shared is build_source]
        observation = Observation()
        metric_exprs = {
            rule.name: f"array(count_if({rule.applies_to}), count_if({violation_exprs[rule.name]}))"
            for rule in source_rules
        }
        df = (
            lines_and_legs
            if build_source is rules.lines_and_legs and lines_and_legs is not None
            else build_source(records)
        )
        df = df.observe(
            observation,
            *(F.expr(expr).alias(name) for name, expr in metric_exprs.items()),
        )
        flagged_dfs[build_source] = changes.keep(
            df.where(
                any_of(
                    [
                        *(violation_exprs[rule.name] for rule in source_rules),
                        *risk_conditions,
                    ]
                )
            )
        )
        rule_counts.update(observation.get)

    with concurrently(changes.spark) as submit:
        submit(
            evaluate_rules,
            rules.lines_and_legs,
            *(
                f"{rules.IS_LINE} AND ({condition})"
                for *_, condition in rules.LINE_DEFECTS
            ),
        )
        submit(evaluate_rules, rules.counted_events)
    summary_values = ", ".join(
        "('{}', {}L, {}L)".format(rule.rule_id, *rule_counts[rule.name])
        for rule in rules.RULES
    )
    summary_df = single_row_frame(changes.spark).selectExpr(
        f"inline(array({summary_values})) AS (rule_id, checked_rows, violations)"
    )
    tables = {
        **{
            rule.name: rule.reported(
                flagged_dfs[rule.shared].where(violation_exprs[rule.name])
            )
            for rule in rules.RULES
        },
        "dq_kpi_risk_summary": rules.risk_summary(
            flagged_dfs[rules.lines_and_legs].where(rules.IS_LINE)
        ),
        RULE_SUMMARY: summary_df,
    }
    _replace_tables(changes, tables)


def _write_marts(changes: Transaction, records: Records) -> None:
    with concurrently(changes.spark) as submit:
        submit(lambda: changes.replace("data_quality", rules.issue_counts(records)))
        _write_detail_marts(changes, records)


def _write_detail_marts(changes: Transaction, records: Records) -> None:
    """Write the two detail marts and the rollups, which are computed from the stored wide mart."""

    def write_partitioned(
        name: str, df: DataFrame, partition_column: str, feed: Feed, time_column: str
    ) -> DataFrame:
        dates_df = (
            records.versions(feed)
            .where(records.calendar.holds(time_column))
            .selectExpr(f"date({time_column})")
            .distinct()
        )
        return changes.replace(
            name,
            df,
            partition_column,
            gather=is_small(df) or dates_df.count() > MAX_UNGATHERED_DAYS,
        )

    with concurrently(changes.spark) as submit:
        submit(
            lambda: write_partitioned(
                "tracking_events",
                marts.tracking_events(records),
                "event_date",
                EVENTS,
                "event_time",
            )
        )
        wide_df = write_partitioned(
            "order_delivery",
            marts.wide_mart(records),
            rollups.PROMISED,
            PROMISES,
            rollups.PROMISED,
        )
        for name, build_rollup in rollups.ROLLUPS.items():
            submit(changes.replace, name, build_rollup(wide_df, records))


def _count_stored_rows(records: Records) -> DataFrame:
    table_counts_df = row_counts(
        {FACT_BY_FEED[feed].name: records.current(feed) for feed in FEEDS}, label="name"
    )
    event_counts_df = aggregate(
        records.current(EVENTS).selectExpr("event_type AS name"),
        ["name"],
        row_count="count(*)",
    )
    return union_by_name(
        [
            table_counts_df.selectExpr("'table' AS report", "*"),
            event_counts_df.selectExpr("'event_type' AS report", "*"),
        ]
    )


def _get_enriched_legs(records: Records) -> DataFrame:
    """Return legs with a matching shipment, selecting only their keys and the performance grouping columns."""
    legs = records.joined(
        SHIPMENT_LINES,
        ["shipment_id"],
        status.get_enriched_shipments(records),
        how="inner",
    )
    return legs.select(*LINE_KEY, *SHIPMENT_NAME_COLUMNS, "shipment_id")


def _with_otif_flag(
    legs: DataFrame, line_status: DataFrame, records: Records
) -> DataFrame:
    return records.salt(LINE_KEY, SHIPMENT_LINES).join(
        legs, line_status.select(*LINE_KEY, "is_otif")
    )


def _replace_tables(changes: Transaction, tables: Mapping[str, DataFrame]) -> None:
    with concurrently(changes.spark) as submit:
        for name, df in tables.items():
            submit(changes.replace, name, df)
