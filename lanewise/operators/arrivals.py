"""Feed arrival monitoring: missing or low-volume drops, and event arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.measures import explode_labels, first_matching_label, rate
from lanewise.operators.calendar import days_spanned
from lanewise.operators.frames import aggregate, over, union_by_name
from lanewise.operators.status import shipment_headers
from lanewise.schema import EVENTS, FEEDS, Feed
from lanewise.sources.records import Records

# A drop is low when its row count is under half the daily mean over this many preceding days.
BASELINE_DAYS = 7


def drop_completeness(records: Records) -> DataFrame:
    """Count rows per feed and day, including empty days, and label each count missing, low or ok."""
    keys = ["table_name", "run_date"]
    actual = aggregate(
        union_by_name(_distinct_versions(records, feed) for feed in FEEDS),
        keys,
        staged_rows="count(*)",
    )
    days = days_spanned(actual.where("staged_rows > 0"), "run_date", records.calendar)
    expected = days.withColumn("table_name", explode_labels(FEEDS))
    counts = aggregate(
        union_by_name([actual, expected]),
        keys,
        staged_rows="coalesce(sum(staged_rows), 0)",
    )
    window = over(
        ["table_name"],
        f"run_date ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING",
    )
    baseline = f"if(count(*) {window} = {BASELINE_DAYS}, sum(staged_rows) {window}, NULL) AS previous_week_rows"
    status_rules = {
        "missing": "staged_rows = 0",
        "low": f"2 * {BASELINE_DAYS} * staged_rows < previous_week_rows",
    }
    return counts.selectExpr("*", baseline).withColumn(
        "status", first_matching_label(status_rules, otherwise="ok")
    )


def event_arrival_lag(records: Records) -> DataFrame:
    """Count events per carrier and lag in days, with the share covered by a lookback window of that length.

    Lag is measured from the event date to the first drop containing the event. Events for unknown
    shipments have a null carrier, and no window covers future-dated events.
    """
    events = records.joined(EVENTS, ["shipment_id"], shipment_headers(records))
    lag = F.expr("datediff(run_date, date(event_time)) AS lag_days")
    counts = aggregate(events, ["carrier_code", lag], event_count="count(*)")
    cumulative_count = (
        f"sum(if(lag_days >= 0, event_count, 0)) {over(['carrier_code'], 'lag_days')}"
    )
    return counts.withColumn(
        "covered_share",
        rate(cumulative_count, f"sum(event_count) {over(['carrier_code'])}"),
    )


def _distinct_versions(records: Records, feed: Feed) -> DataFrame:
    """Return ``table_name`` and ``run_date`` for each distinct record version within the calendar range."""
    versions = (
        records.versions(feed)
        .select("run_date", *feed.key)
        .where(records.calendar.holds("run_date"))
    )
    return (
        records.salt(feed.key, feed)
        .distinct(versions)
        .selectExpr(f"'{feed}' AS table_name", "run_date")
    )
