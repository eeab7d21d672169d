"""The daily load done the obvious way, one row at a time in dictionaries, to compare the real one with."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from lanewise.schema import EVENTS, FACT_BY_FEED, FEEDS, ORDERS, Feed
from tests.support import InputRow


class ReferenceWarehouse:
    def __init__(self, rows: Iterable[InputRow]) -> None:
        self.facts: dict[Feed, dict[tuple, tuple]] = {feed: {} for feed in FEEDS}
        self.outcomes: Counter = Counter()
        self.rejected: Counter = Counter()
        distinct = {(feed, *row.values()): (feed, row) for feed, row in rows}
        for feed, row in sorted(
            distinct.values(),
            key=lambda item: (item[1]["run_date"], FEEDS.index(item[0])),
        ):
            self.outcomes[
                row["run_date"], FACT_BY_FEED[feed].name, self._load(feed, row)
            ] += 1

    def _load(self, feed: Feed, row: dict) -> str:
        reason = self._reason(feed, row)
        if reason:
            self.rejected[feed.name, row["run_date"], reason] += 1
            return "rejected"
        stored = self.facts[feed]
        key = _get_values(row, feed.key)
        content = _get_values(row, FACT_BY_FEED[feed].tracked)
        if key in stored and (feed is EVENTS or stored[key] == content):
            return "unchanged"
        outcome = "updated" if key in stored else "inserted"
        stored[key] = content
        return outcome

    def _reason(self, feed: Feed, row: dict) -> str | None:
        if feed is EVENTS and (row["run_date"] - row["event_time"].date()).days not in (
            0,
            1,
            2,
        ):
            return "outside_window"
        if any(row[name].year not in (2024, 2025, 2026) for name in feed.dates):
            return "outside_calendar"
        if feed is ORDERS and row["service_level_code"] not in ("STANDARD", "EXPRESS"):
            return "unknown_service_level"
        if any(
            _get_values(row, parent.key) not in self.facts[parent]
            for parent in feed.parents
        ):
            return "missing_parent"
        return None


def _get_values(row: dict, names: Iterable[str]) -> tuple:
    return tuple(row[name] for name in names)
