"""A common interface to staged or loaded orders, promises, shipments and events.

Every report takes a :class:`Records`. With :class:`StagedRecords` it covers everything received from
the feeds; with :class:`LoadedRecords` it covers what the load accepted into the warehouse.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.dates import DEFAULT_CALENDAR, Calendar
from lanewise.operators.frames import (
    aggregate,
    earliest_per_key,
    latest_per_key,
    union_by_name,
)
from lanewise.operators.sizes import is_small
from lanewise.operators.skew import Salt
from lanewise.schema import (
    DIM_LANE,
    FACT_BY_FEED,
    FEEDS,
    LANE_DETAILS,
    LANE_KEY,
    SHIPMENTS,
    Dimension,
    Feed,
    Table,
)
from lanewise.sources.feeds import FeedFolder, InvalidFeedError
from lanewise.sources.store import Snapshot

# Snapshot metadata key for the start and end dates of the warehouse's date dimension.
CALENDAR = "calendar"

# Digests of each drop's rows, keyed by run date and then by feed name.
Fingerprints = dict[date, dict[str, str]]


def read_calendar(tables: Snapshot) -> Calendar:
    """Return the warehouse's current calendar, or the default if none is stored."""
    return (
        Calendar(*map(date.fromisoformat, tables.notes[CALENDAR]))
        if CALENDAR in tables.notes
        else DEFAULT_CALENDAR
    )


def fingerprint_expr(feed: Feed) -> str:
    """Build a SQL aggregate that computes an order-independent checksum of a feed's rows."""
    # xxhash64 skips nulls, so null flags are needed to tell which of two adjacent columns holds a value.
    null_flags = [
        f"{name} IS NULL" for name in feed.columns if name not in feed.required
    ]
    row_hash = f"xxhash64({', '.join([*feed.columns, *null_flags])})"
    return f"concat_ws(':', count(*), hex(bit_xor({row_hash})), sum(shiftright({row_hash}, 40)))"


class Records(ABC):
    """Read access to the six feeds and the dimensions, using the feeds' column names."""

    def __init__(self, spark: SparkSession, calendar: Calendar) -> None:
        self.spark = spark
        self.calendar = calendar
        self._salts: dict[tuple, Salt] = {}

    @abstractmethod
    def versions(self, feed: Feed) -> DataFrame:
        """Return all rows, including any duplicates and superseded versions."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return one row per natural key of the dimension."""

    @abstractmethod
    def lanes(self) -> DataFrame:
        """Return one row per lane, with its most recently received regions and distance."""

    @abstractmethod
    def _standing(
        self, feed: Feed, versions_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``versions_df`` to the current version of each record."""

    @abstractmethod
    def _scan(self, feed: Feed) -> DataFrame:
        """Return the feed's rows as stored on disk."""

    def current(self, feed: Feed) -> DataFrame:
        """Return the current version of each record."""
        return self._standing(feed, self.versions(feed), feed.key)

    def keys(self, feed: Feed) -> DataFrame:
        """Return the distinct record keys."""
        return self._scan(feed).selectExpr(*feed.key).distinct()

    def id_columns(self, table: Table) -> list[str]:
        """Return the surrogate key column if it is guaranteed to be populated. Only the load assigns these keys."""
        return []

    def salt(self, on: Sequence[str], *feeds: Feed) -> Salt:
        """Return the salting strategy for shuffling rows derived from these feeds by the ``on`` columns."""
        for feed in feeds:
            if (feed, *on) not in self._salts:
                # The sample already reads the record key, so measure skew for its sub-keys in the same pass.
                keys = [
                    on,
                    *(other.key for other in FEEDS if set(other.key) <= set(feed.key)),
                ]
                keys = list(dict.fromkeys(map(tuple, keys)))
                for salt in Salt.measure_each(self._scan(feed), keys, feed.key):
                    self._salts.setdefault((feed, *salt.on), salt)
        return reduce(Salt.combined, (self._salts[(feed, *on)] for feed in feeds))

    def joined(
        self, feed: Feed, on: Sequence[str], *other_dfs: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join the :meth:`current` records to DataFrames that are unique on the join key ``on``.

        ``on`` is part of the record key, so deduplication and the joins share one shuffle.
        """
        salt = self.salt(on, feed)
        df = self._standing(
            feed,
            salt.gather(self.versions(feed)),
            list(dict.fromkeys(salt.keys + feed.key)),
        )
        for other_df in other_dfs:
            df = df.join(salt.repeat(other_df), salt.keys, how)
        return df.drop("salt")

    def joined_in_ranges(
        self, feed: Feed, on: Sequence[str], other_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Inner join as in :meth:`joined`, range-partitioned by ``on`` into ``num_partitions`` partitions."""
        salt = self.salt(on, feed)
        joined_df = salt.paired(
            salt.in_ranges(
                salt.without_hot_copies(self.versions(feed)), other_df, num_partitions
            )
        )
        return self._standing(
            feed, joined_df, list(dict.fromkeys(salt.keys + feed.key))
        ).drop("salt")

    def look_up(
        self,
        df: DataFrame,
        dimension_df: DataFrame,
        on: Sequence[str],
        feed: Feed | None,
        how: str = "left",
    ) -> DataFrame:
        """Join ``dimension_df`` using a broadcast join if it is small, or a salted shuffle join otherwise.

        ``feed`` is the source of the join keys in ``df``. Pass None to skip salting when ``df`` is
        already aggregated by the join key and therefore has no hot keys.
        """
        if is_small(dimension_df):
            return df.join(F.broadcast(dimension_df), list(on), how)
        if feed is None:
            return df.join(dimension_df, list(on), how)
        return self.salt(on, feed).join(df, dimension_df, how, may_be_small=True)


class StagedRecords(Records):
    """Records as received in the drops. ``read`` returns the raw rows of a feed or dimension.

    If provided, ``known_fingerprints`` returns precomputed :meth:`fingerprints`, avoiding a scan of the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        calendar: Calendar = DEFAULT_CALENDAR,
        known_fingerprints: Callable[[date, date], Fingerprints] | None = None,
    ) -> None:
        super().__init__(spark, calendar)
        self._find_fingerprints = known_fingerprints or self._take_fingerprints
        self._fingerprints: dict[tuple[date, date], Fingerprints] = {}
        # List each table's files only once, so that all downstream queries see the same input.
        self._read = cache(read)
        self._drop_dates: dict[tuple[Feed, ...], set[date]] = {}

    def versions(self, feed: Feed) -> DataFrame:
        return self._read(feed)

    def members(self, dimension: Dimension) -> DataFrame:
        """Deduplicate by natural key, keeping the lowest surrogate key, since files cannot enforce uniqueness."""
        return earliest_per_key(
            self._read(dimension), dimension.key, dimension.surrogate
        )

    def lanes(self) -> DataFrame:
        """Derive lanes from shipments, taking each lane's attributes from the latest shipment in its latest drop."""
        latest_expr = f"max_by(struct({', '.join(LANE_DETAILS)}), struct(run_date, shipment_created_at, shipment_id))"
        # Spark uses sort-based aggregation for strings. A leading hash avoids most string comparisons in the sort.
        group_keys = [F.xxhash64(*LANE_KEY), *LANE_KEY]
        return aggregate(
            self._read(SHIPMENTS), group_keys, details=latest_expr
        ).selectExpr(*LANE_KEY, "details.*")

    def _standing(
        self, feed: Feed, versions_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        deduplicate = earliest_per_key if feed.immutable else latest_per_key
        return deduplicate(versions_df, key, "run_date")

    def _scan(self, feed: Feed) -> DataFrame:
        return self._read(feed)

    def transformed(
        self,
        transform: Callable[[Feed, DataFrame], DataFrame],
        same_drops: bool = False,
    ) -> StagedRecords:
        """Return new records with ``transform`` applied to each feed. Dimensions are unchanged.

        ``same_drops`` preserves the original fingerprints, so that a replay does not treat the drops as corrections.
        """

        def read(table: Table) -> DataFrame:
            return (
                transform(table, self._read(table))
                if isinstance(table, Feed)
                else self._read(table)
            )

        return StagedRecords(
            self.spark, read, self.calendar, self.fingerprints if same_drops else None
        )

    def where(self, condition: Column | str) -> StagedRecords:
        """Filter each feed by a condition on ``run_date``, which prunes staging partitions."""
        return self.transformed(lambda _, df: df.where(condition))

    def drop_dates(self, feeds: Iterable[Feed] = FEEDS) -> list[date]:
        """Return the sorted, distinct run dates across the given feeds."""
        feeds = tuple(feeds)
        if feeds not in self._drop_dates:
            run_dates_df = union_by_name(
                self._read(feed).selectExpr("run_date") for feed in feeds
            ).distinct()
            self._drop_dates[feeds] = {row.run_date for row in run_dates_df.collect()}
        if None in self._drop_dates[feeds]:
            raise InvalidFeedError("some rows have no run_date")
        return sorted(self._drop_dates[feeds])

    def fingerprints(
        self, start: date = date.min, end: date = date.max
    ) -> Fingerprints:
        """Return fingerprints from ``start`` to ``end`` inclusive, used to detect drops resent with different data."""
        span = next(
            (
                span
                for span in self._fingerprints
                if span[0] <= start and end <= span[1]
            ),
            (start, end),
        )
        if span not in self._fingerprints:
            self._fingerprints[span] = self._find_fingerprints(start, end)
        return {
            day: digests
            for day, digests in sorted(self._fingerprints[span].items())
            if start <= day <= end
        }

    def _take_fingerprints(self, start: date, end: date) -> Fingerprints:
        predicate = (
            f"run_date IS NULL OR run_date BETWEEN DATE '{start}' AND DATE '{end}'"
        )
        digests_df = union_by_name(
            aggregate(
                self._read(feed).where(predicate),
                ["run_date"],
                feed=f"'{feed}'",
                digest=fingerprint_expr(feed),
            )
            for feed in FEEDS
        )
        fingerprints: Fingerprints = {}
        for day, feed, digest in digests_df.collect():
            fingerprints.setdefault(day, {})[feed] = digest
        if None in fingerprints:
            raise InvalidFeedError("some rows have no run_date")
        return fingerprints


class LoadedRecords(Records):
    """Records from a single warehouse snapshot, including their surrogate keys."""

    def __init__(self, tables: Snapshot) -> None:
        super().__init__(tables.spark, read_calendar(tables))
        self._read = cache(tables.snapshot().read)

    def versions(self, feed: Feed) -> DataFrame:
        fact = FACT_BY_FEED[feed]
        return self._read(fact).selectExpr(
            *fact.key, *fact.tracked, *fact.id_columns, "last_run_date AS run_date"
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return self._read(dimension)

    def lanes(self) -> DataFrame:
        return self._read(DIM_LANE)

    def id_columns(self, table: Table) -> list[str]:
        return table.id_columns

    def _standing(
        self, feed: Feed, versions_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return versions_df

    def _scan(self, feed: Feed) -> DataFrame:
        return self._read(FACT_BY_FEED[feed])


def read_staged_records(
    spark: SparkSession,
    input_dir: str,
    file_format: str = "parquet",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StagedRecords:
    """Read staged records from a folder of feed and dimension files. ``calendar`` sets the reporting date range."""
    return StagedRecords(
        spark, FeedFolder(spark, input_dir, file_format).read, calendar
    )
