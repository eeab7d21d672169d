"""Salted joins and window functions for skewed data.

Hot keys are common in logistics data: the catch-all shipment used for unreadable labels, the
largest customer, a row that a faulty source keeps resending. Adaptive query execution splits a skewed
join only when both sides come directly from a shuffle, and never splits a window. Here one side
nearly always comes from the step that selects each record's latest version, so hot keys are detected
up front by sampling and then salted. The sample affects only how the data is partitioned,
never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.frames import aggregate, over, union_by_name, with_columns
from lanewise.operators.sizes import (
    estimate_size_bytes,
    is_small,
    hint_shuffle_join,
    estimate_num_partitions,
)

# Rows to sample per shuffle partition, and an initial estimate of the on-disk row size.
SAMPLE_ROWS_PER_PARTITION = 400
TYPICAL_ROW_BYTES = 16

# A key is hot, and is split into salt buckets, once it exceeds a quarter of an average partition.
SALT_BUCKETS_PER_PARTITION = 4

# Maximum source file bytes per deduplication task.
DISTINCT_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class Salt:
    """Salting strategy for partitioning one table by the ``on`` columns.

    Rows with a hot key are hashed by ``record_key`` into ``slices`` salt buckets. Without hot keys,
    every method falls back to the unsalted join or window.
    """

    on: list[str]
    record_key: list[str]
    hot_hashes: frozenset[int] = frozenset()
    slices: int = 1
    has_hot_record: bool = False

    @classmethod
    def measure(
        cls, rows: DataFrame, on: Sequence[str], record_key: Sequence[str]
    ) -> Salt:
        """Detect hot values of ``on`` by sampling ``rows``, which should be a plain scan."""
        return cls.measure_each(rows, [on], record_key)[0]

    @classmethod
    def measure_each(
        cls,
        rows: DataFrame,
        key_sets: Sequence[Sequence[str]],
        record_key: Sequence[str],
    ) -> list[Salt]:
        """Detect hot keys as in :meth:`measure` for several sets of key columns, using a single sample."""
        if is_small(rows):
            return [cls(list(on), list(record_key)) for on in key_sets]
        hot_records, *hot_keys = _estimate_salt_buckets(rows, [record_key, *key_sets])
        return [
            cls(
                list(on),
                list(record_key),
                frozenset(buckets_by_hash),
                max(buckets_by_hash.values(), default=1),
                bool(hot_records),
            )
            for on, buckets_by_hash in zip(key_sets, hot_keys, strict=True)
        ]

    def combined(self, other: Salt) -> Salt:
        """Merge the salts of two joined tables. A key is hot if it is hot in either table."""
        return Salt(
            self.on,
            list(dict.fromkeys(self.record_key + other.record_key)),
            self.hot_hashes | other.hot_hashes,
            max(self.slices, other.slices),
            self.has_hot_record or other.has_hot_record,
        )

    @property
    def keys(self) -> list[str]:
        """The join or grouping keys for the output of :meth:`deal` and :meth:`repeat`."""
        return [*self.on, "salt"] if self.hot_hashes else self.on

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add the ``salt`` column to this table's rows. All versions of a record get the same salt."""
        if not self.hot_hashes:
            return rows
        return rows.withColumn(
            "salt",
            self._if_hot(f"int(pmod({_hash_expr(self.record_key)}, {self.slices}))"),
        )

    def repeat(self, rows: DataFrame, may_be_small: bool = False) -> DataFrame:
        """Prepare the other side of a salted join by replicating hot-key rows for each ``salt`` value.

        With ``may_be_small``, no join hint is set, so Spark can broadcast this side if it turns out to be small.
        """
        if self.hot_hashes:
            rows = rows.withColumn(
                "salt",
                F.explode(F.sequence(F.lit(0), self._if_hot(str(self.slices - 1)))),
            )
        return rows if may_be_small else hint_shuffle_join(rows)

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        may_be_small: bool = False,
    ) -> DataFrame:
        """Run a salted join, where ``skewed_df`` derives from this table and ``lookup_df`` has few rows per key."""
        replicated_df = self.repeat(lookup_df, may_be_small)
        if how != "right" or not self.hot_hashes:
            return self.deal(skewed_df).join(replicated_df, self.keys, how).drop("salt")
        # An empty salt bucket does not mean its key has no match, so find unmatched hot keys separately.
        joined_df = (
            self.deal(skewed_df)
            .selectExpr("*", "true AS is_matched")
            .join(replicated_df, self.keys, how)
        )
        matched_hot_keys_df = skewed_df.where(self._is_hot).select(*self.on).distinct()
        unmatched_df = lookup_df.where(self._is_hot).join(
            matched_hot_keys_df, self.on, "left_anti"
        )
        return union_by_name(
            [
                joined_df.where(f"is_matched OR NOT {self._is_hot}").drop(
                    "salt", "is_matched"
                ),
                unmatched_df,
            ]
        )

    def in_ranges(
        self, skewed_df: DataFrame, lookup_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Union and range-partition both sides of an inner :meth:`join`, for :meth:`paired` to complete.

        Adjacent IDs tend to span only a few days, so each task writes few files when partitioning by day.
        ``lookup_df`` must have at most one row per key; its non-key columns are packed into a ``partner`` struct.
        """
        struct_expr = f"struct({', '.join(name for name in lookup_df.columns if name not in self.on)}) AS partner"
        replicated_df = self.repeat(
            lookup_df.dropna(subset=self.on).selectExpr(*self.on, struct_expr),
            may_be_small=True,
        )
        return union_by_name([self.deal(skewed_df), replicated_df]).repartitionByRange(
            num_partitions, *self.keys
        )

    def paired(self, rows: DataFrame) -> DataFrame:
        """Complete the :meth:`in_ranges` join, returning matched rows with their lookup columns and any ``salt``."""
        windowed_df = rows.selectExpr(
            "*", f"first(partner, true) {over(self.keys)} AS found"
        )
        return windowed_df.where("partner IS NULL AND found IS NOT NULL").select(
            *rows.drop("partner").columns, "found.*"
        )

    def fold_hot_copies(self, rows: DataFrame) -> DataFrame:
        """Add a ``copies`` column with the number of raw rows that each output row represents.

        Salting cannot separate exact duplicates. If there are too many for one task, they are
        pre-aggregated before the main shuffle. Otherwise that extra shuffle is skipped.
        """
        if self.has_hot_record:
            return aggregate(rows, rows.columns, copies="count(*)")
        return rows.selectExpr("*", "1L AS copies")

    def without_hot_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate if any record is hot. Like :meth:`fold_hot_copies`, but without the counts."""
        return rows.distinct() if self.has_hot_record else rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate a plain scan that has few duplicates, with bounded memory per task.

        A plain ``distinct()`` first loads each task's whole split into a hash table, which removes very few rows.
        Here only hot-key rows are deduplicated before the shuffle, and the partition count scales with the input.
        """
        num_partitions = estimate_num_partitions(rows, DISTINCT_BYTES_PER_TASK)
        if self.hot_hashes:
            rows = union_by_name(
                [rows.where(f"NOT {self._is_hot}"), rows.where(self._is_hot).distinct()]
            )
        return rows.repartition(num_partitions, *rows.columns).distinct()

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition raw rows once for all later steps keyed by :attr:`keys` or a superset. May drop duplicates."""
        return self.deal(self.without_hot_copies(rows)).repartition(*self.keys)

    def with_totals(self, rows: DataFrame, **agg_exprs: str) -> DataFrame:
        """Add per-key aggregates, given as ``name="sum(x)"``, to each row.

        A window does this in one pass, but covers only one salt bucket of a hot key. The few hot keys
        are therefore aggregated separately and joined back to each bucket. Keys must not be null.
        """
        window_exprs = {
            name: f"{agg_expr} {over(self.keys)}"
            for name, agg_expr in agg_exprs.items()
        }
        windowed_df = with_columns(self.deal(rows), **window_exprs)
        if not self.hot_hashes:
            return windowed_df
        hot_totals_df = aggregate(rows.where(self._is_hot), self.on, **agg_exprs)
        hot_totals_df = hot_totals_df.selectExpr(
            *self.on, f"struct({', '.join(agg_exprs)}) AS whole"
        )
        return windowed_df.join(
            self.repeat(hot_totals_df, may_be_small=True), self.keys, "left"
        ).selectExpr(
            *rows.columns,
            *(
                f"if(whole IS NULL, {name}, whole.{name}) AS {name}"
                for name in agg_exprs
            ),
        )

    def time_slice(self, timestamp_col: str) -> Column:
        """Return a salt that preserves time order: the epoch minute of ``timestamp_col`` for hot keys, else 0."""
        minute_expr = f"coalesce(timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', {timestamp_col}), 0)"
        return self._if_hot(minute_expr) if self.hot_hashes else F.lit(0)

    def with_running_sum(
        self, rows: DataFrame, name: str, value: str, timestamp_col: str
    ) -> DataFrame:
        """Add a per-key running sum of ``value``, up to and including each row's ``timestamp_col``.

        Hot keys are summed in one-minute buckets, each offset by the total of the preceding buckets.
        """
        if not self.hot_hashes:
            return rows.selectExpr(
                "*", f"sum({value}) {over(self.on, timestamp_col)} AS {name}"
            )
        bucket_keys = [*self.on, "slice"]
        salted_df = rows.withColumn("slice", self.time_slice(timestamp_col))
        offsets_df = aggregate(
            salted_df, bucket_keys, subtotal=f"sum({value})"
        ).selectExpr(
            *bucket_keys,
            f"sum(subtotal) {over(self.on, 'slice')} - subtotal AS carried",
        )
        running_sum_expr = (
            f"carried + sum({value}) {over(bucket_keys, timestamp_col)} AS {name}"
        )
        return salted_df.join(offsets_df, bucket_keys).selectExpr(
            *rows.columns, running_sum_expr
        )

    @property
    def _is_hot(self) -> str:
        return f"({_hash_expr(self.on)} IN ({', '.join(f'{key_hash}L' for key_hash in sorted(self.hot_hashes))}))"

    def _if_hot(self, value: str) -> Column:
        return F.expr(f"if({self._is_hot}, {value}, 0)")


def _estimate_salt_buckets(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """For each set of key columns, map each hot key's hash to the number of salt buckets it needs.

    There can be only a few hot keys per shuffle partition regardless of table size, which bounds
    the number of counts collected to the driver.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_buckets = SALT_BUCKETS_PER_PARTITION * num_partitions
    target_sample_size = SAMPLE_ROWS_PER_PARTITION * num_partitions
    # The trailing constant is counted like a key, so its count is the sample size.
    hashes_expr = f"posexplode(array({', '.join(map(_hash_expr, key_sets))}, 0L)) AS (position, hash)"
    fraction = target_sample_size * TYPICAL_ROW_BYTES / estimate_size_bytes(rows)
    while True:
        sample_df = rows.sample(min(fraction, 1.0), seed=0).selectExpr(hashes_expr)
        counts_df = aggregate(sample_df, ["position", "hash"], rows="count(*)")
        top_counts = counts_df.orderBy(F.desc("rows")).take(
            1 + len(key_sets) * total_buckets
        )
        sample_size = top_counts[0].rows if top_counts else 0
        if fraction >= 1 or sample_size >= target_sample_size / 5:
            break
        # Retry with a larger fraction: the size estimate ignores filters, e.g. one batch out of years of files.
        fraction *= target_sample_size / max(sample_size, 1)
    bucket_counts: list[dict[int, int]] = [{} for _ in key_sets]
    for group in top_counts:
        num_buckets = math.ceil(total_buckets * group.rows / sample_size)
        if num_buckets > 1 and group.position < len(key_sets):
            bucket_counts[group.position][group.hash] = num_buckets
    return bucket_counts


def _hash_expr(names: Sequence[str]) -> str:
    return f"xxhash64({', '.join(names)})"
