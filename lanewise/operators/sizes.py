"""Size estimates for choosing between broadcast and shuffle joins, and selective key lookups in large tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.measures import any_of

# A table whose files total at most this size fits in a single task, so it is safe to broadcast and
# key skew is not a concern. The setting overrides the default for a session.
SMALL_TABLE_SETTING = "spark.lanewise.smallTableBytes"
SMALL_TABLE_BYTES = 8 * 2**20

# IDs are prefiltered in blocks of 2**12. Broadcasting four million block numbers takes about 64 MB.
ID_BLOCK_BITS = 12
MAX_BROADCAST_BLOCKS = 4_000_000

# Each group of 2**12 blocks yields one ID range to push down to the scan, up to MAX_PUSHED_RANGES.
BLOCK_GROUP_BITS = 12
MAX_PUSHED_RANGES = 64

# A source of unknown size reports the maximum possible size, so its partition estimate exceeds this limit.
MAX_PARTITIONS = 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size of a DataFrame's source files, ignoring filters and joins. Does not trigger a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame is known to fit in a single task."""
    return estimate_size_bytes(rows) <= int(
        rows.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )


def estimate_num_partitions(rows: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count that caps task input at ``bytes_per_task`` and uses all cores for large inputs."""
    spark = rows.sparkSession
    num_partitions = math.ceil(estimate_size_bytes(rows) / bytes_per_task)
    if num_partitions > MAX_PARTITIONS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        num_partitions,
        spark.sparkContext.defaultParallelism if num_partitions > 1 else 2,
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data, so it is never broadcast and can spill.

    Most such inputs were just shuffled by the join key to select their record versions. A broadcast
    would save nothing and add an extra stage.
    """
    return rows.hint("merge")


def prefilter_by_id(rows: DataFrame, keys_df: DataFrame, id_column: str) -> DataFrame:
    """Prefilter ``rows`` to the IDs in ``keys_df`` without shuffling ``rows``. May return false positives.

    One day's keys are too many to broadcast, and joining on them would shuffle years of history. But
    sources assign IDs sequentially, so a day's IDs fall into few blocks, even with late-arriving data. The blocks
    are counted and broadcast instead. Their ranges are pushed down to the scan, which skips the files between an
    old outlier ID and the recent ones. If there are too many blocks to broadcast, only the ranges are used.
    """
    if is_small(rows):
        return rows
    id_block = F.shiftright(id_column, ID_BLOCK_BITS)
    blocks_df = keys_df.select(id_block.alias("id_block")).distinct().dropna()
    agg_exprs = [F.count("*"), F.min("id_block"), F.max("id_block")]
    group_stats = (
        blocks_df.groupBy(F.shiftright("id_block", BLOCK_GROUP_BITS))
        .agg(*agg_exprs)
        .take(MAX_PUSHED_RANGES + 1)
    )
    if len(group_stats) > MAX_PUSHED_RANGES:
        group_stats = blocks_df.agg(*agg_exprs).collect()
    id_ranges = [
        (min_block << ID_BLOCK_BITS, ((max_block + 1) << ID_BLOCK_BITS) - 1)
        for *_, min_block, max_block in group_stats
    ]
    rows = rows.where(any_of(F.col(id_column).between(*bounds) for bounds in id_ranges))
    if sum(count for *_, count, _, _ in group_stats) > MAX_BROADCAST_BLOCKS:
        return rows
    return rows.join(F.broadcast(blocks_df), id_block == F.col("id_block"), "left_semi")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys_df``, the first of which must be an ID."""
    return prefilter_by_id(rows, keys_df, keys_df.columns[0]).join(
        keys_df, keys_df.columns, "left_semi"
    )
