"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no MERGE, and a table cannot be overwritten while it is being read. Every write
therefore goes to a new directory, and a small JSON commit file lists the directories of each table::

    <root>/<table>/write_id=<n>/<partition>=<value>/part-*.parquet
    <root>/_commits/<version>.json

Reads scan those directories directly. An upsert rewrites only the affected partitions, and a failed job
leaves the tables unchanged. A store supports one writing job at a time. This module never deletes
committed data: :meth:`Store.unused_folders` lists the directories eligible for cleanup.
"""

from __future__ import annotations

import dataclasses
import json
import time
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.frames import conform_to_schema, empty_frame
from lanewise.operators.sizes import estimate_size_bytes, is_small
from lanewise.schema import Table
from lanewise.sources.folders import (
    PARQUET_OPTIONS,
    Folder,
    Materializer,
    create_work_folder,
    scratch_tables,
)

# Each ID range spans 2**bits IDs. A table keeps the value in effect at its first write.
ID_RANGE_SETTING = "spark.lanewise.idRangeBits"
ID_RANGE_BITS = 20

# Range numbers wrap around at this limit, which bounds the partition count even for random IDs.
MAX_ID_RANGES = 4096

# monotonically_increasing_id() stores the row number in this many low bits, below the Spark partition ID.
ROW_BITS = 33

# Up to this many partitions, scanning materialized rows once per partition is cheaper than sorting them.
MAX_WRITE_PASSES = 4

# Materialized rows are written without a shuffle if they fit within this many tasks and bytes per task.
MAX_FILES_PER_PARTITION = 32
MAX_BYTES_PER_WRITER = 128 * 2**20


class CommitConflictError(RuntimeError):
    """Raised when another job commits first. Nothing was committed; rerun the job."""


@dataclasses.dataclass(frozen=True)
class TableMetadata:
    """Table metadata stored in a commit. ``partition_value`` is the SQL expression for a row's partition."""

    schema: dict
    key: list[str]
    surrogate: str | None
    partition: str | None
    partition_value: str | None
    folders: list[str] = dataclasses.field(default_factory=list)
    last_write_id: int = 0
    last_surrogate: int = 0

    @property
    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders_of(self, partitions: Iterable[object]) -> list[str]:
        partition_names = {f"{self.partition}={value}" for value in partitions}
        return [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_names
        ]


class Snapshot:
    """A read-only view of one store version. ``notes`` holds job state, such as progress bookmarks."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, TableMetadata],
        notes: dict,
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = dict(tables)
        self.notes = dict(notes)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables that is isolated from later writes."""
        return Snapshot(self.spark, self.root, self.tables, self.notes)

    def has(self, table: Table | str) -> bool:
        return str(table) in self.tables

    def is_blank(self, table: Table | str) -> bool:
        """Return whether the table is missing or empty, using metadata only."""
        return not self.has(table) or not self._stored(table).folders

    def last_surrogate(self, table: Table) -> int:
        """Return the surrogate key high-water mark: no existing key exceeds it, and all new keys will."""
        return self._stored(table).last_surrogate

    def paths(self, table: Table | str) -> list[str]:
        """Return the table's Parquet directories. For a published report, BI tools can read them directly."""
        return [
            f"{self.root}/{table}/{folder}" for folder in self._stored(table).folders
        ]

    def read(
        self, table: Table | str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. A declared table that was never written is empty."""
        metadata = self._stored(table)
        return self._scan(
            table,
            metadata.folders if partitions is None else metadata.folders_of(partitions),
        )

    def partitions_of(self, table: Table, rows: DataFrame) -> list:
        """Return the table's distinct non-null partition values for ``rows``, sorted."""
        values = (
            rows.selectExpr(self._stored(table).partition_value).distinct().dropna()
        )
        return sorted(value for (value,) in values.collect())

    def read_around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the partitions that may contain the keys in ``rows``. Pruned partitions are not listed or opened."""
        return self.read(
            table,
            self.partitions_of(table, rows) if len(self.paths(table)) > 1 else None,
        )

    def added_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Return the rows appended since the ``previous`` snapshot, without scanning older directories."""
        return self._scan(
            table,
            self._stored(table).folders,
            f"write_id > {previous._stored(table).last_write_id}L",
        )

    def _scan(
        self, table: Table | str, folders: list[str], condition: str | None = None
    ) -> DataFrame:
        schema = self._stored(table).row_type
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        df = reader.parquet(*(f"{self.root}/{table}/{folder}" for folder in folders))
        return (df.where(condition) if condition else df).selectExpr(*schema.names)

    def _stored(self, table: Table | str) -> TableMetadata:
        if isinstance(table, Table) and not self.has(table):
            return self._declared(table)
        return self.tables[str(table)]

    def _declared(self, table: Table) -> TableMetadata:
        partition = table.partition
        partition_expr = table.partition_value or table.partition
        if table.id_range:
            bits = int(self.spark.conf.get(ID_RANGE_SETTING, str(ID_RANGE_BITS)))
            partition = "id_range"
            partition_expr = (
                f"pmod(shiftright({table.id_range}, {bits}), {MAX_ID_RANGES})"
            )
        return TableMetadata(
            table.schema.jsonValue(),
            table.key,
            table.surrogate,
            partition,
            partition_expr,
        )


class Transaction(Snapshot):
    """A set of changes visible only through this object until they are committed.

    Threads may write to different tables concurrently. Rows are conformed to the declared schema, and
    missing surrogate keys are generated. ``keep`` materializes DataFrames for the life of the transaction.
    """

    def __init__(self, base: Snapshot, materializer: Materializer) -> None:
        super().__init__(base.spark, base.root, base.tables, base.notes)
        self.keep = materializer

    def create(self, *tables: Table) -> None:
        """Create the given tables if they do not exist."""
        self.tables.update({table.name: self._stored(table) for table in tables})

    def forget_all_but(
        self, tables: Iterable[Table], notes: Iterable[str] = ()
    ) -> None:
        """Drop all tables and notes except the given ones. Data files are not deleted."""
        self.tables = {table.name: self._stored(table) for table in tables}
        self.notes = {name: self.notes[name] for name in notes if name in self.notes}

    def prepare(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and fill in missing surrogate keys with new values.

        Each task numbers its own rows. After materialization, those numbers are offset by the row counts
        of the preceding tasks. This avoids a sort, and task retries cannot produce duplicate keys.
        """
        metadata = self._stored(table)
        if not metadata.surrogate:
            return self.keep(rows)
        rows = conform_to_schema(rows, metadata.row_type, keep_others=True)
        staged = self.keep(rows.withColumn("serial", F.monotonically_increasing_id()))
        task_expr = f"int(shiftright(serial, {ROW_BITS}))"
        counts = dict(staged.groupBy(F.expr(task_expr)).count().collect())
        preceding_counts = (
            counts.get(task_id, 0) for task_id in range(max(counts, default=0))
        )
        offsets = ", ".join(
            f"{offset}L"
            for offset in accumulate(
                preceding_counts, initial=metadata.last_surrogate + 1
            )
        )
        id_expr = f"array({offsets})[{task_expr}] + serial % {2**ROW_BITS}"
        return staged.withColumn(
            metadata.surrogate, F.expr(f"coalesce({metadata.surrogate}, {id_expr})")
        ).drop("serial")

    def append(
        self, table: Table | str, rows: DataFrame, is_prepared: bool = False
    ) -> DataFrame:
        """Append ``rows`` without a shuffle and return them as stored.

        Set ``is_prepared`` if the rows already have surrogate keys, for example from :meth:`prepare`.
        """
        if self._stored(table).surrogate and not is_prepared:
            rows = self.prepare(table, rows)
        return self._scan(table, self._write(table, rows))

    def append_kept(self, table: Table, rows: DataFrame) -> None:
        """Append materialized rows that already have surrogate keys, shuffling only to limit the file count."""
        partition_expr, rows = self._stored(table).partition_value, conform_to_schema(
            rows, self._stored(table).row_type
        )
        if partition_expr and not is_small(rows):
            partitions = [
                value
                for (value,) in rows.selectExpr(partition_expr)
                .distinct()
                .take(MAX_WRITE_PASSES + 1)
            ]
            if len(partitions) <= MAX_WRITE_PASSES and None not in partitions:
                self.create(table)
                for partition in sorted(partitions):
                    self._write(
                        table,
                        rows.where(F.expr(partition_expr) == partition),
                        partition,
                    )
                return
        self._write(table, self._in_few_files(table, rows))

    def replace(
        self,
        table: Table | str,
        rows: DataFrame,
        partition: str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored.

        A table passed by name takes the schema of ``rows`` and is partitioned by ``partition``, if given.
        With ``gather=False`` there is no shuffle, and each task writes a file for every partition in its data.
        """
        if isinstance(table, str):
            self.tables[table] = self._declared(
                Table(table, rows.schema, partition=partition)
            )
        self.clear(table)
        return self.append(table, self._by_partition(table, rows) if gather else rows)

    def overwrite(
        self, table: Table | str, partitions: Collection[object] | None, rows: DataFrame
    ) -> DataFrame:
        """Overwrite some or all partitions with a few evenly sized files. Surrogate keys must already be set."""
        if not self._stored(table).partition and not self.is_blank(table):
            rows = rows.hint("rebalance")
        self.clear(table, partitions)
        return self.append(table, self._by_partition(table, rows), is_prepared=True)

    def upsert(
        self, table: Table, rows: DataFrame, is_prepared: bool = False
    ) -> DataFrame:
        """Upsert and return ``rows``, which must be unique by key. The result is valid until the transaction ends."""
        metadata = self._stored(table)
        if not is_prepared and (metadata.folders or metadata.surrogate):
            rows = self.prepare(table, rows)
        if not metadata.folders:
            return self.overwrite(table, None, rows)
        affected_partitions = (
            self.partitions_of(table, rows) if metadata.partition else None
        )
        if affected_partitions or not (metadata.partition or rows.isEmpty()):
            unmatched = self.read(table, affected_partitions).join(
                rows.select(*metadata.key), metadata.key, "left_anti"
            )
            merged = unmatched.unionByName(conform_to_schema(rows, metadata.row_type))
            self.clear(table, affected_partitions)
            self._write(
                table,
                (
                    self._in_few_files(table, merged)
                    if affected_partitions
                    else merged.hint("rebalance")
                ),
            )
        return rows

    def clear(
        self, table: Table | str, partitions: Collection[object] | None = None
    ) -> None:
        """Drop the given partitions, or truncate the table if ``partitions`` is None."""
        metadata = self._stored(table)
        removed_folders = set(
            metadata.folders if partitions is None else metadata.folders_of(partitions)
        )
        self._update(
            table,
            folders=[
                folder for folder in metadata.folders if folder not in removed_folders
            ],
        )

    def _write(
        self, table: Table | str, rows: DataFrame, partition: object = None
    ) -> list[str]:
        """Append ``rows`` and return the new directories. If all rows share a ``partition``, pass it to skip the sort."""
        metadata = self._stored(table)
        write_id = max(time.time_ns(), metadata.last_write_id + 1)
        observation = Observation()
        folder = f"write_id={write_id}"
        path = f"{self.root}/{table}/write_id={write_id}"
        last_id = F.expr(
            f"greatest(max({metadata.surrogate or 0}), {metadata.last_surrogate}L) AS last_id"
        )
        rows = conform_to_schema(rows, metadata.row_type).observe(
            observation, F.expr("count(*) AS rows"), last_id
        )
        # Integers and dates need no escaping in directory names. Let Spark format any other value.
        if type(partition) in (int, date):
            writer = rows.drop(metadata.partition).write.options(**PARQUET_OPTIONS)
            writer.parquet(f"{path}/{metadata.partition}={partition}")
        else:
            if metadata.partition:
                rows = rows.withColumn(
                    metadata.partition, F.expr(metadata.partition_value)
                )
            rows.write.options(**PARQUET_OPTIONS).parquet(
                path, partitionBy=metadata.partition
            )

        new_folders = [folder] if observation.get["rows"] else []
        if metadata.partition:
            new_folders = [
                f"{folder}/{name}"
                for name in Folder(self.spark, path).names()
                if "=" in name
            ]
        updates = (
            {"last_write_id": write_id, "last_surrogate": observation.get["last_id"]}
            if new_folders
            else {}
        )
        self._update(table, folders=metadata.folders + new_folders, **updates)
        return new_folders

    def _in_few_files(self, table: Table, rows: DataFrame) -> DataFrame:
        """Limit the files per partition by coalescing, or by shuffling if the data is too large to coalesce."""
        if estimate_size_bytes(rows) > MAX_FILES_PER_PARTITION * MAX_BYTES_PER_WRITER:
            return self._by_partition(table, rows)
        return rows.coalesce(1 if is_small(rows) else MAX_FILES_PER_PARTITION)

    def _by_partition(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition value to avoid small files. Large partitions are split evenly."""
        partition_expr = self._stored(table).partition_value
        return (
            rows.withColumn("destination", F.expr(partition_expr)).hint(
                "rebalance", "destination"
            )
            if partition_expr
            else rows
        )

    def _update(self, table: Table | str, **updates: object) -> None:
        self.tables[str(table)] = dataclasses.replace(self._stored(table), **updates)


class Store(Snapshot):
    """The latest committed tables under ``root``. Omit ``root`` for a temporary, application-scoped store."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, (root or create_work_folder(spark)).rstrip("/"), {}, {})
        self.version = 0
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. Versions are consecutive, so no directory listing is needed."""
        version, step = self.version, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self.version:
            commit = json.loads(self._commits.read_text(_commit_file_name(version)))
            self.tables = {
                name: TableMetadata(**fields)
                for name, fields in commit["tables"].items()
            }
            self.notes, self.version = commit["notes"], version

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll back if the block raises."""
        self.refresh()
        base, version = self.snapshot(), self.version + 1
        with scratch_tables(self.spark, **PARQUET_OPTIONS) as materializer:
            txn = Transaction(base, materializer)
            yield txn
        if (txn.tables, txn.notes) == (base.tables, base.notes):
            return
        tables = {
            name: dataclasses.asdict(metadata) for name, metadata in txn.tables.items()
        }
        commit = json.dumps({"tables": tables, "notes": txn.notes})
        if not self._commits.publish_text(_commit_file_name(version), commit):
            raise CommitConflictError(
                f"another job committed version {version} of {self.root}"
            )
        self.tables, self.notes, self.version = txn.tables, txn.notes, version

    def publish(
        self, table: Table | str, rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Run :meth:`Transaction.replace` in its own transaction."""
        with self.transaction() as txn:
            return txn.replace(table, rows, partition)

    def unused_folders(self) -> list[str]:
        """List unreferenced write and partition directories. They are safe to delete once no running job uses them."""
        unused_paths = []
        for name in Folder(self.spark, self.root).names():
            active_paths = set(self.paths(name)) if self.has(name) else set()
            for write_dir in self._children(f"{self.root}/{name}", "write_id="):
                unused_paths += [
                    path
                    for path in self._children(write_dir, "=") or [write_dir]
                    if path not in active_paths
                ]
        return unused_paths

    def _children(self, path: str, substring: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in Folder(self.spark, path).names()
            if substring in name
        ]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
