"""Read feed and dimension files with their declared schemas, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanewise.schema import Table
from lanewise.sources.folders import Folder

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # An unquoted empty field is still read as null, but "" stays an empty string.
        "nullValue": "\\N",
    },
}

# Micro-batch size limit when processing a backlog. Bounds streaming state and the work lost in a crash.
MAX_BYTES_PER_BATCH = 64 * 2**30


class InvalidFeedError(ValueError):
    """Raised when a feed violates its declared schema, which invalidates the entire feed."""


@dataclass(frozen=True)
class FeedFolder:
    """An input folder with one file or sub-folder per table, such as ``stg_orders.parquet``."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def _file_name(self, table: Table) -> str:
        return f"{table.name}.{self.file_format}"

    def _configured(self, reader):
        return reader.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )

    def read(self, table: Table) -> DataFrame:
        reader = self._configured(self.spark.read).schema(table.schema)
        return reader.load(f"{self.path}/{self._file_name(table)}")

    def stream(self, table: Table, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files as they arrive, oldest first."""
        reader = self._configured(self.spark.readStream).schema(table.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        name = self._file_name(table)
        if not Folder(self.spark, self.path).has_folder(name):
            # The streaming file source rejects a single-file path, but accepts a glob that matches it.
            name = f"{{{name}}}"
        return reader.load(f"{self.path}/{name}")

    def sort_by_drop(self, feed: Table, path: str) -> None:
        """Write a feed's distinct rows to a new folder, partitioned by run date, for :func:`iter_drop_streams`."""
        distinct_df = self.read(feed).distinct().hint("rebalance", "run_date")
        distinct_df.write.parquet(f"{path}/waiting", partitionBy="run_date")

    def check_columns(self, table: Table) -> None:
        """Raise if the files are missing a declared column, which :meth:`read` would fill with nulls.

        JSON omits null values, so only the required columns are checked for that format.
        """
        actual = (
            self._configured(self.spark.read)
            .load(f"{self.path}/{self._file_name(table)}")
            .columns
        )
        expected = table.required if self.file_format == "json" else table.columns
        missing = [name for name in expected if name not in actual]
        if missing:
            raise InvalidFeedError(f"{table} lacks the columns {', '.join(missing)}")


def iter_drop_streams(
    spark: SparkSession, path: str, feed: Table
) -> Iterator[DataFrame]:
    """Yield the same stream repeatedly, adding partitions from :meth:`FeedFolder.sort_by_drop` in date order.

    Each iteration adds as many whole partitions as fit in one micro-batch, or one partition that spans several.
    Let the job catch up before requesting the next stream. A restart begins with the partitions already added.
    """
    work_dir = Folder(spark, path)
    source_name = f"{feed}.parquet"
    source = FeedFolder(spark, path)
    batch_bytes = MAX_BYTES_PER_BATCH if work_dir.has(source_name) else 0
    for partition in (
        child
        for child in Folder(spark, f"{path}/waiting").names()
        if child.startswith("run_date=")
    ):
        partition_bytes = work_dir.size(f"waiting/{partition}")
        if batch_bytes and batch_bytes + partition_bytes > MAX_BYTES_PER_BATCH:
            yield source.stream(feed)
            batch_bytes = 0
        work_dir.move(f"waiting/{partition}", f"{source_name}/{partition}")
        batch_bytes += partition_bytes
    yield source.stream(feed)
