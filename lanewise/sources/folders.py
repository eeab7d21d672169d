"""Utilities for Hadoop-compatible file systems and the cluster's shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# A function that writes a DataFrame to storage and reads it back, as yielded by :func:`scratch_tables`.
Materializer = Callable[[DataFrame], DataFrame]

# Parquet v2 delta-encodes ids and timestamps, which is compact when a join or window has sorted the rows.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Folder:
    """A wrapper around the Hadoop FileSystem API for file operations that Spark does not expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        return (
            self.has(name)
            and self._files.getFileStatus(self._child(name)).isDirectory()
        )

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate children."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._to_path(self.path))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a child path."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def move(self, name: str, target: str) -> None:
        """Move a child to another path within this folder."""
        self._files.mkdirs(self._child(target).getParent())
        if self.has(target) or not self._files.rename(
            self._child(name), self._child(target)
        ):
            raise OSError(f"{self.path}/{name} could not be moved to {target}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return False if the target already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._child(name))

    @contextmanager
    def temporary_child(self, name: str) -> Iterator[str]:
        """Yield a child path that does not exist yet, and delete it recursively on exit."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def session_child(self, name: str) -> str:
        """Create a child folder that is deleted when the Spark application exits, and return its path."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty shared sub-folder for output that outlives a call. It is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).session_child(
        f"lanewise-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields an unused path in the shared folder and deletes it on exit."""
    return Folder(spark, get_shared_folder(spark)).temporary_child(
        f"lanewise-scratch-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, folder: str | None = None, **parquet_options: str
) -> DataFrame:
    """Write ``rows`` to a new Parquet table under ``folder`` (default: a new work folder) and read it back.

    This truncates the lineage and, unlike caching, survives executor loss.
    """
    path = f"{folder or create_work_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.options(**parquet_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, **parquet_options: str
) -> Iterator[Materializer]:
    """Yield a wrapper around :func:`materialize` whose tables are deleted when the block exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: materialize(rows, folder, **parquet_options)
