"""Remove boilerplate lines that appear in many documents.

A corpus arrives in batches, and recounting all lines for each batch would shuffle the entire history.
Instead, :class:`LineIndex` stores the hashes of previously seen lines in levels of sorted runs, like a
log-structured merge (LSM) tree. Each batch is merge-joined against the runs without shuffling them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.expressions import let, null_to_empty
from lanewise.llm.joins import (
    ROW_KEY,
    join_lookup,
    temp_column_name,
    row_key,
    with_edits,
    with_struct_fields,
)
from lanewise.llm.texts import as_bytes, map_column_chunks
from lanewise.sources.folders import Folder, scratch_folder, materialize

# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

LINE_HASHES_TYPE = pa.list_(
    pa.struct([("line", pa.binary()), ("numbers", pa.list_(pa.int32()))])
)


@dataclass(frozen=True)
class IndexState:
    """Index metadata: the bucket count, the runs at each level and the names of the committed batches."""

    buckets: int
    levels: list[list[str]] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)

    @property
    def runs(self) -> list[str]:
        return [run for runs in self.levels for run in runs]


class LineIndex:
    """An incremental index of each line's document frequency, persisted in a folder across batches.

    Each line hash is stored in exactly one run. Runs are Parquet tables with identical bucketing and sort
    order, so joining to them shuffles only the batch. Every ``fan_in`` runs at a level are compacted into
    one run at the next, which keeps the run count logarithmic. Only occurrences after a line's first are
    counted, in a sidecar table compacted with each run, so a line present in every batch takes one row per run.

    A batch is committed atomically when its state file is published. Compacted runs remain in the folder
    for jobs that are still reading them.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3) -> None:
        if fan_in < 2:
            raise ValueError("a compaction merges two runs at least")
        self.spark = spark
        self.folder = folder
        self.fan_in = fan_in
        self._files = Folder(spark, folder)
        self.state = IndexState(
            min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
        )
        while self._files.has(self._next_state_file):
            self.state = IndexState(
                **json.loads(self._files.read_text(self._next_state_file))
            )

    def add(self, batch_name: str, lines: DataFrame) -> None:
        """Index a batch's :func:`hash_document_lines` output. Skip it if ``batch_name`` is already committed."""
        if batch_name in self.state.batches:
            return
        counts = lines.groupBy("line").count()
        levels = [list(runs) for runs in self.state.levels] or [[]]
        with ExitStack() as stack:

            def read_run(run: str) -> DataFrame:
                return self.spark.table(stack.enter_context(self._table(run))).hint(
                    "merge"
                )

            new_hashes = counts.select("line")
            for run in self.state.runs:
                new_hashes = new_hashes.join(read_run(run), "line", "left_anti")
            new_run = self._write_run(new_hashes)
            occurrences = counts.join(
                read_run(new_run).withColumn("first", F.lit(1)), "line", "left"
            )
            repeats = occurrences.selectExpr(
                "line", "count - coalesce(first, 0) AS count"
            ).where("count > 0")
            repeats.write.parquet(self._repeats_path(new_run))

            levels[0].append(new_run)
            for level, runs in enumerate(levels):
                if len(runs) >= self.fan_in:
                    merged = reduce(DataFrame.union, map(read_run, runs)).repartition(
                        self.state.buckets, "line"
                    )
                    if level + 1 == len(levels):
                        levels.append([])
                    compacted_run = self._write_run(merged)
                    self._repeats(runs).write.parquet(self._repeats_path(compacted_run))
                    levels[level + 1].append(compacted_run)
                    runs.clear()
        state = replace(
            self.state, levels=levels, batches=[*self.state.batches, batch_name]
        )
        if not self._files.publish_text(
            self._next_state_file, json.dumps(asdict(state))
        ):
            raise RuntimeError(f"another job added a batch to {self.folder} first")
        self.state = state

    def frequent(self, min_documents: int) -> DataFrame:
        """Return the ``line`` hashes that appear in at least ``min_documents`` documents across all batches."""
        if min_documents < 2:
            raise ValueError("every line is in one document")
        return (
            self._repeats(self.state.runs)
            .where(1 + F.col("count") >= min_documents)
            .select("line")
        )

    def _repeats(self, runs: list[str]) -> DataFrame:
        """Return each ``line`` with its ``count`` of occurrences after the first, summed over the given runs."""
        repeats = self.spark.read.schema("line binary, count long").parquet(
            *map(self._repeats_path, runs)
        )
        return repeats.groupBy("line").agg(F.sum("count").alias("count"))

    def _repeats_path(self, run: str) -> str:
        return f"{self.folder}/{run}-repeats"

    @property
    def _next_state_file(self) -> str:
        return f"state-{len(self.state.batches) + 1:08d}.json"

    def _write_run(self, hashes: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._table(run) as table:
            hashes.write.insertInto(table)
        return run

    @contextmanager
    def _table(self, run: str) -> Iterator[str]:
        """Temporarily register a run in the catalog so Spark knows its bucketing. Its files are kept on exit."""
        name = f"line_run_{uuid.uuid4().hex}"
        location = json.dumps(f"{self.folder}/{run}")
        self.spark.sql(
            f"CREATE TABLE {name} (line BINARY) USING parquet "
            f"CLUSTERED BY (line) SORTED BY (line) INTO {self.state.buckets} BUCKETS LOCATION {location}"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct normalised line, with its hash (``line``) and line ``numbers``.

    Normalisation trims whitespace and lowercases ASCII letters. Blank lines are skipped.
    """
    return_type = "array<struct<line: binary, numbers: array<int>>>"
    hashed = docs.select(
        *row_key(),
        map_column_chunks(_hash_lines, return_type, F.col("text")).alias("lines"),
    )
    return hashed.select(*ROW_KEY, F.inline_outer("lines")).where("line IS NOT NULL")


def drop_lines(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame, prefix: str = ""
) -> DataFrame:
    """Remove the lines listed in ``hashes_to_drop``, a materialized table of hashes, from each document.

    ``lines`` is the output of :func:`hash_document_lines` for ``docs``.
    """
    matched_lines = join_lookup(lines, hashes_to_drop, "line", "left_semi")
    edits = materialize(
        matched_lines.groupBy(*ROW_KEY).agg(
            F.flatten(F.collect_set("numbers")).alias("edits")
        )
    )
    temp_column = temp_column_name()
    dropped_indices = F.col(temp_column)

    def apply_edits(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
        )
        text = F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")
        return F.struct(
            F.when(dropped_indices.isNull(), F.col("text"))
            .otherwise(text)
            .alias("text"),
            F.size(all_lines).cast("long").alias(f"{prefix}n_lines"),
            F.coalesce(F.array_size(dropped_indices), F.lit(0))
            .cast("long")
            .alias(f"{prefix}n_dropped"),
        )

    return with_struct_fields(
        with_edits(docs, edits, temp_column),
        let(F.split(null_to_empty("text"), "\n"), apply_edits),
    ).drop(temp_column)


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4, prefix: str = ""
) -> DataFrame:
    """Remove lines from ``text`` whose normalised form appears in at least ``min_documents`` documents.

    The corpus is hash-partitioned into ``batches`` that are added to one :class:`LineIndex`; the batch count
    does not affect the result. Keeps every row, and adds ``n_lines`` (the original line count) and
    ``n_dropped``, both prefixed with ``prefix``.

    Null or empty text counts as one empty line and is left unchanged. Long texts are never truncated.
    Every row counts as a document, including duplicates and rows without an id. Empty input gives empty output.
    """
    if batches < 1 or min_documents < 2:
        raise ValueError(
            "there must be a batch, and a frequent line is in two documents at least"
        )
    spark = docs.sparkSession
    with scratch_folder(spark) as folder:
        batched_lines = hash_document_lines(docs).withColumn(
            "batch", F.pmod(F.hash(*ROW_KEY), F.lit(batches))
        )
        batched_lines.write.partitionBy("batch").parquet(f"{folder}/lines")
        lines = spark.read.schema(batched_lines.schema).parquet(f"{folder}/lines")
        index = LineIndex(spark, f"{folder}/index")
        for batch in range(batches):
            index.add(str(batch), lines.where(F.col("batch") == batch))
        return drop_lines(
            docs, lines, materialize(index.frequent(min_documents), folder), prefix
        )


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Group each text's line numbers by line hash. At 128 bits, collisions are negligible for any corpus."""
    hashed = []
    for text in as_bytes(texts).to_pylist():
        line_numbers_by_hash: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if key := line.strip():
                line_numbers_by_hash.setdefault(xxhash.xxh3_128_digest(key), []).append(
                    line_number
                )
        hashed.append(list(line_numbers_by_hash.items()))
    return pa.array(hashed, LINE_HASHES_TYPE)
