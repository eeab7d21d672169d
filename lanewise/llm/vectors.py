"""Per-task helpers that compute double-precision cosine similarity over bounded blocks of embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lanewise.llm.texts import sizes_to_offsets

EDGE_SCHEMA = "id long, neighbour long, cosine double"
EDGES_PER_BATCH = 2**17

# Parallel arrays of ids, neighbour ids and cosine similarities.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorBlock:
    """A block of ids and their unit vectors, stored as the rows of a matrix."""

    ids: np.ndarray
    units: np.ndarray

    def cosines(self, other: VectorBlock) -> np.ndarray:
        """Return pairwise cosine similarities with ``other``, with self-pairs set to negative infinity."""
        return np.where(
            self.ids[:, None] == other.ids, -np.inf, self.units @ other.units.T
        )

    def nearest(
        self,
        other: VectorBlock,
        threshold: float,
        min_neighbours: int,
        max_neighbours: int,
    ) -> Edges:
        """Return up to ``max_neighbours`` edges per row with similarity at or above ``threshold``.

        Rows with too few matches are padded to ``min_neighbours`` with the next nearest. Rows with too many
        are sampled at random, because the nearest matches would all lie in the densest part of a cluster
        and never connect to the rest of it.
        """
        cosines = self.cosines(other)
        selected = cosines >= threshold
        rows = np.arange(len(self.ids))[:, None]
        exceeds_limit = selected.sum(axis=1, keepdims=True) > max_neighbours
        if exceeds_limit.any():
            random_keys = np.where(
                selected, np.random.default_rng(0).random(selected.shape), 1
            )
            selected &= (
                random_keys
                < np.partition(random_keys, max_neighbours, axis=1)[:, [max_neighbours]]
            )
        top_k = np.argpartition(
            -cosines, min(min_neighbours, len(other.ids)) - 1, axis=1
        )[:, :min_neighbours]
        selected[rows, top_k] |= ~exceeds_limit
        rows, columns = np.nonzero(selected & np.isfinite(cosines))
        return self.ids[rows], other.ids[columns], cosines[rows, columns]


class VectorBatch:
    """The ``id`` and ``embedding`` columns of an Arrow batch. Vectors must be non-zero but may differ in dimension."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch["id"].to_numpy()
        self.dimensions = batch["embedding"].value_lengths().to_numpy()
        self._values, self._offsets = batch[
            "embedding"
        ].flatten().to_numpy(), sizes_to_offsets(self.dimensions)

    def block(self, rows: slice | np.ndarray) -> VectorBlock:
        """L2-normalize rows of equal dimension. Scaling by the largest component first prevents overflow."""
        indices = self._offsets[:-1][rows, None] + np.arange(self.dimensions[rows][0])
        values = self._values[indices].astype(np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        return VectorBlock(
            self.ids[rows],
            values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None],
        )

    def blocks(self, size: int) -> Iterator[tuple[np.ndarray, VectorBlock]]:
        """Yield ``(row indices, block)`` pairs covering the batch, with at most ``size`` rows per block."""
        for dimension in np.unique(self.dimensions):
            row_indices = np.flatnonzero(self.dimensions == dimension)
            for start in range(0, len(row_indices), size):
                yield row_indices[start : start + size], self.block(
                    row_indices[start : start + size]
                )


def iter_comparison_slices(
    sides: np.ndarray, cells: Iterable[slice]
) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices to compare in each cell: side 0 against itself, otherwise side 1 against side 2."""
    for cell in cells:
        right_start = cell.start + np.searchsorted(sides[cell], 2)
        if sides[cell.start] == 0:
            yield cell, cell
        elif cell.start < right_start < cell.stop:
            yield slice(cell.start, right_start), slice(right_start, cell.stop)


def iter_edge_batches(
    edge_chunks: Iterable[Edges], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges as Arrow batches. Edges at or above ``threshold`` are emitted once in each direction."""

    def build_batch(chunks: list[Edges]) -> pa.RecordBatch:
        ids, neighbours, cosines = map(np.concatenate, zip(*chunks, strict=True))
        is_match = cosines >= threshold
        endpoints = [
            np.append(ids, neighbours[is_match]),
            np.append(neighbours, ids[is_match]),
        ]
        edges = pa.table(
            [*endpoints, np.append(cosines, cosines[is_match])],
            ["id", "neighbour", "cosine"],
        )
        deduplicated = edges.group_by(["id", "neighbour"], use_threads=False).aggregate(
            [("cosine", "max")]
        )
        return pa.record_batch(
            [column.combine_chunks() for column in deduplicated.columns],
            edges.column_names,
        )

    buffer, row_count = [], 0
    for edges in edge_chunks:
        buffer.append(edges)
        row_count += len(edges[0])
        if row_count >= EDGES_PER_BATCH:
            yield build_batch(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield build_batch(buffer)
