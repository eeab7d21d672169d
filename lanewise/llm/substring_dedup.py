"""Remove long passages that also appear in an earlier document.

Repeated passages are the deep internal nodes of the corpus's suffix tree. The tree is too large for one machine,
but its subtrees are independent (Mansour et al. 2011, "ERA"). Suffixes are therefore partitioned by prefix,
extending frequent prefixes until every group fits in memory. Each task builds the
subtrees of one group. See :mod:`lanewise.llm.suffix_trees` for how suffixes are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.joins import (
    ROW_KEY,
    with_text_join_hint,
    join_lookup,
    temp_column_name,
    row_key,
    get_shuffle_partitions,
    with_edits,
    with_struct_fields,
)
from lanewise.llm.suffix_trees import Leaves, find_first_documents
from lanewise.llm.texts import Words, as_lists, chunk_slices, iter_text_chunks
from lanewise.sources.folders import Materializer, scratch_tables, materialize

# Average number of full-capacity prefixes whose subtrees a task builds at once.
PREFIXES_PER_GROUP = 8


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, leaves_per_prefix: int = 2000
) -> DataFrame:
    """Remove from ``text`` every ``window``-word passage that also occurs under a smaller ``doc_id``. Keeps all rows.

    Words are compared exactly, ignoring the whitespace between them, and all windows are matched on the original
    input. Adds ``n_words``, ``n_removed`` and ``removed``, the deleted word ranges as ``[start, stop)``.
    ``leaves_per_prefix`` bounds a task's memory use and does not affect the result.

    Null or empty text has no words and is unchanged. Texts are searched in full, regardless of length. Passages
    repeated only within one id are kept, so duplicate rows get the same result. Rows with a null id are
    unchanged and do not affect other rows. Empty input produces an empty result.
    """
    if window < 1 or leaves_per_prefix < 1:
        raise ValueError("a window has a word at least, and a prefix a leaf")
    texts_df = (
        docs.select(*row_key(), "text")
        .toDF("doc_id", "part", "text")
        .dropna(subset="doc_id")
    )
    stem_lengths = sorted({max(window * thirds // 3, 1) for thirds in (1, 2, 3)})
    with scratch_tables(docs.sparkSession) as checkpoint:
        repeats_df = _find_repeated_windows(
            texts_df, window, stem_lengths, leaves_per_prefix, checkpoint
        )
        packed_ranges = F.collect_set(F.expr(f"shiftleft(first, 32) + last + {window}"))
        edits_df = materialize(
            repeats_df.groupBy("doc_id", "part")
            .agg(F.sort_array(packed_ranges))
            .toDF(*ROW_KEY, "edits")
        )
    edits_col = temp_column_name()
    return_type = "text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    return with_struct_fields(
        with_edits(docs, edits_df, edits_col),
        F.arrow_udf(_remove_word_ranges, return_type)("text", edits_col),
    ).drop(edits_col)


def _find_repeated_windows(
    texts_df: DataFrame,
    window: int,
    stem_lengths: list[int],
    leaves_per_prefix: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Find runs of windows (``first`` to ``last``) per ``doc_id`` and ``part`` that occur in an earlier ``source``.

    A prefix cannot be longer than the stem, since matching leaves are only guaranteed to share the stem. If it is
    still too frequent at that length, such as a stock phrase used in many contexts, its leaves are searched
    recursively as separate texts with a longer stem. The last stem is the full window, which only equal leaves share.
    """
    occurrences_df = checkpoint(_hash_leaves(texts_df, window, stem_lengths[0]))
    # A leaf whose stem occurs in only one document cannot be part of a cross-document repeat.
    stems_df = occurrences_df.groupBy("stem").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_df = join_lookup(
        occurrences_df,
        checkpoint(stems_df.where("is_shared").select("stem")),
        "stem",
        "left_semi",
    )
    shared_df = checkpoint(
        shared_df.selectExpr("doc_id", "part", "start", "(stem, content) AS leaf")
    )

    # Deduplicate leaves before building the tree, keeping the occurrence in the earliest document.
    first_occurrences_df = (
        shared_df.groupBy("leaf")
        .agg(F.expr("min((doc_id, part, start)) AS place"))
        .select("place.*")
    )
    starts_df = checkpoint(
        first_occurrences_df.groupBy("doc_id", "part").agg(
            F.collect_list("start").alias("starts")
        )
    )
    depths = sorted(
        {
            min(2**power, stem_lengths[0])
            for power in range(stem_lengths[0].bit_length() + 1)
        }
    )
    leaves_df = checkpoint(
        _extract_leaves(
            texts_df.join(with_text_join_hint(starts_df), ["doc_id", "part"]),
            window,
            depths,
        ).distinct()
    )

    prefixed_df = _with_prefix(leaves_df, len(depths), leaves_per_prefix, checkpoint)
    n_groups = max(
        leaves_df.count() // (leaves_per_prefix * PREFIXES_PER_GROUP) + 1,
        2 * get_shuffle_partitions(texts_df),
    )
    grouped = (
        prefixed_df.dropna(subset="prefix")
        .withColumn("group", F.pmod("prefix", F.lit(n_groups)))
        .groupBy("group")
    )
    repeats_df = grouped.applyInArrow(
        lambda group: _find_subtree_repeats(group, window),
        "leaf struct<stem: long, content: long>, first long, last long, source long",
    )
    overflow_df = prefixed_df.where("prefix IS NULL")
    if not overflow_df.isEmpty():
        self_matches_df = overflow_df.selectExpr(
            "leaf", "0L", f"length - {window}", "doc_id"
        )
        leaf_texts_df = checkpoint(
            overflow_df.selectExpr("doc_id", "leaf AS part", "text")
        )
        repeats_df = repeats_df.union(self_matches_df).union(
            _find_repeated_windows(
                leaf_texts_df, window, stem_lengths[1:], leaves_per_prefix, checkpoint
            ).drop("doc_id")
        )
    matches_df = join_lookup(shared_df, checkpoint(repeats_df), "leaf").where(
        "source < doc_id"
    )
    return matches_df.selectExpr(
        "doc_id", "part", "start + first AS first", "start + last AS last", "source"
    )


def _hash_leaves(texts_df: DataFrame, window: int, stem_length: int) -> DataFrame:
    """Return one row per leaf with its ``start`` word index and its ``stem`` and ``content`` hashes."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            words = Words.of(batch["text"])
            leaves = Leaves(words, window, stem_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(leaves.owners),
                    "part": batch["part"].take(leaves.owners),
                    "start": (leaves.firsts - words.bounds[leaves.owners]).astype(
                        np.int32
                    ),
                    "stem": leaves.fingerprints(leaves.anchors, stem_length),
                    "content": leaves.fingerprints(leaves.firsts, leaves.lengths),
                }
            )

    part_type = texts_df.schema["part"].dataType.simpleString()
    return texts_df.mapInArrow(
        hash_partition,
        f"doc_id long, part {part_type}, start int, stem long, content long",
    )


def _extract_leaves(texts_df: DataFrame, window: int, depths: list[int]) -> DataFrame:
    """Extract the leaves at each row's ``starts``, with their text and prefix hashes at the given depths."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            words = Words.of(batch["text"])
            leaves = Leaves(words, window, depths[-1])
            text_idx = np.repeat(
                np.arange(len(batch)), batch["starts"].value_lengths().to_numpy()
            )
            leaf_starts = words.bounds[text_idx] + batch["starts"].flatten().to_numpy()
            leaf_idx = np.searchsorted(leaves.firsts, leaf_starts)
            anchors, lengths = leaves.anchors[leaf_idx], leaves.lengths[leaf_idx]
            prefixes = np.column_stack(
                [leaves.fingerprints(anchors, depth) for depth in depths]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "stem": prefixes[:, -1],
                    "content": leaves.fingerprints(leaf_starts, lengths),
                    "prefixes": as_lists(
                        prefixes.ravel(), np.arange(0, prefixes.size + 1, len(depths))
                    ),
                    "anchor": anchors - leaf_starts,
                    "length": lengths,
                    "text": words.passages(leaf_starts, lengths),
                }
            )

    schema = "doc_id long, stem long, content long, prefixes array<long>, anchor long, length long, text string"
    return (
        texts_df.mapInArrow(extract_partition, schema)
        .withColumn("leaf", F.struct("stem", "content"))
        .drop("stem", "content")
    )


def _with_prefix(
    leaves_df: DataFrame,
    n_depths: int,
    leaves_per_prefix: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Add each leaf's shortest ``prefix`` shared by at most ``leaves_per_prefix`` leaves, or null if there is none."""
    counts_df = (
        leaves_df.select(F.explode("prefixes").alias("prefix"))
        .groupBy("prefix")
        .count()
    )
    frequent_df = checkpoint(
        counts_df.where(F.col("count") > leaves_per_prefix).select("prefix")
    )
    joined_df, candidates = leaves_df, []
    for depth in range(n_depths):
        prefix = F.col("prefixes")[depth]
        match_col = f"common_{depth}"
        joined_df = join_lookup(
            joined_df, frequent_df.toDF(match_col), prefix == F.col(match_col), "left"
        )
        candidates.append(F.when(F.isnull(match_col), prefix))
    return joined_df.select(
        "doc_id",
        "leaf",
        "anchor",
        "length",
        "text",
        F.coalesce(*candidates).alias("prefix"),
    )


def _find_subtree_repeats(group: pa.Table, window: int) -> pa.Table:
    words = Words.of(group["text"].combine_chunks())
    leaf_idx, *run_columns = find_first_documents(
        words, group["anchor"].to_numpy(), group["doc_id"].to_numpy(), window
    )
    leaf_keys = (
        group["leaf"]
        .take(leaf_idx)
        .cast(pa.struct([("stem", pa.int64()), ("content", pa.int64())]))
    )
    return pa.table([leaf_keys, *run_columns], ["leaf", "first", "last", "source"])


def _remove_word_ranges(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Remove word ranges and their trailing whitespace. Ranges must be sorted, each packed into one integer."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for texts, edits in (
        (texts[chunk], edits[chunk])
        for texts, edits in batches
        for chunk in chunk_slices(texts)
    ):
        words, cleaned_texts = Words.of(texts), texts.to_pylist()
        removed = [_merge_ranges(ranges or []) for ranges in edits.to_pylist()]
        for row, ranges in enumerate(removed):
            if ranges:
                text_start = words.offsets[row]
                text_end = words.offsets[row + 1] - 1
                word_starts = np.append(
                    words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
                )
                retained_spans = np.concatenate(
                    [[text_start], word_starts[np.ravel(ranges)], [text_end]]
                ).reshape(-1, 2)
                cleaned_texts[row] = b"".join(
                    words.data[start:stop].tobytes() for start, stop in retained_spans
                ).decode()
        n_removed = pa.array(
            [sum(stop - start for start, stop in ranges) for ranges in removed],
            pa.int64(),
        )
        fields = [
            pa.array(cleaned_texts, pa.string()),
            pa.array(words.counts),
            n_removed,
            pa.array(removed, spans_type),
        ]
        yield pa.StructArray.from_arrays(
            fields, ["text", "n_words", "n_removed", "removed"]
        )


def _merge_ranges(packed_ranges: list[int]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in (divmod(packed, 2**32) for packed in packed_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
