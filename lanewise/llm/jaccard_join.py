"""Cluster near-duplicate documents by exact Jaccard similarity of word shingles, with no false negatives or positives.

This uses prefix filtering: with all shingles in one global order, rarest first, two similar sets must share
a shingle in their *prefixes*. A rare shingle is a selective signature by itself. A frequent one is not, so a
prefix that includes frequent shingles is extended and indexed by their pairs or triples, which are selective
again (Wang et al. 2016, "Local similarity search for unstructured text"). Documents that share a signature
are then verified against their full shingle sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.components import connected_components
from lanewise.llm.joins import (
    with_text_join_hint,
    with_join_hint,
    join_lookup,
    temp_column_name,
)
from lanewise.llm.shingles import (
    SKETCH_WORDS,
    min_overlap,
    parity_sketch,
    shingle_set,
    find_unmatchable_docs,
)
from lanewise.llm.texts import chunk_slices
from lanewise.sources.folders import Materializer, scratch_tables, materialize

# Maximum number of sets containing a shingle for it to be indexed alone or in pairs; above that, triples are used.
MAX_SINGLE_FREQUENCY = 8
MAX_PAIR_FREQUENCY = 256

# Members per signature that are compared with all others in the second pass, and the growth factor per pass.
FIRST_PROBES = 32
PROBE_GROWTH = 32


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents link if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, compared using integer arithmetic. Null or blank texts have no shingles and no links. Texts
    are never truncated. Rows with the same id are treated as one document, with the union of their links
    and the largest shingle count. Rows with a null id and extra columns are ignored. Empty input produces
    empty output.
    """
    min_similarity = _validate_params(width, threshold)
    with scratch_tables(docs.sparkSession) as materializer:
        members, sets = _build_distinct_sets(docs, width, min_similarity, materializer)
        copies = members.where("doc_id != id").select("doc_id", "id")
        roots = _find_components(
            materializer(_build_signature_index(sets, min_similarity, materializer)),
            sets,
            copies,
            min_similarity,
            materializer,
        )
        sizes = members.groupBy("doc_id").agg(F.max("size").alias("size"))
        labelled = sizes.join(roots, F.col("doc_id") == F.col("node"), "left")
        return materialize(
            labelled.selectExpr(
                "doc_id",
                "bigint(size) AS n_shingles",
                "coalesce(root, doc_id) AS component_id",
            )
        )


def jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find every link behind :func:`jaccard_components`, for callers that need the individual pairs.

    Returns each ``doc_id`` with the smallest ``id`` that has the same shingle set, and all links between
    those ids as ``id`` and the smaller ``other``. The number of links grows quadratically with cluster size.
    """
    min_similarity = _validate_params(width, threshold)
    with scratch_tables(docs.sparkSession) as materializer:
        members, sets = _build_distinct_sets(docs, width, min_similarity, materializer)
        index = materializer(_build_signature_index(sets, min_similarity, materializer))
        candidates = join_lookup(
            index,
            index.selectExpr("signature", "(id, size, lacking) AS probe"),
            "signature",
        )
        links = _verify_candidates(
            candidates.where("id > probe.id").where(
                _passes_positional_filter(min_similarity)
            ),
            sets,
            min_similarity,
            materializer,
        )
        return materialize(members.select("doc_id", "id").distinct()), materialize(
            links
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each component of :func:`jaccard_components`.

    If several rows have that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    key_col = temp_column_name()
    is_repeated_col = temp_column_name()
    near_duplicate_ids = (
        jaccard_components(docs, width, threshold)
        .where("doc_id != component_id")
        .select("doc_id", F.lit(False))
    )
    repeated_ids = (
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True))
    )
    flagged_ids = (
        near_duplicate_ids.union(repeated_ids)
        .toDF(key_col, is_repeated_col)
        .groupBy(key_col)
        .agg(F.min(is_repeated_col).alias(is_repeated_col))
    )
    flagged_ids = materialize(flagged_ids)
    join_condition = F.col("doc_id") == F.col(key_col)
    unflagged_docs = docs.join(
        with_text_join_hint(flagged_ids), join_condition, "left_anti"
    )
    if flagged_ids.where(is_repeated_col).isEmpty():
        return unflagged_docs
    versions = docs.join(
        with_text_join_hint(flagged_ids.where(is_repeated_col)),
        join_condition,
        "left_semi",
    )
    deduplicated = versions.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias(key_col)
    )
    return unflagged_docs.union(deduplicated.select(f"{key_col}.*"))


def compute_signatures(
    shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict[int, int]:
    """Compute the signatures of a shingle set. ``counts`` holds the number of sets containing each ``frequent`` shingle.

    Shingles are partitioned into classes, and a class of arity k is indexed by its k-combinations. Another
    set matches none of these only if it contains at most k - 1 shingles of the class. The prefix is extended
    until a set that matches no signature must be missing too many shingles to meet the threshold. Each
    signature maps to the minimum number of shingles missing from a set that matches no earlier signature.

    Each arity is hash-partitioned into several classes, so that each holds only a few of the set's shingles.
    Both sets must use the same number of classes, derived from the smaller set's size rounded down to a power of two.
    """
    size = len(shingles)
    overlap = min_overlap(len(shingles), threshold)
    prefix_length = size - overlap + 1
    rare = shingles[~np.isin(shingles, frequent)][:prefix_length].tolist()
    signatures = {shingle: num_missing for num_missing, shingle in enumerate(rare)}
    if len(rare) == prefix_length:
        return signatures
    by_frequency = sorted(zip(counts.tolist(), frequent.tolist(), strict=True))
    for exponent in range(overlap.bit_length() - 1, size.bit_length()):
        # A pair class plus a triple class allow three shared shingles without a match; the total must be below the overlap.
        num_classes = (min_overlap(2**exponent, threshold) - 1) // 3
        shingles_by_class, num_missing = defaultdict(list), len(rare)
        for count, shingle in by_frequency:
            arity = 1 if not num_classes else 2 if count <= MAX_PAIR_FREQUENCY else 3
            class_shingles = shingles_by_class[arity, shingle % max(num_classes, 1)]
            for combination in combinations(class_shingles, arity - 1):
                signature = reduce(xor, combination, shingle)
                signatures[signature] = min(
                    num_missing, signatures.get(signature, num_missing)
                )
            class_shingles.append(shingle)
            num_missing += len(class_shingles) >= arity
            if num_missing == prefix_length:
                break
    return signatures


def _validate_params(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has a word at least, and the threshold is above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_distinct_sets(
    docs: DataFrame, width: int, threshold: Fraction, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each ``doc_id`` with its set's ``size`` and ``id``, and the ``shingles`` of the sets that may link.

    Identical sets are deduplicated under their smallest id, so exact duplicates add no comparison cost.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    unmatchable = materializer(find_unmatchable_docs(texts, width, threshold))
    id_counts = texts.groupBy("doc_id").count().join(unmatchable, "doc_id", "left")
    candidate_ids = materializer(
        id_counts.where("size IS NULL OR count > 1").select("doc_id")
    )
    sets = texts.join(with_text_join_hint(candidate_ids), "doc_id", "left_semi")
    sets = sets.select("doc_id", shingle_set(F.col("text"), width).alias("shingles"))
    fingerprint = F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))
    sets = materializer(
        sets.withColumns({"size": F.size("shingles"), "fingerprint": fingerprint})
    )

    by_fingerprint = sets.where("size > 0").groupBy("fingerprint")
    distinct_sets = materializer(
        by_fingerprint.agg(
            F.min("doc_id").alias("id"), F.any_value("shingles").alias("shingles")
        )
    )
    with_set_ids = join_lookup(
        sets.drop("shingles"), distinct_sets, "fingerprint", "left"
    )
    members = with_set_ids.selectExpr(
        "doc_id", "size", "coalesce(id, doc_id) AS id"
    ).union(unmatchable.select("*", "doc_id"))
    return materializer(members), distinct_sets.select("id", "shingles")


def _build_signature_index(
    sets: DataFrame, threshold: Fraction, materializer: Materializer
) -> DataFrame:
    """Build an inverted index with one row per set and signature. ``rare`` is the set's number of rare shingles."""
    postings = sets.select("id", F.explode("shingles").alias("shingle"))
    frequent = materializer(
        postings.groupBy("shingle").count().where(F.col("count") > MAX_SINGLE_FREQUENCY)
    )
    frequent_by_set = (
        join_lookup(postings, frequent, "shingle")
        .groupBy("id")
        .agg(F.expr("collect_list((shingle, count)) AS frequent"))
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["shingles"])
        ):
            rows = []
            for set_id, shingles, frequent_entries in zip(
                batch["id"], batch["shingles"], batch["frequent"], strict=True
            ):
                shingles, (frequent_shingles, counts) = (
                    shingles.values.to_numpy(),
                    frequent_entries.values.flatten(),
                )
                # Two sets can share an id, in which case each receives the frequent shingles of both.
                frequent_shingles, indices, _ = np.intersect1d(
                    frequent_shingles.to_numpy(), shingles, return_indices=True
                )
                signatures = compute_signatures(
                    shingles, frequent_shingles, counts.to_numpy()[indices], threshold
                )
                set_metadata = np.tile(
                    [
                        [set_id.as_py()],
                        [len(shingles)],
                        [len(shingles) - len(frequent_shingles)],
                    ],
                    len(signatures),
                )
                rows.append(
                    np.vstack(
                        [list(signatures), list(signatures.values()), set_metadata]
                    )
                )
            yield pa.record_batch(
                list(np.hstack(rows)), ["signature", "lacking", "id", "size", "rare"]
            )

    with_frequent = (
        with_join_hint(sets)
        .join(frequent_by_set, "id", "left")
        .withColumn("frequent", F.coalesce("frequent", F.array()))
    )
    return with_frequent.mapInArrow(
        generate_signatures,
        "signature long, lacking long, id long, size long, rare long",
    )


def _find_components(
    index: DataFrame,
    sets: DataFrame,
    copies: DataFrame,
    threshold: Fraction,
    materializer: Materializer,
) -> DataFrame:
    """Find the connected components without enumerating all pairs per signature, which may be too many.

    First, each signature's members are compared with a representative, the one with the fewest rare shingles.
    This connects nearly every near-duplicate cluster. After that only cross-component pairs matter, and each
    has a member outside the signature's largest component. Those members are used as probes: they are compared
    with all other members and then removed, in batches that grow with each pass, until none remain. Most of
    these pairs fall just below the threshold, and sketches reject them without fetching their sets.
    """
    representatives = index.groupBy("signature").agg(
        F.expr("min((rare, id, size, lacking)) AS probe"), F.count("*").alias("n")
    )
    shared_postings = join_lookup(
        index, materializer(representatives.where("n > 1").drop("n")), "signature"
    )
    pending = materializer(shared_postings.where("id != probe.id"))
    links = _verify_candidates(
        pending.where(_passes_positional_filter(threshold)),
        sets,
        threshold,
        materializer,
    )
    roots = connected_components(copies.union(links), materializer)
    num_probes = FIRST_PROBES
    sketches = materializer(
        sets.select("id", parity_sketch(F.col("shingles")).alias("sketch"))
    )
    while True:
        labelled = join_lookup(
            pending.drop("root"), roots.withColumnRenamed("node", "id"), "id", "left"
        )
        labelled = labelled.selectExpr(
            "signature", "id", "size", "lacking", "coalesce(root, id) AS root"
        )
        signature_stats = (
            labelled.groupBy("signature", "root").count().groupBy("signature")
        )
        signature_stats = signature_stats.agg(
            F.expr("max((count, root)).root AS largest"),
            F.expr("sum(count) - max(count) AS outside"),
        )
        split_signatures = materializer(signature_stats.where("outside > 0"))
        max_outside = split_signatures.agg(F.max("outside")).first()[0]
        if not max_outside:
            return roots
        is_probe = F.expr(
            f"root != largest AND pmod(xxhash64(id), {2**40}) / {2**40} * outside < {num_probes}"
        )
        members = materializer(
            join_lookup(
                join_lookup(labelled, split_signatures, "signature"), sketches, "id"
            ).withColumn("is_probe", is_probe)
        )
        probes = members.where("is_probe").selectExpr(
            "signature", "(id, size, lacking, root, sketch) AS probe"
        )
        candidates = join_lookup(members, probes, "signature").where(
            "root != probe.root AND (NOT is_probe OR id > probe.id)"
        )
        links = materializer(
            _verify_candidates(
                candidates.where(
                    _passes_positional_filter(threshold)
                    & _passes_sketch_filter(threshold)
                ),
                sets,
                threshold,
                materializer,
            )
        )
        if not links.isEmpty():
            roots = connected_components(roots.union(links), materializer)
        if max_outside <= num_probes:
            return roots
        pending = members.where("NOT is_probe")
        num_probes = num_probes * PROBE_GROWTH


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    overlap_weight = threshold.denominator + threshold.numerator
    size_weight = threshold.numerator
    return (
        overlap.cast("long") * overlap_weight
        >= (size.cast("long") + other_size) * size_weight
    )


def _passes_positional_filter(threshold: Fraction) -> Column:
    """Check whether a member and a probe can meet the threshold, assuming this is their first shared signature."""
    max_overlap = F.expr("least(size - lacking, probe.size - probe.lacking)")
    return _meets_threshold(max_overlap, F.col("size"), F.col("probe.size"), threshold)


def _passes_sketch_filter(threshold: Fraction) -> Column:
    """Check whether a member and a probe can meet the threshold, given the overlap bound from their sketches."""
    hamming_distance_sql = " + ".join(
        f"bit_count(sketch[{word}] ^ probe.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    max_overlap = F.expr(f"(size + probe.size - ({hamming_distance_sql})) DIV 2")
    return _meets_threshold(max_overlap, F.col("size"), F.col("probe.size"), threshold)


def _verify_candidates(
    candidates: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    materializer: Materializer,
) -> DataFrame:
    pairs = materializer(candidates.selectExpr("id", "probe.id AS other").distinct())
    probe_sets = join_lookup(
        sets.toDF("other", "other_shingles"),
        pairs.select("other").distinct(),
        "other",
        "left_semi",
    )
    paired_sets = join_lookup(sets, pairs, "id").join(materializer(probe_sets), "other")
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_link = _meets_threshold(
        overlap, F.size("shingles"), F.size("other_shingles"), threshold
    )
    return paired_sets.where(is_link).select("id", "other")
