"""Train a classifier on labelled documents to predict the probability that a document is high quality.

Low-quality text deviates from prose in many directions, so the two are not linearly separable by their
text statistics. A Gaussian kernel separates them, and random Fourier features (Rahimi and Recht 2007)
approximate it with a fixed-size linear model. Each partition computes partial sums of the ridge
regression's normal equations, so one pass fits any number of labels. Isotonic regression then calibrates
the ridge scores into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.texts import Words, map_column_chunks, mix64, run_starts
from lanewise.sources.folders import scratch_tables

# Character classes whose fraction of a text is used as a statistic. Non-ASCII bytes count as letters.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_feeds": "\n",
}
WORD_STATISTICS = [
    "length",
    "word_length",
    "short",
    "open_with_letter",
    "close_with_letter",
    "echoes",
]
STATISTICS = [
    *CHARACTER_CLASSES,
    *WORD_STATISTICS,
    "distinct_words",
    "distinct_phrases",
]

# Statistics are standardised with this floor on the standard deviation, and z-scores are clipped to this bound.
# Otherwise a low-variance statistic, such as the digit fraction, would make every phone number an outlier.
MIN_SPREAD = 0.05
MAX_DEVIATIONS = 6.0

# Calibration uses out-of-fold scores, binned over this range.
FOLDS = 3
SCORE_RANGE = (-0.5, 1.5)
SCORE_BINS = 1000


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features that approximate a Gaussian kernel on text statistics, plus an intercept column."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatureMap:
        frequencies = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(mean), features // 2)
        )
        return cls(mean, np.maximum(stddev, MIN_SPREAD), frequencies)

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.centre) / self.spread,
                -MAX_DEVIATIONS,
                MAX_DEVIATIONS,
            )
            @ self.frequencies
        )
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([fourier_features, np.ones((len(angles), 1))])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge regression over Fourier features, with a calibration curve that maps scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is labelled 1. Null is scored as an empty string."""

        def predict_chunk(texts: pa.Array) -> pa.Array:
            scores = self.features(compute_text_statistics(texts)) @ self.weights
            # Round off floating-point noise from summation order so that identical texts get identical scores.
            return pa.array(np.interp(scores, self.scores, self.probabilities).round(9))

        return map_column_chunks(predict_chunk, "double", text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when the score is at least 0.5.

        The score depends only on the row's full text, regardless of id. Empty input gives empty output.
        """
        scored = docs.withColumn("score", self.probability(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def filter(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.where(self.probability(F.col("text")) >= min_score)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 1e-4,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on all documents whose ``quality`` in ``labels`` is 0 or 1, using only their text.

    ``bandwidth`` is the kernel width in standard deviations, and ``penalty`` is the ridge penalty per row.
    Null labels and ids are ignored, and multiple labels for a document are averaged. If no documents are
    labelled, every probability is 0.5.
    """
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    doc_statistics = docs.select(
        "doc_id",
        map_column_chunks(
            _compute_statistics_array, "array<double>", F.col("text")
        ).alias("values"),
    )
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod(F.xxhash64("values"), F.lit(FOLDS)).alias("fold")
    with scratch_tables(docs.sparkSession) as materialize_temp:
        examples = materialize_temp(
            doc_statistics.join(targets, "doc_id").select("values", "target", fold)
        )
        columns = [F.col("values")[i] for i in range(len(STATISTICS))]
        moments = examples.agg(
            F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
        ).first()
        feature_map = FourierFeatureMap.draw(
            *np.nan_to_num(np.array(moments, float)), features, bandwidth, seed
        )
        equations = _compute_normal_equations(examples, feature_map)
        total_equations = equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(total_equations - fold_equations, penalty)
                for fold_equations in equations
            ]
        )
        bins = _compute_score_bins(examples, feature_map, out_of_fold_weights)
    return QualityClassifier(
        feature_map,
        _solve_ridge(total_equations, penalty),
        *fit_isotonic_regression(bins),
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of language-independent :data:`STATISTICS` per text."""
    words = Words.of(texts)
    counts = words.counts
    doc_indices = words.owners
    hashes = words.hashes()
    lengths = words.stops - words.starts

    class_by_byte = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        class_by_byte[list(characters.encode())] = class_id
    class_ids = class_by_byte.take(words.data)
    sizes = np.diff(words.offsets)
    is_letter = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])

    def compute_class_fraction(class_id: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(class_ids == class_id), words.offsets)
            )
            / sizes
        )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(counts)) / np.maximum(counts, 1)

    def lag_hashes(offset: int) -> np.ndarray:
        return np.roll(hashes, offset) * (
            np.arange(len(hashes)) - offset >= words.bounds[doc_indices]
        )

    def compute_distinct_fraction(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(doc_indices.view(np.uint64) << 40 | values >> 24)
        return np.diff(
            np.searchsorted(run_starts(sorted_keys), words.bounds)
        ) / np.maximum(counts, 1)

    previous_hashes = lag_hashes(1)
    return np.column_stack(
        [
            *map(compute_class_fraction, range(len(CHARACTER_CLASSES))),
            np.log1p(counts),
            np.log1p(average_over_words(lengths)),
            average_over_words(lengths <= 3),
            average_over_words(is_letter[words.data[words.starts]]),
            average_over_words(is_letter[words.data[words.stops - 1]]),
            average_over_words(hashes == previous_hashes),
            compute_distinct_fraction(hashes),
            compute_distinct_fraction(
                hashes + mix64(previous_hashes + mix64(lag_hashes(2)))
            ),
        ]
    )


def fit_isotonic_regression(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of an isotonic fit to bins of (row count, score sum, target sum), ordered by score.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins or [(1, 0.5, 0.5)], float):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.array(pools).T
    return score_sums / counts, target_sums / counts


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    values = compute_text_statistics(texts)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(STATISTICS), np.int32), values.ravel()
    )


def _unpack_batch(
    batch: pa.RecordBatch, feature_map: FourierFeatureMap
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch["values"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return feature_map(statistics), batch["target"].to_numpy(), batch["fold"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold. Only the final sums are collected to the driver."""
    shape = (FOLDS, feature_map.width, feature_map.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features, targets, folds = _unpack_batch(batch, feature_map)
            for fold in range(FOLDS):
                fold_features = features[folds == fold]
                sums[fold] += fold_features.T @ np.column_stack(
                    [fold_features, targets[folds == fold]]
                )
        if sums.any():
            rows = sums.reshape(-1, shape[2])
            yield pa.record_batch({"row": np.arange(len(rows)), "sums": list(rows)})

    elementwise_sum = F.expr(
        f"array({', '.join(f'sum(sums[{column}])' for column in range(shape[2]))})"
    )
    partial_sums = examples.mapInArrow(sum_partition, "row long, sums array<double>")
    totals = np.zeros((FOLDS * shape[1], shape[2]))
    for row, sums in partial_sums.groupBy("row").agg(elementwise_sum).collect():
        totals[row] = sums
    return totals.reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the normal equations for the ridge weights.

    The intercept is not penalised, so out-of-distribution text scores close to the mean label.
    """
    gram = equations[:, :-1]
    moments = equations[:, -1]
    num_rows = gram[-1, -1]
    if not num_rows:
        return np.zeros(len(gram))
    return np.linalg.solve(
        gram + np.diag([penalty * num_rows] * (len(gram) - 1) + [0.0]), moments
    )


def _compute_score_bins(
    examples: DataFrame, feature_map: FourierFeatureMap, out_of_fold_weights: np.ndarray
) -> list[tuple[float, float, float]]:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, targets, folds = _unpack_batch(batch, feature_map)
            scores = np.einsum("ij,ij->i", features, out_of_fold_weights[folds])
            yield pa.record_batch(
                {"score": np.clip(scores, *SCORE_RANGE), "target": targets}
            )

    scored = examples.mapInArrow(score_partition, "score double, target double")
    by_bin = scored.groupBy(
        F.floor(F.col("score") * SCORE_BINS / (SCORE_RANGE[1] - SCORE_RANGE[0]))
    )
    return [
        row[1:]
        for row in sorted(
            by_bin.agg(F.count("*"), F.sum("score"), F.sum("target")).collect()
        )
    ]
