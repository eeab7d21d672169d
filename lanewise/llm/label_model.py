"""Estimate the accuracy of labeling functions that vote yes, vote no or abstain, without ground truth.

Each labeler has an unknown accuracy on the votes it casts, and its errors are independent of the others'.
An item's prior probability is a logistic function of its features. Expectation-maximisation estimates
both from the agreement between labelers (Dawid and Skene 1979; Raykar et al. 2010).

Spark counts each pattern of votes and features across the full dataset. These counts are sufficient
statistics, and their number is bounded by the labelers and features, regardless of dataset size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

# Initial accuracy of every labeler. Estimates are clipped so that none is perfect or worse than chance.
PRIOR_ACCURACY = 0.8
ACCURACY_RANGE = (0.55, 0.99)

# The prior's weight is this pseudo-count plus this fraction of the data. The fraction prevents heavily
# imbalanced data, at any scale, from training the model to ignore the votes.
PRIOR_PSEUDO_COUNT = 2.0
PRIOR_SHARE = 0.1

MAX_STEPS = 500
TOLERANCE = 1e-9


def vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Return -1 where ``no`` is true, otherwise 1 where ``yes`` is true, otherwise 0 (abstain)."""
    yes, no = (
        F.lit(False) if condition is None else condition for condition in (yes, no)
    )
    return F.when(no, -1).when(yes, 1).otherwise(0)


def binary_vote(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and -1 otherwise, never abstaining."""
    return F.when(condition, 1).otherwise(-1)


@dataclass(frozen=True)
class LabelModel:
    """Labeler accuracies by name, plus the bias and feature weights that define the prior log odds."""

    accuracies: dict[str, float]
    bias: float
    feature_weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        labelers: Sequence[str],
        patterns: Sequence[Row],
        prior: float,
        num_features: int = 0,
    ) -> LabelModel:
        """Fit the model to rows of ``votes`` and their ``count``, starting from the positive rate ``prior``.

        Rows may also have ``features`` and ``known``, a ground-truth label. If there are no rows, the model
        keeps its priors.
        """
        rows = [pattern.asDict() for pattern in sorted(patterns)]
        votes = np.array([row["votes"] for row in rows], float).reshape(
            -1, len(labelers)
        )
        inputs = np.array(
            [[1, *row.get("features", ())] for row in rows], float
        ).reshape(-1, 1 + num_features)
        counts = np.array([row["count"] for row in rows], float)
        known_labels = np.array([row.get("known", 0) for row in rows], int)

        vote_counts = counts @ np.abs(votes)
        pseudo_counts = PRIOR_PSEUDO_COUNT + PRIOR_SHARE * vote_counts
        l2_penalty = PRIOR_PSEUDO_COUNT + PRIOR_SHARE * counts.sum()
        prior_weights = np.array([_logit(prior), *[0.0] * num_features])
        accuracies = np.full(len(labelers), PRIOR_ACCURACY)
        weights = prior_weights
        for _ in range(MAX_STEPS):
            prior_probs = _sigmoid(inputs @ weights)
            posteriors = np.where(
                known_labels,
                known_labels > 0,
                _sigmoid(inputs @ weights + votes @ _logit(accuracies)),
            )
            correct_counts = (counts * posteriors) @ (votes > 0) + (
                counts * (1 - posteriors)
            ) @ (votes < 0)
            new_accuracies = np.clip(
                (correct_counts + pseudo_counts * PRIOR_ACCURACY)
                / (vote_counts + pseudo_counts),
                *ACCURACY_RANGE,
            )
            # Use the upper bound on the logistic loss's curvature so that the Newton step never overshoots.
            gradient = inputs.T @ (counts * (posteriors - prior_probs)) - l2_penalty * (
                weights - prior_weights
            )
            step = np.linalg.solve(
                inputs.T * counts @ inputs / 4 + l2_penalty * np.eye(len(weights)),
                gradient,
            )
            max_change = max(
                np.abs(step).max(), np.abs(new_accuracies - accuracies).max()
            )
            accuracies = new_accuracies
            weights = weights + step
            if max_change < TOLERANCE:
                break
        return cls(
            dict(zip(labelers, accuracies.tolist(), strict=True)),
            float(weights[0]),
            tuple(weights[1:].tolist()),
        )

    def probability(self, votes: Column, features: Column | None = None) -> Column:
        """Return the posterior probability that an item is positive, given its vote and feature arrays."""
        weights = [
            *(float(_logit(accuracy)) for accuracy in self.accuracies.values()),
            *self.feature_weights,
        ]
        inputs = votes if features is None else F.concat(votes, features)
        terms = F.zip_with(inputs, F.lit(weights), lambda value, weight: value * weight)
        return 1 / (
            1
            + F.exp(
                -F.aggregate(terms, F.lit(self.bias), lambda total, term: total + term)
            )
        )


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))
