"""Weak supervision: estimate the accuracy of labelling functions from their agreement, without ground truth.

Implements the model of A. Dawid and A. Skene (1979). Each document is either good or in one of a few flaw classes.
Labelling functions are conditionally independent given the class, each with its own per-class accuracy. Abstentions
carry no information. With a single bad class, functions that detect one flaw would outvote those that detect another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# A vote has three possible values, so at most 3^12 vote patterns are collected to the driver.
MAX_LABELLING_FUNCTIONS = 12
# Priors, and their weight as a pseudo-count of documents.
PRIOR_GOOD = 0.8
PRIOR_ACCURACY = 0.8
PRIOR_PSEUDO_COUNT = 2.0
MAX_EM_ITERATIONS = 500
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that votes good at or beyond ``good``, bad at or beyond ``bad``, and abstains in between.

    Texts with fewer than ``min_words`` words never get a bad vote. ``flaw`` is the flaw class that the rule detects.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 5
    flaw: str = "form"

    def vote(self, signals: Column) -> Column:
        scaled_signal = (signals[self.signal] - self.bad) / (self.good - self.bad)
        is_bad = (scaled_signal <= 0) & (signals["words"] >= self.min_words)
        return (
            F.when(signals["words"] == 0, ABSTAIN)
            .when(scaled_signal >= 1, GOOD)
            .when(is_bad, BAD)
            .otherwise(ABSTAIN)
        )


@dataclass(frozen=True)
class LabelModel:
    """Class priors and per-class labelling function accuracies, with the good class first and then each flaw."""

    shares: np.ndarray
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        # Clamp so that a labelling function can be uninformative but never inverted, which prevents label switching.
        p_good_vote = np.vstack(
            [
                self.accuracies[0],
                np.minimum(1 - self.accuracies[1:], self.accuracies[0]),
            ]
        )
        log_joint = (
            np.log(self.shares)
            + (votes == GOOD) @ np.log(p_good_vote).T
            + (votes == BAD) @ np.log1p(-p_good_vote).T
        )
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))


def fit_label_model(
    votes: DataFrame, labellers: Sequence[LabellingFunction]
) -> LabelModel:
    """Fit the model by expectation-maximisation on all rows of ``votes``, aggregated in Spark to a count per pattern."""
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    pattern_counts = sorted(votes.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], float)

    # Initialize from bad votes only, because a labelling function votes good on flaws that it cannot detect.
    flaws = np.array([labeller.flaw for labeller in labellers])
    bad_vote_counts = (patterns == BAD).astype(float) @ (
        flaws[:, None] == np.unique(flaws)
    )
    odds = np.column_stack([np.ones(len(patterns)), 2**bad_vote_counts - 1])
    posteriors = odds / odds.sum(axis=1, keepdims=True)
    for _ in range(MAX_EM_ITERATIONS):
        model = _run_m_step(patterns, posteriors.T * counts)
        prev_posteriors = posteriors
        posteriors = model.posteriors(patterns)
        if np.abs(posteriors - prev_posteriors).max(initial=0) < TOLERANCE:
            break
    return model


def _run_m_step(patterns: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Estimate the model parameters from the expected document counts per class and vote pattern."""
    correct = np.vstack(
        [
            expected_counts[0] @ (patterns == GOOD),
            expected_counts[1:] @ (patterns == BAD),
        ]
    )
    accuracies = (correct + PRIOR_ACCURACY * PRIOR_PSEUDO_COUNT) / (
        expected_counts @ (patterns != ABSTAIN) + PRIOR_PSEUDO_COUNT
    )
    num_flaws = len(expected_counts) - 1
    class_counts = expected_counts.sum(axis=1) + PRIOR_PSEUDO_COUNT * np.array(
        [PRIOR_GOOD, *[(1 - PRIOR_GOOD) / num_flaws] * num_flaws]
    )
    return LabelModel(class_counts / class_counts.sum(), accuracies)
