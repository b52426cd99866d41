"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. A label model estimates the reliability of each function from
these votes, and its posteriors are used as soft labels to train a logistic regression on hashed features. Only the
regression is used for scoring, so documents on which the labelling functions abstain are scored too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.blocks import map_text_blocks, to_list_array
from screentally.llm.columns import null_to_empty
from screentally.llm.label_model import LabellingFunction, LabelModel, fit_label_model
from screentally.llm.quality_features import TextProfile, extract_text_signals
from screentally.llm.training import TrainingLimits, minimise_with_adam, sigmoid
from screentally.storage.scratch import materialize, scratch_scope

LABELLING_FUNCTIONS = (
    LabellingFunction("ordinary", good=0.75, bad=0.6, min_words=20),
    LabellingFunction("short", good=0.15, bad=0.08, min_words=50),
    LabellingFunction("alphanumeric", good=0.9, bad=0.75),
    LabellingFunction("symbols", good=0.05, bad=0.2),
    LabellingFunction("capitals", good=0.1, bad=0.4),
    LabellingFunction("punctuation_runs", good=0.05, bad=0.3),
    LabellingFunction("stutter", good=0.1, bad=0.4, flaw="repetition"),
    LabellingFunction("repeated_phrases", good=0.3, bad=0.7, flaw="repetition"),
    LabellingFunction("variety", good=1.0, bad=0.6, min_words=10, flaw="repetition"),
)
DEFAULT_TRAINING_LIMITS = TrainingLimits(rows=20_000, text_bytes=32 << 20)
BUCKETS = 1 << 18
L2_PENALTY = 0.01
TRAINING_STEPS = 80


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier on hashed features, with the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            profile = TextProfile(texts)
            text_indices, bucket_ids, scales = profile.hashed_features(len(weights))
            logits = bias + scales * np.bincount(
                text_indices, weights[bucket_ids], len(texts)
            )
            return pa.array(np.where(profile.words.per_text > 0, sigmoid(logits), 0.0))

        return map_text_blocks(score_batch, text, "double")


@scratch_scope()
def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    bound: TrainingLimits = DEFAULT_TRAINING_LIMITS,
    buckets: int = BUCKETS,
) -> QualityModel:
    """Fit the label model on all ``docs`` and the classifier on a deterministic sample limited by ``bound``.

    Every row contributes votes, including duplicates. With empty input, the model accepts any text containing a word.
    """
    sample_key = F.xxhash64("doc_id", "text")
    text_bytes = F.octet_length(null_to_empty())
    votes = F.array(*(labeller.vote(F.col("signals")) for labeller in labellers)).alias(
        "votes"
    )
    signals = extract_text_signals().alias("signals")
    label_model = fit_label_model(docs.select(signals).select(votes), labellers)

    sample_df = materialize(
        bound.sample(docs, sample_key, text_bytes).select(
            sample_key.alias("ticket"), "text", signals
        )
    )
    examples = (
        sample_df.select(
            "ticket", votes, _extract_hashed_features(buckets).alias("features")
        )
        .toArrow()
        .sort_by("ticket")
    )
    targets = label_model.posteriors(
        pc.list_flatten(examples["votes"]).to_numpy().reshape(-1, len(labellers))
    )[:, 0]
    return QualityModel(
        label_model,
        *_fit_logistic_regression(
            examples["features"], targets, buckets, label_model.shares[0]
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, kept`` for every row, without a shuffle. The threshold is inclusive.

    Null and empty texts score 0, and long texts are not truncated. Duplicate rows and null ids are scored normally.
    Empty input gives an empty result, and columns other than ``doc_id, text`` are ignored.
    """
    return docs.select("doc_id", model.score().alias("score")).withColumn(
        "kept", F.col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as ``kept``, preserving all columns."""
    return docs.filter(model.score() >= threshold)


def _extract_hashed_features(buckets: int) -> Column:
    def build_sparse_vectors(texts: pa.Array) -> pa.Array:
        text_indices, bucket_ids, scales = TextProfile(texts).hashed_features(buckets)
        flat_indices, counts = np.unique(
            text_indices * buckets + bucket_ids, return_counts=True
        )
        text_indices, bucket_ids = np.divmod(flat_indices, buckets)
        values = (counts * scales[text_indices]).astype(np.float32)
        features = pa.StructArray.from_arrays(
            [bucket_ids.astype(np.int32), values], ["bucket", "value"]
        )
        return to_list_array(features, np.bincount(text_indices, minlength=len(texts)))

    return map_text_blocks(
        build_sparse_vectors, "text", "array<struct<bucket: int, value: float>>"
    )


def _fit_logistic_regression(
    features: pa.ChunkedArray, targets: np.ndarray, buckets: int, positive_prior: float
) -> tuple[np.ndarray, float]:
    """Fit on soft labels. The bias is fixed at the prior log-odds, so a row without features predicts the prior."""
    rows = pc.list_parent_indices(features).to_numpy()
    entries = pc.list_flatten(features)
    columns, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("bucket", "value")
    )
    columns, bias = columns.astype(np.intp), float(
        np.log(positive_prior / (1 - positive_prior))
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(bias + np.bincount(rows, weights[columns] * values, len(targets)))
            - targets
        )
        return (
            np.bincount(columns, errors[rows] * values, buckets) + L2_PENALTY * weights
        )

    return (
        minimise_with_adam(
            compute_gradient, np.zeros(buckets), TRAINING_STEPS, rate=1.5
        ).astype(np.float32),
        bias,
    )
