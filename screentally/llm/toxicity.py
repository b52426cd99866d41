"""Toxicity classification by multiple-instance learning: a sentence-level model trained on document-level labels.

The probability that a sentence is toxic is a logistic function of its terms. Under the noisy-OR model, a document is
toxic if any sentence is toxic or, with a small leak probability, because of an unobserved cause. Maximising the
likelihood of the document labels attributes toxicity to individual sentences, so the model can locate them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.blocks import (
    map_text_blocks,
    rebatch_by_text_size,
    sanitise_text,
    to_list_array,
)
from screentally.llm.groups import union_edges
from screentally.llm.sentences import Sentences, get_stems
from screentally.llm.simhash import simhash
from screentally.llm.training import TrainingLimits, minimise_with_adam, sigmoid
from screentally.storage.scratch import materialize, scratch_scope

DEFAULT_TRAINING_LIMITS = TrainingLimits(rows=30_000, text_bytes=128 << 20)
# Maximum Hamming distance between the SimHashes of near-duplicates. Only 3 in 10^10 random pairs are this close.
NEAR_DUPLICATE_DISTANCE = 8
# Minimum G statistic for a term to be significantly more frequent in toxic documents (p about 0.001).
MIN_G_STATISTIC = 11.0
# Minimum ratio of a term's frequency in toxic documents to that in non-toxic ones. Near-duplicates of one toxic text
# make even its neutral words pass the G-test.
MIN_LIFT = 5.0
# G statistic threshold for high-confidence terms. Hardly any of a million terms reaches it by chance.
HIGH_CONFIDENCE_G_STATISTIC = 24.0
# Logit of a sentence with no model terms. Even a million such sentences do not make a document toxic.
NON_TOXIC_LOGIT = -16.0
L1_PENALTY = 0.05
TRAINING_STEPS = 400
PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR parameters: each term's contribution to a sentence's logit, and the logit of the leak probability."""

    weights: dict[str, float]
    leak: float

    def verdict(
        self, text: Column | str = "text", sentence_threshold: float = 0.5
    ) -> Column:
        """Return the text's ``score`` and the ``sentences`` at or above the threshold, as ``[start, end)`` spans."""
        terms = pa.array(self.weights, pa.string())
        weights = np.array([*self.weights.values()])
        leak = self.leak

        def predict(texts: pa.Array) -> pa.Array:
            sentences = Sentences(texts)
            sentence_idx, term_idx = sentences.mentions(terms)
            logits = NON_TOXIC_LOGIT + np.bincount(
                sentence_idx, weights[term_idx], len(sentences.owners)
            )
            scores = -np.expm1(
                -_compute_hazards(logits, sentences.owners, leak, len(texts))
            )
            probabilities = sigmoid(logits)
            toxic_idx = np.flatnonzero(probabilities >= sentence_threshold)
            fields = [*sentences.spans(toxic_idx), probabilities[toxic_idx]]
            spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
            spans_per_text = np.bincount(
                sentences.owners[toxic_idx], minlength=len(texts)
            )
            return pa.StructArray.from_arrays(
                [scores, to_list_array(spans, spans_per_text)], ["score", "sentences"]
            )

        return map_text_blocks(predict, text, PREDICTION_SCHEMA)


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: TrainingLimits = DEFAULT_TRAINING_LIMITS
) -> ToxicityModel:
    """Train on the documents in ``labels`` (``doc_id, toxic``), or on a deterministic sample within ``bound``.

    Labels with a null or without a matching document are ignored. Identical texts are deduplicated and treated as
    toxic if any of their labels is. Near-duplicates with the same label are all used, but share the sample weight of
    one text. Without toxic examples, the model classifies nothing as toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna().distinct()
    sampled_labels = bound.sample(labels, F.xxhash64("doc_id"), F.lit(0))
    labelled = materialize(
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("ticket", F.xxhash64("text"))
    )
    examples = _group_near_duplicates(
        bound.sample(labelled, F.col("ticket"), F.octet_length("text"))
    )
    terms = _select_toxic_terms(examples)
    bags = examples.select(
        "ticket", "toxic", "copies", _extract_term_mentions([*terms]).alias("mentions")
    )
    is_high_confidence = np.array([*terms.values()]) >= HIGH_CONFIDENCE_G_STATISTIC
    *weights, leak = _fit_noisy_or(
        bags.toArrow().sort_by("ticket"), is_high_confidence
    ).tolist()
    return ToxicityModel(
        {
            term: weight
            for term, weight in zip(terms, weights, strict=True)
            if weight > 0
        },
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, sentences`` for every row, without a shuffle; see :meth:`ToxicityModel.verdict`.

    Null and empty texts score the leak probability, and long texts are not truncated. Duplicate rows and null ids are
    scored like any other row. Empty input gives empty output, and columns other than ``doc_id, text`` are ignored.
    """
    predictions = docs.select(
        "doc_id", model.verdict("text", sentence_threshold).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, start, end, score, sentence`` for each sentence that scores at or above the threshold."""
    spans = docs.select(
        "doc_id", "text", F.inline(model.verdict("text", threshold)["sentences"])
    )
    sentence = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    return spans.withColumn("sentence", sentence).drop("text")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return docs.filter(model.verdict()["score"] < threshold)


def _compute_hazards(
    logits: np.ndarray, sentence_doc_idx: np.ndarray, leak: float, num_docs: int
) -> np.ndarray:
    """Return each document's negative log-probability that neither a sentence nor the leak makes it toxic."""
    return np.logaddexp(0, leak) + np.bincount(
        sentence_doc_idx, np.logaddexp(0, logits), num_docs
    )


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add a ``group`` id shared by near-duplicates with the same label, and the group size as ``copies``.

    The sample is bounded, so its fingerprints are collected to the driver and compared pairwise. Grouping is
    transitive.
    """
    fingerprints = examples.select("ticket", "toxic", simhash().alias("code")).toArrow()
    hashes, hash_idx = np.unique(
        fingerprints["code"].to_numpy().view(np.uint64), return_inverse=True
    )
    roots = np.arange(len(hashes))
    for i, hash_value in enumerate(hashes):
        neighbours = np.flatnonzero(
            np.bitwise_count(hashes[:i] ^ hash_value) <= NEAR_DUPLICATE_DISTANCE
        )
        union_edges(roots, neighbours, np.full_like(neighbours, i))
    group_ids = 2 * roots[hash_idx] + fingerprints["toxic"].to_numpy()
    groups = pa.table(
        {
            "ticket": fingerprints["ticket"].to_numpy(),
            "group": group_ids,
            "copies": np.bincount(group_ids)[group_ids],
        }
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(groups)), "ticket"
    )


def _select_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Return the terms significantly associated with toxic documents, mapped to their G statistics.

    A word counts at most once per document, and a stem once for each of its forms, so a word family can be learned
    from few examples. A near-duplicate group counts as one document, using each term's maximum count in the group.
    A stem is dropped if a longer term accounts for all its occurrences in toxic documents.
    """
    num_docs, num_toxic = (
        examples.select("group", "toxic")
        .distinct()
        .agg(F.count("*"), F.count_if("toxic"))
        .first()
    )
    if not 0 < num_toxic < num_docs:
        return {}
    schema = "term string, uses bigint, toxic bigint"
    group_counts = (
        examples.filter("copies > 1")
        .mapInArrow(_count_terms_by_group, f"group bigint, {schema}")
        .groupBy("group", "term")
        .agg(F.max("uses").alias("uses"), F.max("toxic").alias("toxic"))
    )
    term_counts = (
        examples.filter("copies = 1")
        .mapInArrow(_count_terms, schema)
        .unionByName(group_counts.drop("group"))
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
    )
    total_count = F.col("uses")
    toxic_count = F.col("toxic")
    cells = [
        (toxic_count, total_count * num_toxic),
        (total_count - toxic_count, total_count * (num_docs - num_toxic)),
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed * num_docs / scaled_expected)
        ).otherwise(0)
        for observed, scaled_expected in cells
    )
    has_min_lift = toxic_count / num_toxic >= MIN_LIFT * (total_count - toxic_count) / (
        num_docs - num_toxic
    )
    significant_terms = term_counts.filter(
        has_min_lift & (g_statistic >= MIN_G_STATISTIC)
    ).withColumn("association", g_statistic)
    ranked_terms = sorted(
        significant_terms.collect(), key=lambda row: (-row.association, row.term)
    )
    redundant_stems = {
        (stem, row.toxic) for row in ranked_terms for stem in get_stems(row.term)
    }
    return {
        row.term: row.association
        for row in ranked_terms
        if (row.term, row.toxic) not in redundant_stems
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches):
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        terms, text_idx, term_idx = Sentences(block["text"]).text_terms()
        counts = [
            np.bincount(indices, minlength=len(terms))
            for indices in (term_idx, term_idx[is_toxic[text_idx]])
        ]
        yield pa.record_batch([terms, *counts], ["term", "uses", "toxic"])


def _count_terms_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches):
        terms, text_idx, term_idx = Sentences(block["text"]).text_terms()
        stride = max(len(terms), 1)
        pair_keys, counts = np.unique(text_idx * stride + term_idx, return_counts=True)
        _, first_text_idx, group_idx = np.unique(
            block["group"].to_numpy(), return_index=True, return_inverse=True
        )
        pair_keys, pair_idx = np.unique(
            first_text_idx[group_idx][pair_keys // stride] * stride
            + pair_keys % stride,
            return_inverse=True,
        )
        max_counts = np.zeros(len(pair_keys), np.int64)
        np.maximum.at(max_counts, pair_idx, counts)
        text_idx, term_idx = np.divmod(pair_keys, stride)
        toxic_counts = (
            max_counts * block["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        )
        columns = [
            block["group"].take(text_idx),
            terms.take(term_idx),
            max_counts,
            toxic_counts,
        ]
        yield pa.record_batch(columns, ["group", "term", "uses", "toxic"])


def _extract_term_mentions(terms: list[str]) -> Column:
    lexicon = pa.array(terms, pa.string())

    def find_mentions(texts: pa.Array) -> pa.Array:
        sentences = Sentences(texts)
        sentence_idx, term_idx = sentences.mentions(lexicon)
        is_first_in_sentence = np.diff(sentence_idx, prepend=-1) != 0
        mentions = pa.StructArray.from_arrays(
            [is_first_in_sentence, term_idx.astype(np.int32)], ["opens", "term"]
        )
        return to_list_array(
            mentions, np.bincount(sentences.owners[sentence_idx], minlength=len(texts))
        )

    return map_text_blocks(
        find_mentions, "text", "array<struct<opens: boolean, term: int>>"
    )


def _compute_term_attribution(
    doc_idx: np.ndarray,
    term_idx: np.ndarray,
    num_terms: int,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return each term's weighted mean attribution, splitting each document evenly across its distinct terms."""
    doc_idx, term_idx = np.unique(np.stack([doc_idx, term_idx]), axis=1)
    attribution_sums = np.bincount(
        term_idx, sample_weights[doc_idx] / np.bincount(doc_idx)[doc_idx], num_terms
    )
    return attribution_sums / np.maximum(
        np.bincount(term_idx, sample_weights[doc_idx], num_terms), 1
    )


def _fit_noisy_or(bags: pa.Table, is_high_confidence: np.ndarray) -> np.ndarray:
    """Fit the noisy-OR model and return the non-negative term weights followed by the leak logit.

    Sentences without terms are omitted because their contribution is negligible. A toxic term that only co-occurs
    with others would be explained away by them, so each high-confidence term also gets a toxic pseudo-document
    containing only that term, weighted by its attribution. That weight is close to zero for the many neutral words
    of a passage shared by toxic texts. Near-duplicates share one unit of sample weight throughout.
    """
    is_toxic = bags["toxic"].to_numpy()
    mentions = pc.list_flatten(bags["mentions"])
    is_first_in_sentence, term_idx = (
        pc.struct_field(mentions, name).to_numpy() for name in ("opens", "term")
    )
    sentence_idx = np.cumsum(is_first_in_sentence) - 1
    doc_idx = pc.list_parent_indices(bags["mentions"]).to_numpy()
    sentence_doc_idx = doc_idx[is_first_in_sentence]
    num_terms = len(is_high_confidence)
    sample_weights = 1 / bags["copies"].to_numpy()
    pseudo_counts = is_high_confidence * _compute_term_attribution(
        doc_idx[is_toxic[doc_idx]],
        term_idx[is_toxic[doc_idx]],
        num_terms,
        sample_weights,
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = NON_TOXIC_LOGIT + np.bincount(
            sentence_idx, params[term_idx], len(sentence_doc_idx)
        )
        hazards = _compute_hazards(logits, sentence_doc_idx, params[-1], len(is_toxic))
        hazard_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        weight_grad = (
            np.bincount(
                term_idx,
                (hazard_grad[sentence_doc_idx] * sigmoid(logits))[sentence_idx],
                num_terms,
            )
            + L1_PENALTY
        )
        weight_grad -= pseudo_counts * sigmoid(-NON_TOXIC_LOGIT - params[:-1])
        # A prior of one toxic pseudo-document without terms and a few non-toxic ones keeps the leak small but positive.
        leak_probability = sigmoid(params[-1])
        return np.append(weight_grad, (hazard_grad.sum() + 10) * leak_probability - 1)

    # The likelihood is flat near zero weights, so initialise each term as if it were the only predictor.
    toxic_counts, non_toxic_counts = (
        np.bincount(term_idx, (sample_weights * mask)[doc_idx], num_terms) + 0.5
        for mask in (is_toxic, ~is_toxic)
    )
    initial_params = np.append(
        np.log(toxic_counts / non_toxic_counts) - NON_TOXIC_LOGIT, -3.0
    )
    return minimise_with_adam(
        compute_gradient,
        initial_params,
        TRAINING_STEPS,
        rate=0.3,
        lowest=np.append(np.zeros(num_terms), -np.inf),
    )
