"""Test Elias-Fano sequences against NumPy arrays, and language model scores against a pure-Python reference model."""

import math
import random
import zlib
from collections import Counter

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from screentally.llm import queries
from screentally.llm.elias_fano import EliasFano
from screentally.llm.language_model import (
    LanguageModel,
    ModelSettings,
    train_language_model,
)
from screentally.llm.messages import sum_counts_by_key, pack_columns, unpack_columns
from screentally.llm.ngram_trie import NOT_FOUND, encode_level, find_children
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose
from tests.support import collect_sorted

END_TOKEN = b" "


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def tokens_with_contexts(text):
    """Return each token paired with its preceding contexts, shortest first."""
    padded = [END_TOKEN, *tokens(text)]
    return [
        (padded[i], [tuple(padded[i - size : i]) for size in (1, 2) if size <= i])
        for i in range(1, len(padded))
    ]


class ReferenceModel:
    def __init__(self, texts, discount=0.75):
        self.words = Counter(token for text in texts for token in tokens(text))
        ngram_counts = Counter(
            (context, token)
            for text in texts
            for token, contexts in tokens_with_contexts(text)
            for context in contexts
        )
        self.own = {
            ngram: max(count - discount, 0) for ngram, count in ngram_counts.items()
        }
        self.totals, self.left_over = Counter(), Counter()
        for (context, token), count in ngram_counts.items():
            self.totals[context] += count
            self.left_over[context] += count - self.own[context, token]
        self.divisor = self.words.total() + 0.1 * (len(self.words) + 1)

    def probability(self, token, contexts):
        prob = (self.words[token] + 0.1) / self.divisor
        for context in filter(self.totals.get, contexts):
            prob = (
                self.own.get((context, token), 0) + self.left_over[context] * prob
            ) / self.totals[context]
        return prob

    def assert_scores(self, scores_df, rows):
        def sort_key(row):
            return row[0] is None, row[0], row[1], round(row[3], 6)

        expected_rows = [
            (
                row[0],
                len(tokens(row[1])),
                sum(token in self.words for token in tokens(row[1])),
                sum(
                    math.log10(self.probability(token, [])) for token in tokens(row[1])
                ),
                sum(
                    math.log10(self.probability(*prediction))
                    for prediction in tokens_with_contexts(row[1])
                ),
            )
            for row in rows
        ]
        actual_rows = scores_df.select(
            "doc_id", "n_tokens", "n_known", "base_score", "score"
        ).collect()
        for actual, expected in zip(
            sorted(actual_rows, key=sort_key),
            sorted(expected_rows, key=sort_key),
            strict=True,
        ):
            assert actual[:3] == expected[:3] and actual.base_score == pytest.approx(
                expected[3], rel=1e-11
            )
            # Quantisation errors are about 0.005 per token and mostly cancel out.
            assert actual.score == pytest.approx(
                expected[4], abs=0.02 * actual.n_tokens**0.5 + 0.001 * actual.n_tokens
            )


@hypothesis.settings(max_examples=200, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    strategies.lists(
        strategies.integers(0, 300) | strategies.integers(0, 2**60), max_size=300
    )
)
def test_elias_fano_lookups_match_sorted_array(numbers):
    values = np.array(sorted(numbers), np.int64)
    sequence = EliasFano.encode(values)
    assert (
        len(sequence) == len(values)
        and (sequence[np.arange(len(values))] == values).all()
    )
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**62]])
    indices, found = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all() and (
        found == np.isin(targets, values)
    ).all()


def test_aggregation_and_packing_are_lossless_for_small_and_large_values():
    rows = [
        tuple(random.Random(seed).choices([0, 5, 2**39], k=3)) for seed in range(200)
    ]
    totals = sum_counts_by_key(np.array(rows).T)
    assert list(zip(*unpack_columns(pack_columns(*totals)).tolist())) == [
        (*row, count) for row, count in sorted(Counter(rows).items())
    ]
    assert unpack_columns(pack_columns(np.array([-1, 7]))).tolist() == [[-1, 7]]


def test_elias_fano_encoding_is_compact():
    values = np.cumsum(np.random.default_rng(13).integers(0, 2_000, 100_000))
    total_bits = 8 * sum(
        array.nbytes for array in vars(EliasFano.encode(values)).values()
    )
    assert total_bits / len(values) < math.log2(1_000) + 6


def test_find_children_matches_only_within_parent():
    edges = sorted(
        random.Random(14).sample(
            [(parent, word) for parent in range(0, 40, 2) for word in range(30)], 150
        )
    )
    level = encode_level(*np.array(edges).T, parent_count=42)
    lookups = [(parent, word) for parent in range(42) for word in range(100)]
    child_indices = find_children(*level, *np.array(lookups).T)
    assert child_indices.tolist() == [
        edges.index(edge) if edge in edges else NOT_FOUND for edge in lookups
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "a b a", "", "c c c c"])
    for contexts in (
        [(END_TOKEN,)],
        [(b"b",), (b"a", b"b")],
        [(b"c",), (b"c", b"c")],
        [(b"?",), (b"a", b"?")],
    ):
        assert sum(
            model.probability(token, contexts) for token in [*model.words, b"?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("discount", [1.0, 0.75])
def test_scores_match_reference_model(spark, no_broadcast, tmp_path, discount):
    rng = random.Random(15)
    # One hot key accounts for half of the tokens, so it spans several shards.
    rows = [
        *((doc_id, make_prose(rng, 40).replace(" ", " hot ")) for doc_id in range(60)),
        *EDGE_CASE_ROWS,
    ]
    settings = ModelSettings(discount=discount, shard_tokens=3_000)
    model = train_language_model(
        documents(spark, rows),
        F.col("doc_id") % 4 != 0,
        settings,
        f"{tmp_path}/a model",
    )
    reference = ReferenceModel(
        [row[1] for row in rows if row[0] is not None and row[0] % 4], discount
    )
    reference.assert_scores(model.score(), rows)
    assert len(set(model.layout.shards(np.zeros(500, np.int64), np.arange(500)))) > 3

    unseen_rows = [(1, make_prose(rng)), (2, "never seen words hot"), (3, None)]
    reference.assert_scores(
        LanguageModel.load(spark, f"{tmp_path}/a model").score(
            documents(spark, unseen_rows)
        ),
        unseen_rows,
    )


def test_query_excludes_held_out_rows_from_training_and_beats_unigram_baseline(
    spark, small_data
):
    rows = queries.read_table(spark, small_data).select("doc_id", "text").collect()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference = ReferenceModel([text for doc_id, text in rows if not held_out[doc_id]])
    scores_df = queries.language_model_scores(spark, small_data)
    reference.assert_scores(scores_df, rows)
    scored_rows = scores_df.collect()
    assert all(
        (row.held_out, row.train_tokens)
        == (held_out[row.doc_id], reference.words.total())
        for row in scored_rows
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_singleton_ngrams_are_not_pruned(spark):
    words = [f"w{i}" for i in range(50)]
    model = train_language_model(documents(spark, [(1, " ".join(words))]))
    # Including the end token, there are 51 unigrams, 51 bigrams and 50 trigrams.
    assert model.nodes == 152
    scores_df = model.score(
        documents(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    )
    seen_perplexity, unseen_perplexity = (
        row.perplexity for row in sorted(scores_df.collect())
    )
    assert seen_perplexity < unseen_perplexity / 10


def test_model_trained_on_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert model.score().collect() == []
    assert collect_sorted(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
