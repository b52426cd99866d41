"""Test the vectorised kernels applied to every n-gram against their naive equivalents."""

import numpy as np
import pytest

from screentally.llm.elias_fano import EliasFano
from screentally.llm.messages import (
    sum_counts_by_key,
    decode_messages,
    encode_messages,
    hash_partition,
)
from screentally.llm.ngram_trie import QUANTISATION_LEVELS, Quantised
from screentally.llm.vocabulary import WordCounts


@pytest.fixture
def searched(monkeypatch):
    """Record the number of values looked up by each ``np.searchsorted`` call."""
    lookup_sizes = []
    original_searchsorted = np.searchsorted

    def searchsorted_spy(array, values, *args):
        lookup_sizes.append(np.size(values))
        return original_searchsorted(array, values, *args)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    return lookup_sizes


@pytest.mark.parametrize("step", [1, 500])
def test_only_sparse_lookups_use_per_value_binary_search(searched, step):
    values = np.cumsum(np.random.default_rng(19).integers(2, 2_000, 50_000))
    sequence = EliasFano.encode(values)
    indices = np.arange(10_000, 40_000, step)
    assert (sequence[indices] == values[indices]).all()
    for offset in (0, 1):
        successors, found = sequence.successor(values[indices] + offset)
        assert (successors == indices + offset).all() and (found != offset).all()
    assert (sum(searched) < 10) == (step == 1)


def test_frequent_word_count_lookups_skip_binary_search(searched):
    counts = WordCounts(
        np.array([0, 2, 10, 10**6]),
        np.array([9, 4, 1, 0]),
        np.array([0, 18, 50, 10**6 + 40]),
    )
    assert counts.of(np.array([0, 1, 2, 9, 10, 10**6 - 1, 10**6])).tolist() == [
        9,
        9,
        4,
        4,
        1,
        1,
        0,
    ]
    assert sum(searched) == 2


@pytest.mark.parametrize(
    "values", [10 ** np.linspace(-8, 0, 100_353), np.ones(3), np.array([0.5, 7])]
)
def test_log_quantisation_bins_match_binary_search(values):
    log_values = np.log10(values)
    bin_edges = np.linspace(
        min(log_values.min(), 0), max(log_values.max(), 0), QUANTISATION_LEVELS + 1
    )
    assert (
        Quantised.encode(values).codes == np.searchsorted(bin_edges[1:-1], log_values)
    ).all()


def test_rows_are_partitioned_evenly_and_narrow_dtypes_sum_without_overflow():
    ngrams = [
        np.arange(40_000) % 200 << 16,
        np.full(40_000, 2**24 - 1),
        np.full(40_000, 2**24 - 1),
    ]
    *key_columns, counts = decode_messages(
        encode_messages(hash_partition(ngrams, 4), [*ngrams, np.full(40_000, 255)])
    )
    assert (
        np.bincount(hash_partition(ngrams, 4).astype(np.int64), minlength=4).min()
        > 8_000
    )
    assert [column.itemsize for column in (*key_columns, counts)] == [4, 4, 4, 2]
    assert sum_counts_by_key(key_columns, counts)[-1].tolist() == [200 * 255] * 200
