"""Test peak disk and memory usage of language model training, using synthetic text."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from screentally.llm import ngram_estimation
from screentally.llm.elias_fano import EliasFano
from screentally.llm.language_model import train_language_model
from screentally.llm.messages import (
    pack_columns,
    decode_messages,
    decode_messages_sorted,
)
from tests.llm.corpus import documents


def test_ngrams_are_balanced_across_batches_without_loss(spark, monkeypatch):
    original_fn = ngram_estimation._weighed_grams
    batch_sizes = []

    def record_batch_size(*args):
        messages = original_fn(*args)
        batch_sizes.append(np.count_nonzero(decode_messages(messages.toArrow())[1]))
        return messages

    monkeypatch.setattr(ngram_estimation, "_weighed_grams", record_batch_size)
    words = [
        f"w{word_id}" for word_id in random.Random(16).choices(range(200), k=3_000)
    ]
    train_language_model(documents(spark, [(1, " ".join(words))]))
    padded = ["", *words, ""]
    assert sum(batch_sizes) == len(
        {*zip(padded, padded[1:]), *zip(padded, padded[1:], padded[2:])}
    )
    assert max(batch_sizes) < 0.4 * sum(batch_sizes)


def test_sorted_decoding_is_lossless_and_uses_narrow_dtypes():
    rng = np.random.default_rng(17)
    rows = np.stack(
        [
            rng.integers(0, 256, 500),
            rng.permutation(500) << 15,
            rng.integers(-(2**63), 2**63, 500),
        ]
    )
    messages = pa.table(
        {
            "packed": [
                pack_columns(*chunk) for chunk in np.split(rows, [0, 1, 200], axis=1)
            ]
        }
    )
    columns = decode_messages_sorted(messages, 2)
    assert [column.itemsize for column in columns] == [2, 4, 8]
    assert np.stack(columns).T.tolist() == sorted(rows.T.tolist())


def test_encoding_long_sequence_has_bounded_peak_memory():
    values = np.cumsum(np.random.default_rng(18).integers(0, 2**30, 1_000_003))
    tracemalloc.start()
    sequence = EliasFano.encode(values)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        peak_bytes < 5 * values.nbytes
        and (sequence[np.arange(len(values))] == values).all()
    )
