"""Tests for content-defined chunking against a byte-by-byte gear hash, and for containment after shifts and edits."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screentally.llm.fingerprints import (
    GEAR_TABLE,
    LENGTH_MASK,
    ChunkingSettings,
    containment,
    compute_corpus_containment,
    fingerprint,
    fingerprint_documents,
)
from screentally.operators.frames import create_small_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, make_prose
from tests.support import assert_same_rows


def reference_chunks(data, sizes):
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
        length = end - start
        threshold = 2**32 // sizes.usual * (0.25 if length <= sizes.usual else 4)
        if (
            (length >= sizes.shortest and rolling_hash < threshold)
            or length == sizes.longest
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


@pytest.mark.parametrize(
    "sizes",
    [
        ChunkingSettings(),
        ChunkingSettings(1, 8, 9),
        ChunkingSettings(512, 1_024, 4_096),
    ],
)
def test_chunks_match_sequential_scan(sizes):
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    assert list(sizes.chunks(pa.array(texts))) == [
        reference_chunks(text.encode(), sizes) for text in texts
    ]


def test_normalized_chunks_stay_near_target_size():
    [chunks] = ChunkingSettings().chunks(pa.array([LONG_TEXT]))
    assert sum(32 <= len(chunk) <= 128 for chunk in chunks) > 0.85 * len(chunks)


def test_edge_case_fingerprints_match_distinct_chunks(spark):
    actual = fingerprint_documents(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (
            doc_id,
            sorted(
                map(
                    len,
                    set(reference_chunks((text or "").encode(), ChunkingSettings())),
                )
            ),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [
            (doc_id, sorted(c & LENGTH_MASK for c in chunks))
            for doc_id, chunks in actual
        ],
        expected,
    )


def test_containment_is_shift_resistant_and_proportional_to_overlap(spark):
    rng = random.Random(4)
    text = make_prose(rng, 200)
    other = make_prose(rng, 200)
    cases = [
        (text, text, 1),
        (text, f"Shifted. {text}", 1),
        (text, other + text + other, 1),
        (text + other, text, 0.5),
        (text, text[len(text) // 2 :] + text[: len(text) // 4], 0.75),
        (text, other, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    pairs = create_small_df(spark, cases, "part string, whole string, expected double")
    fingerprints = pairs.select(
        "expected",
        fingerprint("part").alias("part"),
        fingerprint("whole").alias("whole"),
    )
    for expected, actual in fingerprints.select(
        "expected", containment(F.col("part"), F.col("whole"))
    ).collect():
        assert actual == pytest.approx(expected, abs=0.06)


def test_corpus_containment_detects_concatenated_documents(spark, no_broadcast):
    rng = random.Random(5)
    corpus = [make_prose(rng, 150) for _ in range(3)]
    docs = documents(
        spark,
        [
            (1, " ".join(corpus)),
            (2, corpus[0] + make_prose(rng, 150)),
            (None, None),
            (None, None),
        ],
    )
    actual = dict(
        compute_corpus_containment(
            docs, documents(spark, list(enumerate(corpus * 20)))
        ).collect()
    )
    assert actual == pytest.approx({1: 1, 2: 0.5, None: 0}, abs=0.06)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        fingerprint_documents(empty_df).collect()
        == compute_corpus_containment(empty_df, empty_df).collect()
        == []
    )
