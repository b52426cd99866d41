"""Tests for BPE encoding against a naive merge loop and the tokenizers library, and for lossless round trips."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies
from tokenizers import Tokenizer

from screentally.llm import bpe, queries
from screentally.llm.bpe_codec import BytePairEncoder
from screentally.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_TEXTS = [
    "I'm sure they've 'LL   gone  \n\n\n  now \t",
    "<|endoftext|><|endoftext|> a  <|endoftext|>b <|endoftext",
    "aaaaaaaaaaaaaaaaa ----------------------------------------- 00000000000000001 ....,,,,!!!!",
    "\x85  　 \x1c\x1f ½ Ⅷ ٣ é ​﻿",
    "A letter too new to be one: \U000323b0's ࢏'ll",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_tokenizer(spark)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(
        *bpe.read_tokenizer_tables(
            json.loads((TOKENIZER_DIR / queries.TOKENIZER_FILE).read_bytes())
        )
    )


def encode_text(encoder, text):
    return encoder.encode(pa.array(["ab", text, "ba"]))[1].as_py()


def test_edge_case_rows_match_library_ids_and_round_trip(spark, tokenizer, library):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    actual = bpe.encode_documents(documents(spark, rows), tokenizer).withColumn(
        "decoded", tokenizer.decode()
    )
    expected = [
        (
            row[0],
            library.encode(row[1] or "", add_special_tokens=False).ids,
            row[1] or "",
        )
        for row in rows
    ]
    assert_same_rows(
        list(map(tuple, actual.collect())),
        [(doc_id, ids, len(ids), text) for doc_id, ids, text in expected],
    )


@hypothesis.settings(max_examples=300, deadline=None, database=None, derandomize=True)
@hypothesis.given(strategies.text() | strategies.text("aeinst '\n.-0", max_size=80))
def test_arbitrary_text_matches_library_ids(encoder, library, text):
    assert (
        encode_text(encoder, text) == library.encode(text, add_special_tokens=False).ids
    )


def test_pretokenization_matches_library_across_code_points(encoder, library):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(characters), 1_024):
        text = "".join(
            f"{character}'s" for character in characters[start : start + 1_024]
        )
        assert (
            encode_text(encoder, text)
            == library.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_naive_rank_order_merging(seed):
    rng = random.Random(seed)
    vocab, merges = [b"a", b"b"], []
    while len(merges) < 14:
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    encoder = BytePairEncoder(vocab, merges, {})
    pair_to_id = {(left, right): merged_id for left, right, merged_id in merges}
    for word in [
        *(token.decode() for token in vocab),
        *("".join(rng.choices("aab", k=25)) for _ in range(50)),
    ]:
        ids = ["ab".index(letter) for letter in word]
        while candidates := [
            (pair_to_id[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in pair_to_id
        ]:
            merged_id, pos = min(candidates)
            ids[pos : pos + 2] = [merged_id]
        assert encode_text(encoder, word) == ids


def test_decoding_invalid_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(6)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(20)]
        for _ in range(200)
    ]
    df = create_small_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for (text,) in df.select(tokenizer.decode()).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_round_trip_query_digests_match_library(spark, small_data, library):
    expected = []
    for doc_id, text in (
        queries.read_table(spark, small_data).select("doc_id", "text").collect()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests, True))
    assert_same_rows(
        list(map(tuple, queries.token_round_trip(spark, small_data).collect())),
        expected,
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.load(spark, str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.encode_documents(documents(spark, []), tokenizer).collect() == []
