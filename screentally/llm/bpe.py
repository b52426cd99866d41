"""Byte-level BPE encoding and decoding of whole documents, with token ids matching the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.llm import bpe_codec
from screentally.llm.blocks import rebatch_by_text_size, sanitise_text, to_string_array
from screentally.storage.files import Location

# Bytes that map to their own code point in a tokenizer file. All others are escaped as U+0100 and up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BLOCK_BYTES = 4 << 20
ID_BYTES = 4


@dataclass(frozen=True)
class BytePairTokenizer:
    """A broadcast byte-level BPE vocabulary. Its size depends on the tokenizer file, not on the corpus."""

    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairTokenizer:
        """Load a ``tokenizers`` JSON file, rejecting unsupported settings that would change the token ids."""
        return cls(
            spark.sparkContext.broadcast(
                read_tokenizer_tables(json.loads(Location(spark, path).read_text()))
            )
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode arrays of token ids to text.

        A null array gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        tables = self.tables

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return bpe_codec.decode(pa.array(tables.value[0]), id_lists)

        return F.arrow_udf(decode_ids, "string")(ids)


def encode_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each document and return ``doc_id, ids, n_tokens``, without a shuffle, truncation or padding.

    Special tokens are recognised in the text but never added. With ``packed``, ``ids`` is a binary value of
    little-endian 32-bit integers instead of an array. With ``decode``, the same task also adds the round-tripped text
    as ``decoded``, and a ``decodes_exactly`` flag for whether it matches the input.

    Null and empty texts produce no tokens, and long texts are encoded in full. Duplicate rows and null document ids
    are preserved, empty input gives empty output, and columns other than ``doc_id, text`` are ignored.
    """
    tables = tokenizer.tables

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_bytes = None
        for block in rebatch_by_text_size(batches, BLOCK_BYTES):
            if encoder is None:
                encoder = bpe_codec.BytePairEncoder(*tables.value)
                token_bytes = pa.array(tables.value[0])
            ids = encoder.encode(block["text"])
            columns = {
                "doc_id": block["doc_id"],
                "ids": _pack_token_ids(ids) if packed else ids,
            }
            columns["n_tokens"] = ids.value_lengths().cast(pa.int64())
            if decode:
                columns["decoded"] = bpe_codec.decode(token_bytes, ids)
                columns["decodes_exactly"] = pc.equal(columns["decoded"], block["text"])
            yield pa.record_batch(columns)

    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    ids_type = "binary" if packed else "array<int>"
    schema = (
        f"doc_id {doc_id_type}, ids {ids_type}, n_tokens bigint"
        + ", decoded string, decodes_exactly boolean" * decode
    )
    return docs.select("doc_id", sanitise_text().alias("text")).mapInArrow(
        encode_blocks, schema
    )


def read_tokenizer_tables(
    config: dict,
) -> tuple[list[bytes], list[tuple[int, int, int]], dict[str, int]]:
    """Return the token bytes by id, the ``(left, right, result)`` merges in rank order, and the added token ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    escaped_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    unescape_table = {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}
    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    bytes_by_id = {
        vocab[token]: token.translate(unescape_table).encode("latin-1")
        for token in vocab.keys() - special_tokens
    }
    bytes_by_id |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    if (
        len({result for _, _, result in merges}) < len(merges)
        or sum(len(token) == 1 for token in vocab) != 256
    ):
        raise ValueError(
            "every byte must be a token, and no token may come from two merges"
        )
    return (
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        merges,
        special_tokens,
    )


def _pack_token_ids(ids: pa.Array) -> pa.Array:
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return to_string_array(data, ids.offsets.to_numpy() * ID_BYTES).view(pa.binary())
