"""Build a corpus vocabulary with word ids in descending frequency order, and encode documents as those ids.

The vocabulary grows with the corpus, so it stays a DataFrame and is joined, never broadcast. Each block of documents
looks up each distinct word once, so even the most frequent word does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.blocks import (
    TokenizedBlock,
    lengths_to_offsets,
    sanitise_text,
    slice_texts,
    to_list_array,
    to_utf8_buffers,
)
from screentally.llm.messages import pack_columns, unpack_columns, unpack_and_concat
from screentally.llm.prefix_sums import compute_prefix_sums
from screentally.session import settings
from screentally.storage.scratch import materialize, replace_materialized

# Terminates every text and is the context for the next text's first word. A space cannot collide with a word.
END_TOKEN = " "
BLOCK_BYTES = 8 << 20
# Number of most frequent words whose counts are found through a lookup table instead of a binary search.
MAX_LISTED_WORDS = 1 << 17
# Sorting words is slow, so allow a shuffled hash join when every vocabulary partition is within this size at runtime.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word frequencies, indexed by word id.

    N tokens have fewer than sqrt(2 N) distinct counts, so this is small enough to send to tasks at any scale. The
    final run has count 0 and holds the single id shared by all out-of-vocabulary words.
    """

    firsts: np.ndarray
    counts: np.ndarray
    tokens_before: np.ndarray

    @property
    def unknown(self) -> int:
        """The id of out-of-vocabulary words, which equals the vocabulary size."""
        return int(self.firsts[-1])

    @property
    def tokens(self) -> int:
        return int(self.tokens_before[-1])

    def above(self, threshold: float) -> int:
        """Return the number of words that occur more than ``threshold`` times. These have the lowest ids."""
        return int(self.firsts[np.count_nonzero(self.counts > threshold)])

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[self._runs(word_ids)]

    def stretches(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each word's token range, if all tokens were sorted by word id."""
        runs = self._runs(word_ids)
        return (
            self.tokens_before[runs]
            + (word_ids - self.firsts[runs]) * self.counts[runs],
            self.counts[runs],
        )

    def word_at(self, token_offset: int) -> int:
        """Return the id of the word whose token range contains ``token_offset``."""
        run = np.searchsorted(self.tokens_before, token_offset, "right") - 1
        return int(
            self.firsts[run]
            + (token_offset - self.tokens_before[run]) // self.counts[run]
        )

    def _runs(self, word_ids: np.ndarray) -> np.ndarray:
        runs = np.array(self._listed_runs.take(word_ids, mode="clip"), np.int64)
        is_rare = word_ids >= MAX_LISTED_WORDS
        runs[is_rare] = np.searchsorted(self.firsts, word_ids[is_rare], "right") - 1
        return runs

    @cached_property
    def _listed_runs(self) -> np.ndarray:
        runs = np.arange(len(self.firsts), dtype=np.min_scalar_type(len(self.firsts)))
        return np.repeat(
            runs,
            np.diff(np.minimum(self.firsts, MAX_LISTED_WORDS), append=MAX_LISTED_WORDS),
        )


@dataclass(frozen=True)
class TokenBlock:
    """One output row of :meth:`Vocabulary.encode`: the concatenated tokens of a block of documents."""

    number: int
    doc_ids: pa.Array
    counted: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBlock]:
        for batch in batches:
            for block_id, doc_ids, counted, lengths, packed_tokens in zip(
                *batch.columns, strict=True
            ):
                is_counted = counted.values.to_numpy(zero_copy_only=False)
                [word_ids] = unpack_and_concat([packed_tokens.as_py()])
                yield cls(
                    block_id.as_py(),
                    doc_ids.values,
                    is_counted,
                    lengths.values.to_numpy(),
                    word_ids,
                )

    def grams(self, positions: np.ndarray, n: int) -> list[np.ndarray]:
        """Return n-gram columns for ``positions``: the previous token, the token and, if ``n`` is 3, the one two back.

        Every text is preceded by an end token; the first text wraps around to the block's last one.
        """
        return [np.roll(self.tokens, lag).take(positions) for lag in (1, 0, 2)[:n]]


@dataclass(frozen=True)
class Vocabulary:
    """A corpus vocabulary. ``words`` has the columns ``word``, ``count`` and ``index`` (the word id)."""

    words: DataFrame
    counts: WordCounts

    @classmethod
    def of(cls, words: DataFrame) -> Vocabulary:
        runs = (
            words.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts = runs["count"].to_numpy()
        run_lengths = runs["words"].to_numpy()
        return cls(
            words,
            WordCounts(
                lengths_to_offsets(run_lengths),
                np.append(counts, 0),
                lengths_to_offsets(counts * run_lengths),
            ),
        )

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Replace the materialized output of :func:`tokenize_into_blocks` with blocks whose tokens are word ids."""
        unknown_id = self.counts.unknown

        def encode_block(block: pa.Table, mapping: pa.Table) -> pa.Table:
            [codes] = unpack_columns(block["tokens"][0].as_py())
            code_to_id = np.full(codes.max() + 1, unknown_id)
            code_to_id[mapping["code"].to_numpy()] = mapping["index"].to_numpy()
            return block.drop_columns("tokens").append_column(
                "tokens", pa.array([pack_columns(code_to_id[codes])])
            )

        block_words = blocks.select(
            F.col("block").alias("asker"), F.posexplode("words").alias("code", "word")
        )
        mappings = block_words.join(self.words, "word").select("asker", "code", "index")
        token_blocks = blocks.drop("words", "counts")
        cogrouped = token_blocks.groupBy("block").cogroup(mappings.groupBy("asker"))
        with settings(blocks.sparkSession, HASH_JOIN_CONF):
            return replace_materialized(
                blocks, cogrouped.applyInArrow(encode_block, token_blocks.schema)
            )


def tokenize_into_blocks(docs: DataFrame, is_counted: Column) -> DataFrame:
    """Tokenize documents into materialized blocks, each with its own word list and word counts.

    Only documents matching ``is_counted`` contribute to the counts. Texts are split on ASCII whitespace, A-Z is
    lowercased, and an end token is appended to each text.
    """
    schema = (
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, counted array<boolean>, "
        "lengths array<bigint>, words array<string>, counts array<bigint>, tokens binary"
    )
    texts = docs.select(
        "doc_id",
        F.coalesce(is_counted, F.lit(False)).alias("counted"),
        sanitise_text().alias("text"),
    )
    return materialize(
        texts.mapInArrow(_split, schema).select(
            F.monotonically_increasing_id().alias("block"), "*"
        )
    )


def build_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Sum word counts across blocks and assign ids by descending count, breaking ties lexicographically."""
    word_counts = (
        blocks.select(F.inline(F.arrays_zip("words", "counts")).alias("word", "count"))
        .filter(F.col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    indexed_words = compute_prefix_sums(
        word_counts, [F.desc("count"), "word"], F.col("count")
    ).rows
    return Vocabulary.of(indexed_words.select("word", "count", "index"))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (
            batch[row_slice] for row_slice in slice_texts(batch["text"], BLOCK_BYTES)
        ):
            tokenized = TokenizedBlock.find(
                *to_utf8_buffers(pc.ascii_lower(block["text"]))
            )
            codes = np.insert(
                tokenized.codes, np.cumsum(tokenized.per_text), len(tokenized.distinct)
            )
            is_counted = np.repeat(
                block["counted"].to_numpy(zero_copy_only=False), tokenized.per_text + 1
            )
            list_columns = {
                "doc_ids": block["doc_id"],
                "counted": block["counted"],
                "lengths": tokenized.per_text + 1,
                "words": pa.concat_arrays([tokenized.distinct, pa.array([END_TOKEN])]),
                "counts": np.bincount(
                    codes[is_counted], minlength=len(tokenized.distinct) + 1
                ),
            }
            row = {
                name: to_list_array(values, np.array([len(values)]))
                for name, values in list_columns.items()
            }
            yield pa.record_batch(row | {"tokens": [pack_columns(codes)]})
