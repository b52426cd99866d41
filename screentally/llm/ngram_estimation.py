"""Build a sharded trigram trie from encoded documents in three shuffles: counting, smoothing and sharding.

Smoothing is interpolated absolute discounting (H. Ney et al., 1994) over an additively smoothed unigram model:

    P(w | context) = max(count(context w) - discount, 0) / count(context) + backoff(context) * P(w | shorter context)

With a discount below 1 (the default), every n-gram gets a trie node. A larger discount prunes the model: an n-gram
whose count does not exceed the discount has no probability mass of its own, so it needs no node.

N-grams are shuffled as ``word, next_word, prev_word``, matching the order of their trie path. The last two IDs are
offset by one so that 0 can mark a missing word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.llm.blocks import slice_for_cache, splitmix_hash, lengths_to_offsets
from screentally.llm.messages import (
    MESSAGE_SCHEMA,
    sum_counts_by_key,
    dense_ranks,
    pack_columns,
    decode_messages,
    decode_messages_sorted,
    encode_messages,
    build_sort_keys,
    hash_partition,
)
from screentally.llm.ngram_trie import Quantised, TrieShard, encode_level
from screentally.llm.vocabulary import TokenBlock, WordCounts
from screentally.operators.frames import union_all
from screentally.session import shuffle_partitions
from screentally.storage.scratch import materialize, scratch_scope

# Approximate upper bound on the n-grams of each order in a partition during counting and smoothing.
TOKENS_PER_PARTITION = 600_000
# Shuffle the n-grams in this many passes (waves) so that three full copies are never on disk at once.
NUM_PASSES = 3


@dataclass(frozen=True)
class ModelSettings:
    """Smoothing parameters and shard sizing. ``shard_tokens`` caps the training tokens covered by one trie shard."""

    discount: float = 0.75
    pseudo_count: float = 0.1
    shard_tokens: int = 4_000_000
    min_shards: int = 8

    def __post_init__(self):
        if (
            min(self.discount, self.pseudo_count, self.shard_tokens, self.min_shards)
            <= 0
        ):
            raise ValueError("all settings must be positive")


@dataclass(frozen=True)
class ShardLayout:
    """The model metadata available to tasks: word counts and the mapping from n-grams to shards.

    The training tokens are sorted by word and range-partitioned into equal shards, so a word can span several shards.
    """

    counts: WordCounts
    settings: ModelSettings
    folder: str

    @property
    def shard_tokens(self) -> int:
        return max(
            1,
            min(
                self.settings.shard_tokens,
                math.ceil(self.counts.tokens / self.settings.min_shards),
            ),
        )

    @property
    def trie_words(self) -> int:
        """Exclusive upper bound on the IDs of words frequent enough to appear in the trie."""
        return self.counts.above(self.settings.discount)

    def shards(self, word: np.ndarray, next_word: np.ndarray) -> np.ndarray:
        """Return the shard ID of each bigram. Trigrams ending in that bigram belong to the same shard."""
        shard_ids = np.empty(len(word), np.uint32)
        for chunk in slice_for_cache(len(word)):
            start, count = self.counts.stretches(word[chunk])
            offset = (splitmix_hash(next_word[chunk], word[chunk]) >> 1) % count.view(
                np.uint64
            )
            shard_ids[chunk] = (start + offset.view(np.int64)) // self.shard_tokens
        return shard_ids

    def spans(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first shard ID and the number of shards it spans."""
        start, count = self.counts.stretches(word)
        return (
            start // self.shard_tokens,
            (start + count - 1) // self.shard_tokens - start // self.shard_tokens + 1,
        )

    def words(self, shard_id: int) -> range:
        """Return the range of word IDs that have a node in the shard."""
        last_word = self.counts.word_at(
            min((shard_id + 1) * self.shard_tokens, self.counts.tokens) - 1
        )
        return range(
            self.counts.word_at(shard_id * self.shard_tokens),
            min(last_word + 1, self.trie_words),
        )

    def uri(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:08d}.arrow"

    def unigram(self, words: np.ndarray) -> np.ndarray:
        pseudo_count = self.settings.pseudo_count
        return (self.counts.of(words) + pseudo_count) / (
            self.counts.tokens + pseudo_count * (self.counts.unknown + 1)
        )


@scratch_scope()
def build_trie(blocks: DataFrame, layout: ShardLayout) -> tuple[int, int]:
    """Write the trie shards for the training documents in ``blocks`` and return the total node count and byte size.

    N-grams are pre-aggregated per block and then partitioned by a hash of all their words, so no word or phrase becomes
    a hot key. Later stages group the distinct n-grams that share a word pair, at most one per vocabulary word.
    """
    # Send every shard an empty message so that it is written even if none of its words has a bigram.
    num_shards = (
        int(sum(layout.spans(np.array(layout.trie_words - 1))))
        if layout.trie_words
        else 0
    )
    empty_messages = blocks.sparkSession.range(num_shards).select(
        "id", F.lit(pack_columns(*np.empty((6, 0), np.int64)))
    )
    ngrams = union_all(
        materialize(_weighed_grams(blocks, layout, wave)) for wave in range(NUM_PASSES)
    ).union(empty_messages)
    shard_stats = union_all(
        materialize(
            ngrams.filter(F.col("receiver") % NUM_PASSES == wave)
            .groupBy("receiver")
            .applyInArrow(
                lambda messages: _write_shard(messages, layout),
                "nodes bigint, size bigint",
            )
        )
        for wave in range(NUM_PASSES)
    )
    return tuple(shard_stats.agg(F.sum("nodes"), F.sum("size")).fillna(0).first())


def _weighed_grams(blocks: DataFrame, layout: ShardLayout, wave: int) -> DataFrame:
    """Return one pass's n-gram counts and context statistics as messages keyed by shard."""
    parts = max(
        shuffle_partitions(blocks.sparkSession),
        math.ceil(layout.counts.tokens / TOKENS_PER_PARTITION / NUM_PASSES),
    )
    return (
        blocks.mapInArrow(
            partial(_count_block_ngrams, layout=layout, parts=parts, wave=wave),
            MESSAGE_SCHEMA,
        )
        .groupBy("receiver")
        .applyInArrow(
            lambda messages: _merge_ngram_counts(messages, layout, parts),
            MESSAGE_SCHEMA,
        )
        .groupBy("receiver")
        .applyInArrow(
            lambda messages: _compute_context_stats(messages, layout), MESSAGE_SCHEMA
        )
    )


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, parts: int, wave: int
) -> Iterator[pa.RecordBatch]:
    """Count one pass's bigrams and trigrams within each block.

    An n-gram's first two words determine its pass, so a bigram is processed together with its continuations.
    """
    for block in TokenBlock.read(batches):
        has_node = block.tokens < layout.trie_words
        ends_bigram = (
            np.repeat(block.counted, block.lengths) & has_node & np.roll(has_node, 1)
        )
        ends_trigram = ends_bigram & np.roll(has_node, 2)
        ends_trigram[lengths_to_offsets(block.lengths)[:-1]] = False
        residues = (block.tokens - block.tokens // NUM_PASSES * NUM_PASSES).astype(
            np.uint8
        )
        residues += np.roll(residues, 1)
        in_wave = (residues == wave) | (residues == wave + NUM_PASSES)
        for ngram_size, end_mask in (
            (2, ends_bigram & in_wave),
            (3, ends_trigram & np.roll(in_wave, 1)),
        ):
            word, next_word, *prev_word, count = sum_counts_by_key(
                block.grams(np.flatnonzero(end_mask), ngram_size)
            )
            ngram = [
                word,
                next_word + 1,
                prev_word[0] + 1 if prev_word else np.zeros_like(word),
            ]
            yield from encode_messages(
                hash_partition(ngram, parts), [*ngram, count]
            ).to_batches()


def _merge_ngram_counts(
    messages: pa.Table, layout: ShardLayout, parts: int
) -> pa.Table:
    """Sum partial counts, prune, and repartition by leading bigram to co-locate each bigram with its continuations."""
    *ngram, count = decode_messages(messages)
    *ngram, count = sum_counts_by_key(ngram, count)
    if not (has_node := count > layout.settings.discount).all():
        *ngram, count = (column[has_node] for column in (*ngram, count))
    return encode_messages(
        hash_partition(_get_leading_bigram(*ngram), parts), [*ngram, count]
    )


def _get_leading_bigram(
    word: np.ndarray, next_word: np.ndarray, prev_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_bigram = prev_word == 0
    return prev_word - 1 + is_bigram * (word + 1), word + is_bigram * (
        next_word - 1 - word
    )


def _compute_context_stats(messages: pa.Table, layout: ShardLayout) -> pa.Table:
    """Route each n-gram to its shard along with the statistics of its leading bigram.

    These are the bigram's occurrences with no trigram node and its number of trigram nodes. A word's backoff weight
    depends on all its bigrams, so if the word spans several shards, each of them also receives its bigram totals.
    """
    word, next_word, prev_word, count = decode_messages(messages)
    context_ids = dense_ranks(
        build_sort_keys(*_get_leading_bigram(word, next_word, prev_word))
    )
    pruned_count = (
        np.bincount(context_ids, np.where(prev_word > 0, -count, count))
        .astype(np.int64)
        .take(context_ids)
    )
    num_nodes = (
        np.bincount(context_ids, prev_word > 0).astype(np.uint32).take(context_ids)
    )
    ngrams = encode_messages(
        layout.shards(word, next_word - 1),
        [word, next_word, prev_word, count, pruned_count, num_nodes],
    )

    bigram_indices = np.flatnonzero(prev_word == 0)
    word, count = word.take(bigram_indices), count.take(bigram_indices)
    is_shared = layout.spans(word)[1] > 1
    (word, total), (_, num_nodes) = (
        sum_counts_by_key([word[is_shared]], counts)
        for counts in (count[is_shared], None)
    )
    first_shard, num_shards = layout.spans(word)
    idx = np.repeat(np.arange(len(word)), num_shards)
    shard_ids = (
        np.arange(len(idx)) + (first_shard - lengths_to_offsets(num_shards)[:-1])[idx]
    )
    zeros = np.zeros_like(idx)
    return pa.concat_tables(
        [
            ngrams,
            encode_messages(
                shard_ids, [word[idx], zeros, zeros, total[idx], zeros, num_nodes[idx]]
            ),
        ]
    )


def _write_shard(messages: pa.Table, layout: ShardLayout) -> pa.Table:
    """Build and write one trie shard, returning its node count and byte size.

    Rows are sorted by trie path, so each trigram comes after its parent bigram and before the next bigram.
    """
    shard_id = messages["receiver"][0].as_py()
    discount = float(layout.settings.discount)
    word, next_word, prev_word, count, pruned_count, num_nodes = decode_messages_sorted(
        messages, 3
    )
    is_total = next_word == 0
    is_bigram = (next_word > 0) & (prev_word == 0)
    is_trigram = prev_word > 0
    bigram_rows = partial(np.compress, is_bigram)
    trigram_rows = partial(np.compress, is_trigram)

    words = layout.words(shard_id)
    word_ids = np.arange(words.start, words.stop)
    first_id = np.int64(words.start)
    parents = bigram_rows(word) - first_id
    discounted = bigram_rows(count) - discount
    word_counts = layout.counts.of(word_ids)
    totals = np.bincount(
        word[is_total] - first_id,
        count[is_total] - discount * num_nodes[is_total],
        len(words),
    )
    backoffs = (
        1
        - np.where(
            layout.spans(word_ids)[1] > 1,
            totals,
            np.bincount(parents, discounted, len(words)),
        )
        / word_counts
    )

    # Building a shard is a task's peak memory usage, so free each array as soon as it is no longer needed.
    next_word = bigram_rows(next_word) - 1
    prev_word = trigram_rows(prev_word) - 1
    probabilities = discounted / word_counts[parents] + backoffs[
        parents
    ] * layout.unigram(next_word)
    bigram_level = encode_level(parents, next_word, len(words))
    del word, next_word, parents, discounted
    bigram_backoffs = Quantised.encode(
        (bigram_rows(pruned_count) + discount * bigram_rows(num_nodes))
        / bigram_rows(count)
    )
    trigram_terms = (trigram_rows(count) - discount) / (
        trigram_rows(pruned_count) + discount * trigram_rows(num_nodes)
    )
    del count, pruned_count, num_nodes
    trigram_parents = trigram_rows(np.cumsum(is_bigram, dtype=np.uint32)) - np.int64(1)
    trie = TrieShard(
        Quantised.encode(backoffs),
        *bigram_level,
        Quantised.encode(probabilities),
        bigram_backoffs,
        *encode_level(trigram_parents, prev_word, len(probabilities)),
        Quantised.encode(trigram_terms + probabilities[trigram_parents]),
    )
    size_bytes = trie.write(layout.uri(shard_id))
    return pa.table(
        {
            "nodes": [len(words) + len(probabilities) + len(trigram_parents)],
            "size": [size_bytes],
        }
    )
