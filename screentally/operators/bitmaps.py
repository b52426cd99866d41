"""Bitmap sets of bigint ids. At a few bits per id they can be broadcast, which avoids shuffling a large table.

A bitmap is a table with one ``_block, _words`` row for each block of 1,024 consecutive values that contains an id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.operators.joins import fits_broadcast
from screentally.storage.scratch import materialize

BLOCK_BITS = 10
WORDS_PER_BLOCK = 2**BLOCK_BITS // 64
# Size limit for a broadcast bitmap, about 130 MB.
MAX_BLOCKS = 700_000
# Below this density, a bitmap is no smaller than a table of its ids.
MIN_IDS_PER_BLOCK = 8
# Prefilter size in bits per key, and its upper limit. These affect the false positive rate, never a join's result.
BITS_PER_KEY = 16
MAX_FILTER_BITS = 2**28


def build_dense_bitmap(
    rows: DataFrame, column: str, unique: bool = False
) -> DataFrame | None:
    """Build a bitmap of a column, scanning it twice. Return None if it is not bigint, or is too large or too sparse.

    With ``unique``, the bitmap is materialized, and None is also returned if any id is null or duplicated.
    """
    if dict(rows.dtypes)[column] != "bigint":
        return None
    num_ids, num_blocks = rows.agg(
        F.count("*" if unique else column),
        F.approx_count_distinct(block_index(F.col(column))),
    ).first()
    if num_blocks > min(MAX_BLOCKS, num_ids / MIN_IDS_PER_BLOCK):
        return None
    bitmap_df = _build_bitmap(rows, F.col(column))
    if not unique:
        return bitmap_df
    materialized_df = materialize(bitmap_df)
    return (
        materialized_df
        if materialized_df.agg(F.sum(block_cardinality())).first()[0] == num_ids
        else None
    )


def members(rows: DataFrame, value: Column, bitmap_df: DataFrame) -> DataFrame:
    """Return the rows whose ``value`` is in the bitmap, using a broadcast semi join."""
    is_set = F.getbit(F.col("_words")[_word_index(value)], _bit_index(value)) == 1
    return rows.join(
        F.broadcast(bitmap_df), (block_index(value) == F.col("_block")) & is_set, "semi"
    )


def prefilter_by_key(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reduce ``rows`` before a join to those whose key may be in ``other_df``, like a single-hash Bloom filter.

    False positives are possible. ``other_df`` should be materialized, and the key types must match on both sides.
    """
    if fits_broadcast(rows):
        return rows
    num_bits = min(other_df.count() * BITS_PER_KEY + 1, MAX_FILTER_BITS)
    bit_position = F.pmod(F.xxhash64(*key), F.lit(num_bits))
    return members(rows, bit_position, _build_bitmap(other_df, bit_position))


def block_index(value: Column) -> Column:
    """Return the ``_block`` that an id belongs to."""
    return F.shiftright(value, BLOCK_BITS)


def block_cardinality() -> Column:
    """Return the number of ids in a bitmap row."""
    return sum(F.bit_count(F.col("_words")[i]) for i in range(WORDS_PER_BLOCK))


def rank_in_block(value: Column) -> Column:
    """Return the number of ids in the block's ``_words`` that are less than or equal to ``value``."""
    words = F.col("_words")
    word_index = _word_index(value)
    prior_counts = (
        F.when(word_index > i, F.bit_count(words[i])).otherwise(0)
        for i in range(WORDS_PER_BLOCK - 1)
    )
    return sum(
        prior_counts,
        F.bit_count(
            F.call_function("shiftleft", words[word_index], 63 - _bit_index(value))
        ),
    )


def _build_bitmap(rows: DataFrame, value: Column) -> DataFrame:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _bit_index(F.col("id"))
    )
    words = (
        F.bit_or(F.when(_word_index(F.col("id")) == i, bit_mask).otherwise(0))
        for i in range(WORDS_PER_BLOCK)
    )
    ids_df = rows.select(value.alias("id")).dropna()
    return ids_df.groupBy(block_index(F.col("id")).alias("_block")).agg(
        F.array(*words).alias("_words")
    )


def _word_index(value: Column) -> Column:
    return F.shiftright(value, 6).bitwiseAND(WORDS_PER_BLOCK - 1).cast("int")


def _bit_index(value: Column) -> Column:
    return value.bitwiseAND(63).cast("int")
