"""Exact Hamming-distance self-join of 64-bit codes, using a hierarchical index in Gray code order.

Codes adjacent in Gray order share most of their leading bits, so each index node summarizes a range of codes or child
nodes with a mask of their common bits and the pattern of those bits (M. Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", EDBT 2015). Masks gain bits with depth, so the lower
bound on the distance between two nodes only grows. Once it exceeds the limit, the pair and its descendants are pruned.

For any matching pair, one 32-bit half holds at most half of the differing bits. The index therefore has two trees, one
with each half leading, and each can prune at half the maximum distance in its leading half.

The upper levels are DataFrames that Spark joins level by level. The levels within a leaf are built inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.groups import union_edges
from screentally.llm.prefix_sums import compute_prefix_sums
from screentally.operators.frames import create_small_df
from screentally.session import shuffle_partitions
from screentally.storage.scratch import materialize

LEAF_BITS = 11
FANOUT_BITS = 5
HALF_CODE_BITS = 32


def build_hamming_forest(
    codes: DataFrame, max_distance: int, leaf_bits: int = LEAF_BITS
) -> DataFrame:
    """Return ``code, root`` edges with the same connectivity as all pairs of distinct codes within ``max_distance``.

    A leaf holds ``2 ** leaf_bits`` codes regardless of skew, and a leaf pair emits fewer edges than it has codes.
    """
    leaves, max_leaf_id = _build_leaves(codes, leaf_bits)
    pairs = create_small_df(
        codes.sparkSession,
        [(0, 0, 0), (1, 0, 0)],
        "tree int, left bigint, right bigint",
    )
    for level in reversed(range(0, max_leaf_id.bit_length(), FANOUT_BITS)):
        pairs = _expand_candidate_pairs(
            pairs, _group_children_by_parent(leaves, level), max_distance
        )

    def link_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, left, right in zip(*batch.columns, strict=True):
                edges = _link_leaf_pair(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    max_distance,
                    leaf_bits,
                )
                if tree.as_py():
                    edges = edges << HALF_CODE_BITS | edges >> HALF_CODE_BITS
                yield pa.record_batch(list(edges.view(np.int64)), ["code", "root"])

    return (
        _join_pair_contents(pairs, leaves.select("tree", "leaf", "codes"))
        .repartition(shuffle_partitions(codes.sparkSession), "tree", "left", "right")
        .select("tree", "left_content", "right_content")
        .mapInArrow(link_leaves, "code bigint, root bigint")
    )


def gray_rank(code: Column) -> Column:
    """Return the code's rank in the reflected Gray sequence, minus 2^63 so that it sorts as a signed bigint."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def _build_leaves(codes: DataFrame, leaf_bits: int) -> tuple[DataFrame, int]:
    """Return the leaves (``tree, leaf, codes, in_all, in_any``) and the maximum leaf id per tree."""
    swapped = F.shiftleft("code", HALF_CODE_BITS).bitwiseOR(
        F.shiftrightunsigned("code", HALF_CODE_BITS)
    )
    entries = codes.select(F.posexplode(F.array("code", swapped)).alias("tree", "code"))
    indexed = compute_prefix_sums(
        entries.withColumn("rank", gray_rank(F.col("code"))), ["tree", "rank"], F.lit(1)
    )
    codes_per_tree = indexed.count // 2
    leaf_id = F.shiftright(
        F.col("index") - F.col("tree").cast("bigint") * codes_per_tree, leaf_bits
    )
    leaves = indexed.rows.groupBy("tree", leaf_id.alias("leaf")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias("codes"),
        F.bit_and("code").alias("in_all"),
        F.bit_or("code").alias("in_any"),
    )
    return materialize(leaves), max(codes_per_tree - 1, 0) >> leaf_bits


def _group_children_by_parent(leaves: DataFrame, level: int) -> DataFrame:
    """Return ``tree, parent, children``, where each child covers ``2 ** level`` leaves."""
    mask = F.bitwise_not(F.bit_and("in_all").bitwiseXOR(F.bit_or("in_any")))
    return (
        leaves.groupBy("tree", F.shiftright("leaf", level).alias("node"))
        .agg(mask.alias("mask"), F.bit_and("in_all").alias("pattern"))
        .groupBy("tree", F.shiftright("node", FANOUT_BITS).alias("parent"))
        .agg(F.collect_list(F.struct("node", "mask", "pattern")).alias("children"))
    )


def _join_pair_contents(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the third column of ``nodes`` onto each pair as ``left_content`` and ``right_content``."""
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.toDF("tree", side, f"{side}_content").hint("merge"), ["tree", side]
        )
    return pairs


def _expand_candidate_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    """Expand each pair into its child pairs, pruning those whose common bits already rule out a match."""
    left, right = F.col("left"), F.col("right")
    diff_bits = (
        left["pattern"]
        .bitwiseXOR(right["pattern"])
        .bitwiseAND(left["mask"])
        .bitwiseAND(right["mask"])
    )
    return (
        _join_pair_contents(pairs, children)
        .select("tree", F.explode("left_content").alias("left"), "right_content")
        .select("tree", "left", F.explode("right_content").alias("right"))
        .filter(left["node"] <= right["node"])
        .filter(F.bit_count(diff_bits) <= max_distance)
        .filter(
            F.bit_count(F.shiftrightunsigned(diff_bits, HALF_CODE_BITS))
            <= max_distance // 2
        )
        .select("tree", left["node"].alias("left"), right["node"].alias("right"))
    )


def _build_tree_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns for each level of a binary tree over one leaf's codes, bottom-up."""
    and_bits = or_bits = codes
    levels = []
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        starts = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
    return levels


def _link_leaf_pair(
    left_codes: np.ndarray, right_codes: np.ndarray, max_distance: int, height: int
) -> np.ndarray:
    """Continue the traversal within two leaves. Return a two-row array of linked non-root codes and their roots."""
    left_codes = left_codes.view(np.uint64)
    right_codes = right_codes.view(np.uint64)
    left = right = np.zeros(1, np.int32)
    levels = zip(
        _build_tree_levels(left_codes, height),
        _build_tree_levels(right_codes, height),
        strict=True,
    )
    for (left_masks, left_patterns), (right_masks, right_patterns) in reversed(
        list(levels)
    ):
        left = (2 * left[:, None] + np.int32([0, 0, 1, 1])).ravel()
        right = (2 * right[:, None] + np.int32([0, 1, 0, 1])).ravel()
        in_bounds = (left < len(left_masks)) & (right < len(right_masks))
        left, right = left[in_bounds], right[in_bounds]
        diff_bits = (
            (left_patterns[left] ^ right_patterns[right])
            & left_masks[left]
            & right_masks[right]
        )
        within_distance = np.bitwise_count(diff_bits) <= max_distance
        within_distance &= (
            np.bitwise_count(diff_bits >> HALF_CODE_BITS) <= max_distance // 2
        )
        left = left[within_distance]
        right = right[within_distance]

    codes, node_ids = np.unique(
        np.concatenate([left_codes, right_codes]), return_inverse=True
    )
    roots = np.arange(len(codes))
    union_edges(roots, node_ids[left], node_ids[len(left_codes) + right])
    return np.stack([codes, codes[roots]])[:, codes != codes[roots]].copy()
