"""Exact set-similarity joins: pairs of sets with a minimum overlap, and the top-k most similar among them."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from screentally.operators.joins import join_lookup
from screentally.operators.kernels import best_overlaps
from screentally.operators.ranking import rank_rows, top_per_group
from screentally.session import shuffle_partitions
from screentally.storage.scratch import materialize

# A member of more sets than this is a hot key. Its sets are processed in chunks of about this size.
CHUNK_SIZE = 256
# Number of sets per side when a task compares two blocks by their frequent members.
BLOCK_SETS = 2_048
CANDIDATE_SCHEMA = (
    "searcher bigint, size bigint, other_id bigint, other_size bigint, shared bigint"
)


def most_similar_sets(memberships: DataFrame, min_shared: int, k: int) -> DataFrame:
    """Return ``set_id, rank, other_id, shared, similarity`` for each set's top ``k`` matches by exact Jaccard index.

    ``memberships`` has distinct ``set_id, member`` rows. Matches share at least ``min_shared`` members, and ties are
    broken by lowest id.
    """
    shared = F.col("shared")
    scored_pairs = (
        find_candidate_pairs(memberships, min_shared, k)
        .groupBy("set_id", "size", "other_id", "other_size")
        .agg(F.max("shared").alias("shared"))
        .withColumn(
            "similarity", shared / (F.col("size") + F.col("other_size") - shared)
        )
    )
    top_matches = top_per_group(
        scored_pairs, ["set_id"], [F.desc("similarity"), "other_id"], k
    )
    return top_matches.select("set_id", "rank", "other_id", "shared", "similarity")


def find_candidate_pairs(memberships: DataFrame, min_shared: int, k: int) -> DataFrame:
    """Return ``set_id, size, other_id, other_size, shared`` for all pairs that could rank in a set's top ``k``.

    With n memberships, a frequent (``bulk``) member belongs to more than sqrt(n) sets, so fewer than sqrt(n) exist.
    Pairs are enumerated through rare members only. A pair with no rare member in common can rank only on its frequent
    members, so these add at most ``k + 1`` candidates per set. A pair found by both paths appears twice, and the
    higher count is the correct one.
    """
    memberships = materialize(memberships)
    sizes = memberships.groupBy("set_id").agg(F.count("*").alias("size"))
    sizes = materialize(sizes.filter(F.col("size") >= min_shared))
    shared_memberships = _shared_memberships(memberships, sizes)
    is_frequent = F.col("degree") > max(
        CHUNK_SIZE, math.isqrt(shared_memberships.count())
    )
    frequent_members = F.sort_array(
        F.collect_list(F.when(is_frequent, F.col("member")))
    ).alias("bulk")
    sets = materialize(
        shared_memberships.groupBy("set_id").agg(frequent_members).join(sizes, "set_id")
    )
    return _pairs_via_rare_members(
        shared_memberships.filter(~is_frequent), sets, min_shared
    ).union(_pairs_via_frequent_members(sets, min_shared, k))


def overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return ``set_a, set_b, size_a, size_b, shared`` for all sets a < b with at least ``min_shared`` common members.

    ``memberships`` has distinct ``set_id, member`` rows. Enumerating all pairs of every member's sets would be
    quadratic in the hottest members, so a prefix filter is used (J. Wang, G. Li and J. Feng, "Can We Beat the
    Prefix Filtering?", SIGMOD 2012). Each set defers fewer than ``min_shared`` of its hottest members. Sets with
    enough overlap must still match on the remaining members, and the deferred members are checked only for those
    candidate pairs. Nothing is capped, and the counts are exact.
    """
    max_deferred = min_shared * 3 // 4
    memberships = materialize(memberships)
    sizes = materialize(
        memberships.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    shared_memberships = _shared_memberships(memberships, sizes)

    hot_memberships = shared_memberships.filter(F.col("degree") > CHUNK_SIZE)
    deferred = top_per_group(
        hot_memberships, ["set_id"], [F.desc("degree"), "member"], max_deferred
    )
    sets = materialize(
        sizes.join(deferred, "set_id", "left")
        .groupBy("set_id", "size")
        .agg(F.collect_list("member").alias("aside"))
    )
    prefixes = join_lookup(shared_memberships, sets, ["set_id"]).filter(
        ~F.array_contains("aside", F.col("member"))
    )

    candidates = _meetings(
        prefixes.withColumn("needed", F.lit(min_shared - max_deferred))
    )
    for side in ("a", "b"):
        candidates = join_lookup(
            candidates,
            sets.toDF(f"set_{side}", f"size_{side}", f"aside_{side}"),
            [f"set_{side}"],
        )
    candidates = candidates.filter(
        F.col("shared") + F.size(F.array_union("aside_a", "aside_b")) >= min_shared
    )
    return _add_deferred_overlap(materialize(candidates), hot_memberships).filter(
        F.col("shared") >= min_shared
    )


def _shared_memberships(memberships: DataFrame, sizes: DataFrame) -> DataFrame:
    """Restrict memberships to the sets in ``sizes`` and keep members whose ``degree`` (set count) there exceeds 1."""
    eligible = join_lookup(memberships, sizes, ["set_id"], "semi")
    degrees = (
        eligible.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .filter("degree > 1")
    )
    return materialize(join_lookup(eligible, degrees, ["member"]))


def _pairs_via_rare_members(
    ordinary: DataFrame, sets: DataFrame, min_shared: int
) -> DataFrame:
    thresholds = sets.select("set_id", (min_shared - F.size("bulk")).alias("needed"))
    pairs = _meetings(join_lookup(ordinary, thresholds, ["set_id"]))
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            sets.toDF(f"set_{side}", f"bulk_{side}", f"size_{side}"),
            [f"set_{side}"],
        )
    symmetric_pairs = F.stack(
        F.lit(2),
        "set_a",
        "size_a",
        "set_b",
        "size_b",
        "set_b",
        "size_b",
        "set_a",
        "size_a",
    )
    return (
        pairs.withColumn(
            "shared", F.col("shared") + F.size(F.array_intersect("bulk_a", "bulk_b"))
        )
        .filter(F.col("shared") >= min_shared)
        .select(
            symmetric_pairs.alias("set_id", "size", "other_id", "other_size"), "shared"
        )
    )


def _pairs_via_frequent_members(sets: DataFrame, min_shared: int, k: int) -> DataFrame:
    """Find each set's top ``k + 1`` matches by frequent-member overlap alone, then drop self-matches.

    Sets with the same frequent members and size share a signature. The lowest id represents them all in the search,
    and only the lowest ``k + 1`` ids can be matched. Signatures are sorted into blocks, and each task compares two
    blocks and returns only the top matches.
    """
    sets = sets.filter(F.size("bulk") >= min_shared)
    if sets.isEmpty():
        return sets.select("set_id", "size", "set_id", "size", "size")
    signature = ["bulk", "size"]
    tile_key = ["block", "other_block"]
    ranked_sets = rank_rows(
        top_per_group(sets, signature, ["set_id"], k + 1),
        [*signature, "set_id"],
        "place",
    )
    ranked_sets = materialize(
        ranked_sets.withColumn("block", F.ceil(F.col("place") / BLOCK_SETS))
    )
    representatives = ranked_sets.filter("rank = 1").withColumnRenamed(
        "set_id", "searcher"
    )
    tiles = materialize(_candidate_block_pairs(ranked_sets, min_shared))

    def group_by_tile(df: DataFrame, block_col: str) -> GroupedData:
        # Fix the partition count because the input is small but compute-heavy, as in _meetings.
        replicated = join_lookup(df, tiles.toDF(*tile_key), [block_col])
        return replicated.repartition(
            shuffle_partitions(sets.sparkSession), *tile_key
        ).groupBy(*tile_key)

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_overlaps(left, right, min_shared, k + 1)

    queries = representatives.select(
        "block", "searcher", "size", F.col("bulk").alias("members")
    )
    targets = ranked_sets.select("block", "set_id", *signature).toDF(
        "other_block", "other_id", "other_members", "other_size"
    )
    candidates = (
        group_by_tile(queries, "block")
        .cogroup(group_by_tile(targets, "other_block"))
        .applyInArrow(compare_blocks, CANDIDATE_SCHEMA)
    )
    similarity = F.col("shared") / (
        F.col("size") + F.col("other_size") - F.col("shared")
    )
    top_matches = materialize(
        top_per_group(
            candidates, ["searcher"], [similarity.desc(), "other_id"], k + 1
        ).drop("size")
    )
    set_to_representative = join_lookup(
        sets, representatives.select(*signature, "searcher"), signature
    ).drop("bulk")
    pairs = join_lookup(
        set_to_representative, top_matches, ["searcher"], costly=True
    ).filter("set_id != other_id")
    return pairs.select("set_id", "size", "other_id", "other_size", "shared")


def _candidate_block_pairs(ranked_sets: DataFrame, min_shared: int) -> DataFrame:
    """Return ``block, other_block`` for blocks that share enough frequent members, and for each block with itself."""
    block_members = (
        ranked_sets.select("block", F.explode("bulk"))
        .distinct()
        .toDF("set_id", "member")
    )
    symmetric_pairs = F.stack(F.lit(2), "set_a", "set_b", "set_b", "set_a").alias(
        "block", "other_block"
    )
    return (
        overlapping_sets(block_members, min_shared)
        .select(symmetric_pairs)
        .union(ranked_sets.select("block", "block").distinct())
    )


def _meetings(prefixes: DataFrame) -> DataFrame:
    """Materialize the pairs of sets whose overlap reaches the ``needed`` threshold of both sets.

    To avoid skew, a hot member's sets are split into chunks, and the chunk pairs are distributed across tasks.
    """
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    chunks = (
        prefixes.withColumn("chunks", F.ceil(F.col("degree") / CHUNK_SIZE))
        .groupBy(
            "member",
            "chunks",
            F.pmod(F.xxhash64("set_id"), F.col("chunks")).alias("chunk"),
        )
        .agg(F.collect_list(F.struct("set_id", "needed")).alias("sets"))
        .select("member", "chunk", chunk_ids.alias("other_chunk"), "sets")
    )
    tile_key = ["member", "chunk_a", "chunk_b"]
    # The input is small but compute-heavy, so fix the partition count rather than let AQE coalesce by size.
    num_partitions = shuffle_partitions(prefixes.sparkSession)
    left = chunks.toDF("member", "chunk_a", "chunk_b", "sets_a").repartition(
        num_partitions, *tile_key
    )
    right = chunks.toDF("member", "chunk_b", "chunk_a", "sets_b").repartition(
        num_partitions, *tile_key
    )
    return materialize(
        left.join(right, tile_key)
        .select(F.inline("sets_a").alias("set_a", "needed_a"), "sets_b")
        .select("set_a", "needed_a", F.inline("sets_b").alias("set_b", "needed_b"))
        .filter("set_a < set_b")
        .groupBy("set_a", "set_b", F.greatest("needed_a", "needed_b").alias("needed"))
        .agg(F.count("*").alias("shared"))
        .filter("shared >= needed")
        .drop("needed")
    )


def _add_deferred_overlap(
    candidates: DataFrame, hot_memberships: DataFrame
) -> DataFrame:
    """Add to ``shared`` the members deferred by both sets, or deferred by one and present in the other."""
    pair_columns = ["set_a", "set_b", "size_a", "size_b"]
    deferred_by_both = F.size(F.array_intersect("aside_a", "aside_b"))
    known_overlap = candidates.select(
        *pair_columns, (F.col("shared") + deferred_by_both).alias("shared")
    )
    lookups_in_b = candidates.select(
        *pair_columns, "set_b", F.explode(F.array_except("aside_a", "aside_b"))
    )
    lookups_in_a = candidates.select(
        *pair_columns, "set_a", F.explode(F.array_except("aside_b", "aside_a"))
    )
    lookups = lookups_in_b.toDF(*pair_columns, "set_id", "member").union(lookups_in_a)
    matched = join_lookup(
        lookups,
        hot_memberships.select("set_id", "member"),
        ["set_id", "member"],
        "semi",
    )
    return (
        known_overlap.unionByName(
            matched.select(*pair_columns, F.lit(1).alias("shared"))
        )
        .groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
    )
