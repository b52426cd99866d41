"""Test the generic operators against brute-force implementations on skewed and edge-case data."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screentally.operators import neighbours, overlap
from screentally.operators.as_of import join_as_of
from screentally.operators.components import connected_components
from screentally.operators.dedup import deduplicate, mark_duplicates
from screentally.operators.frames import create_small_df
from screentally.operators.joins import RepeatedLookupJoin, join_lookup
from screentally.operators.ranking import number_rows, rank_rows, top_per_group
from screentally.session import settings
from screentally.storage.scratch import materialize
from tests.datasets import INT64_MAX
from tests.support import assert_same_rows, executed_plan, physical_plan, collect_sorted


def make_skewed_facts(spark, num_rows=60_000):
    """Build a skewed fact table: a third of the rows have key 0, some are null, and the rest span about 1,000 keys."""
    line_no = F.col("id")
    key = F.when(line_no % 3 == 0, 0).when(line_no % 10 != 1, line_no % 1_000)
    return spark.range(num_rows).select(key.alias("key"), line_no.alias("line_no"))


def make_even_key_lookup(spark):
    """Build a lookup table with two rows for every even key."""
    return spark.range(1_000).select(
        (F.col("id") - F.col("id") % 2).alias("key"), F.col("id").alias("value")
    )


def test_deduplicate_keeps_entire_first_row(spark):
    df = create_small_df(
        spark,
        [(5, 1, "late"), (2, 1, None), (9, None, "b"), (7, None, "a")],
        "line_no bigint, key int, value string",
    )
    assert_same_rows(
        collect_sorted(deduplicate(df.repartition(3), ["key"])),
        [(2, 1, None), (7, None, "a")],
    )
    marked = mark_duplicates(df, ["key"]).collect()
    assert {row.line_no: row.first_line_no for row in marked} == {
        5: 2,
        2: None,
        9: 7,
        7: None,
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, no_broadcast, how):
    facts = make_skewed_facts(spark, 6_000)
    lookup = make_even_key_lookup(spark)
    assert collect_sorted(join_lookup(facts, lookup, ["key"], how)) == collect_sorted(
        facts.join(lookup, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, no_broadcast):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined = join_lookup(
            make_skewed_facts(spark), make_even_key_lookup(spark), ["key"], "left"
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_small_lookup_is_broadcast(spark):
    plan = physical_plan(
        join_lookup(make_skewed_facts(spark), make_even_key_lookup(spark), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_join_is_not_replanned_as_skewed_shuffle(spark):
    # The lookup's compressed size on disk is within the broadcast threshold, but its runtime shuffle size is not.
    lookup = (
        materialize(spark.range(20_000).toDF("key").coalesce(1)).groupBy("key").count()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        joined = join_lookup(
            materialize(make_skewed_facts(spark, 3_000)), lookup, ["key"], "left"
        )
        assert "BroadcastHashJoin" in executed_plan(
            joined.groupBy("key", "line_no").sum("count")
        )


def test_repeated_joins_shuffle_facts_once(spark, no_broadcast):
    facts = make_skewed_facts(spark, 3_000)
    lookup = make_even_key_lookup(spark)
    with RepeatedLookupJoin(facts, ["key"]) as joiner:
        assert collect_sorted(joiner.join(lookup)) == collect_sorted(
            facts.join(lookup, "key")
        )
        assert physical_plan(joiner.join(lookup)).count("ENSURE_REQUIREMENTS") == 1


def test_row_numbers_are_consecutive_across_blocks_and_sections(spark):
    rng = random.Random(1)
    positions = list(
        {
            -INT64_MAX - 1,
            INT64_MAX,
            *(rng.randrange(-(2**bits), 2**bits) for bits in (8, 18, 42, 62) * 200),
        }
    )
    df = create_small_df(
        spark, [(position,) for position in positions], "line_no bigint"
    ).repartition(5)
    assert collect_sorted(number_rows(df)) == [
        (position, n) for n, position in enumerate(sorted(positions), start=1)
    ]


def test_ranks_follow_total_order_with_many_ties(spark):
    df = spark.range(5_000).select((F.col("id") % 3).alias("score"), "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = rank_rows(df, [F.desc("score"), "id"], "rank").collect()
    ranked.sort(key=lambda row: (-row.score, row.id))
    assert [row.rank for row in ranked] == list(range(1, 5_001))


def test_top_per_group_limits_before_shuffle(spark):
    plan = physical_plan(
        top_per_group(make_skewed_facts(spark), ["key"], ["line_no"], 10)
    )
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_as_of_join_forward_fills_across_time_buckets(spark):
    rng = random.Random(2)
    timestamps = [
        bucket * 2**20 + offset for bucket in range(-6, 6) for offset in (-1, 0, 500)
    ]
    history = [
        (key, ts, rng.random()) for key in (1, 2) for ts in rng.sample(timestamps, 6)
    ]
    events = [(key, ts) for key in (1, 1, 2, 3, None) for ts in (*timestamps, None)]

    def get_value_as_of(key, ts):
        prior_rows = [
            row for row in history if ts is not None and row[0] == key and row[1] <= ts
        ]
        return max(prior_rows)[2] if prior_rows else None

    joined = join_as_of(
        create_small_df(spark, events, "key int, second bigint"),
        create_small_df(spark, history, "key int, second bigint, value double"),
        ["key"],
        "second",
        "value",
    )
    assert_same_rows(
        collect_sorted(joined), [(*event, get_value_as_of(*event)) for event in events]
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(1_000), 300)
    star = [INT64_MAX, *range(2_000, 2_200)]
    cycle = [-INT64_MAX - 1, -5, -4]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *combinations(cycle, 2),
        (5_000, 5_000),
    ]
    result = connected_components(
        create_small_df(spark, edges * 2, "one bigint, other bigint")
    )
    assert collect_sorted(result) == sorted(
        (node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes
    )


class TestOverlap:
    @staticmethod
    def memberships(spark, sets):
        rows = [
            (set_id, member) for set_id, members in sets.items() for member in members
        ]
        return create_small_df(spark, rows, "set_id bigint, member bigint")

    @staticmethod
    def best_partners(sets, min_shared, k):
        rows = []
        for set_id, left in sets.items():
            scores = [
                (other_id, len(left & right), len(left & right) / len(left | right))
                for other_id, right in sets.items()
            ]
            ranked = sorted(
                (row for row in scores if row[0] != set_id and row[1] >= min_shared),
                key=lambda row: -row[2],
            )
            rows += [
                (set_id, rank, *row) for rank, row in enumerate(ranked[:k], start=1)
            ]
        return rows

    @pytest.mark.parametrize("min_shared", [1, 8])
    def test_counts_are_exact_when_frequent_members_exceed_pruning_limit(
        self, spark, monkeypatch, min_shared
    ):
        monkeypatch.setattr(overlap, "CHUNK_SIZE", 6)
        rng = random.Random(4)
        memberships = [
            (set_id, member)
            for member in range(80)
            for set_id in rng.sample(range(30), 30 // (1 + member // 5))
        ]
        sets = defaultdict(set)
        for set_id, member in memberships:
            sets[set_id].add(member)
        pairs = [
            (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
            for a, b in combinations(sorted(sets), 2)
        ]
        result = overlap.overlapping_sets(
            create_small_df(spark, memberships, "set_id bigint, member bigint"),
            min_shared,
        )
        assert collect_sorted(result) == [
            pair for pair in pairs if pair[-1] >= min_shared
        ]

    def test_members_common_to_all_sets_are_pruned_from_pair_generation(self, spark):
        # Each of 30,000 sets has ten common and ten unique members: enumerating pairs would produce 4.5 billion rows.
        slot = F.col("id") % 20
        memberships = spark.range(600_000).select(
            F.floor(F.col("id") / 20).alias("set_id"),
            F.when(slot < 10, -slot).otherwise(F.col("id")).alias("member"),
        )
        assert overlap.overlapping_sets(memberships, 20).isEmpty()

    def test_most_similar_sets_are_exact_with_bulk_and_regular_members(
        self, spark, monkeypatch, no_broadcast
    ):
        monkeypatch.setattr(overlap, "CHUNK_SIZE", 6)
        rng = random.Random(6)
        sets = {
            set_id: {
                *(member for member in range(-8, 0) if rng.random() < 0.9),
                *rng.sample(range(60), rng.randint(0, 5)),
            }
            for set_id in range(120)
        }
        result = overlap.most_similar_sets(self.memberships(spark, sets), 7, 4)
        assert collect_sorted(result) == self.best_partners(sets, 7, 4)
        assert "sets_a" not in physical_plan(
            result
        ), "pairs are listed once and then read from their table"

    def test_candidates_are_bounded_and_complete_with_partially_shared_bulk_members(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(overlap, "CHUNK_SIZE", 6)
        monkeypatch.setattr(overlap, "BLOCK_SETS", 50)
        rng = random.Random(7)
        sets = {
            set_id: {
                *rng.sample(range(-40, 0), 20),
                *range(set_id * 3, set_id * 3 + set_id % 3),
            }
            for set_id in range(400)
        }
        sets |= dict.fromkeys(range(INT64_MAX - 20, INT64_MAX), set(range(-20, 0)))
        candidates = overlap.find_candidate_pairs(
            self.memberships(spark, sets), 10, 4
        ).collect()
        assert len(candidates) <= 5 * len(sets)
        expected = {
            (set_id, other_id, shared)
            for set_id, _, other_id, shared, _ in self.best_partners(sets, 10, 4)
        }
        assert expected <= {
            (row.set_id, row.other_id, row.shared) for row in candidates
        }

    def test_block_pairs_with_too_few_shared_bulk_members_are_pruned(self, spark):
        blocks = [(1, [1, 2]), (1, [3, 4]), (2, [2, 3, 9]), (3, [4, 8, 9])]
        block_pairs = overlap._candidate_block_pairs(
            create_small_df(spark, blocks, "block bigint, bulk array<bigint>"), 2
        )
        assert collect_sorted(block_pairs) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3)]

    @pytest.mark.parametrize("bulk", [16, 25])
    def test_pair_count_scales_linearly_regardless_of_bulk_member_count(
        self, spark, monkeypatch, bulk
    ):
        original_meetings = overlap._meetings
        pair_counts = []

        def spy_meetings(df):
            pair_counts.append(
                sum(
                    math.comb(set_count, 2)
                    for _, set_count in df.groupBy("member").count().collect()
                )
            )
            return original_meetings(df)

        def count_pairs(num_sets):
            # Besides the bulk members, each group of three consecutive sets shares five members unique to that group.
            slot = F.col("id") % (bulk + 5)
            set_id = F.floor(F.col("id") / (bulk + 5))
            member = F.when(slot < bulk, -1 - slot).otherwise(
                F.floor(set_id / 3) * 100 + slot
            )
            memberships = spark.range(num_sets * (bulk + 5)).select(
                set_id.alias("set_id"), member.alias("member")
            )
            pair_counts.clear()
            return overlap.find_candidate_pairs(memberships, 20, 10).count() + sum(
                pair_counts
            )

        monkeypatch.setattr(overlap, "_meetings", spy_meetings)
        small_count = count_pairs(1_200)
        large_count = count_pairs(2_400)
        assert (
            large_count == pytest.approx(2 * small_count, rel=0.01)
            and large_count <= (11 + 2 + 5) * 2_400
        )


class TestNeighbours:
    @staticmethod
    def search(spark, vectors, k, **options):
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        sparse = (
            [entry for entry in enumerate(vector) if entry[1]]
            for vector in vectors.tolist()
        )
        points = create_small_df(
            spark,
            enumerate(sparse),
            "id bigint, vector array<struct<place: bigint, value: double>>",
        )
        result = neighbours.nearest_neighbours(points, k, **options).toPandas()
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -1)
        expected_k = min(k, len(vectors) - 1)
        assert (result.groupby("id").other_id.nunique() == expected_k).all() and len(
            result
        ) == expected_k * len(vectors)
        assert np.allclose(result.similarity, cosines[result.id, result.other_id])
        return (
            result.similarity >= np.sort(cosines)[:, -expected_k][result.id] - 1e-12
        ).mean()

    def test_recall_is_high_with_deep_tree_duplicates_and_split_blocks(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(neighbours, "FAN_OUT", 8)
        monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
        vectors = np.random.default_rng(5).random((1_800, 6))
        vectors[::3] = vectors[0]
        assert self.search(spark, vectors, 5, cell_size=20) > 0.95

    def test_partitioning_terminates_on_near_identical_points(self, spark):
        vectors = np.column_stack([np.ones(60), np.arange(1, 61) * 1e-14])
        assert self.search(spark, vectors, 3, cell_size=2) == 1

    def test_returns_all_other_points_when_k_exceeds_point_count(self, spark):
        assert self.search(spark, np.eye(3), 10) == 1
