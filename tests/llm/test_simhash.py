"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from screentally.llm import queries
from screentally.llm.gray_index import gray_rank, build_hamming_forest
from screentally.llm.simhash import drop_near_duplicates, find_simhash_groups
from screentally.operators.frames import create_small_df
from tests.llm.corpus import (
    INT64_MAX,
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    make_prose,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(codes, max_distance):
    codes = np.array(codes, np.uint64)
    return np.argwhere(
        np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    ).tolist()


def reference_groups(rows):
    """Return ``(doc_id, fingerprint, component_id)`` tuples with unsigned fingerprints."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    codes = [reference_simhash(row[1]) for row in rows]
    roots = reference_components(len(rows), brute_force_close_pairs(codes, 3))
    return [
        (row[0], code, rows[root][0]) for row, code, root in zip(rows, codes, roots)
    ]


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes = [
        row.id for row in spark.range(256).orderBy(gray_rank(F.col("id"))).collect()
    ]
    assert codes == [rank ^ rank >> 1 for rank in range(256)]


@pytest.mark.parametrize(
    "max_distance, leaf_bits", [(3, 0), (3, 4), (3, 11), (6, 5), (1, 5)]
)
def test_hamming_forest_components_match_brute_force(spark, max_distance, leaf_bits):
    rng = random.Random(max_distance)
    codes = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for parent in [*rng.choices(range(300), k=600), *range(303, 603), *[0] * 500]:
        codes.append(
            codes[parent]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 1))
            )
        )
    codes = sorted(set(codes))
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    edges = build_hamming_forest(
        create_small_df(spark, zip(signed_codes), "code bigint"),
        max_distance,
        leaf_bits,
    ).collect()
    index_by_code = {code: index for index, code in enumerate(signed_codes)}
    actual = reference_components(
        len(codes), [(index_by_code[code], index_by_code[root]) for code, root in edges]
    )
    assert actual == reference_components(
        len(codes), brute_force_close_pairs(codes, max_distance)
    )


def test_dense_component_yields_forest_instead_of_all_pairs(spark):
    # Each code has 377 neighbours within Hamming distance 3.
    edges_df = build_hamming_forest(spark.range(1 << 13).toDF("code"), 3)
    assert (1 << 13) - 1 <= edges_df.count() < 8 << 13


def test_edge_case_rows_and_large_duplicate_group_match_reference(spark, no_broadcast):
    rng = random.Random(8)
    text = make_prose(rng, 60)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text.upper()) for doc_id in range(100, 160)),
        (None, text),
    ]
    rows += [(doc_id, f"{text} {'extra ' * doc_id}") for doc_id in range(20)]
    actual = [
        (doc_id, code % 2**64, group)
        for doc_id, code, group in find_simhash_groups(documents(spark, rows)).collect()
    ]
    assert_same_rows(actual, reference_groups(rows))


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, no_broadcast
):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (5, "a TEXT without\nan id."), (6, "one")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.dtypes == docs.dtypes
        and physical_plan(deduped_df).count("Exchange hashpartitioning") == 2
    )
    assert_same_rows(
        collect_sorted(deduped_df.select("doc_id")),
        list(zip([-INT64_MAX - 1, -5, -4, -3, -2, -1, -1, 5, INT64_MAX, None])),
    )


def test_query_matches_brute_force(spark, small_data):
    rows = queries.read_table(spark, small_data).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{code:016x}", group)
        for doc_id, code, group in reference_groups(rows)
    ]
    assert collect_sorted(queries.simhash_duplicates(spark, small_data)) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
