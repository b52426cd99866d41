"""Tests for HNSW search and embedding deduplication against a brute-force reference."""

import math

import numpy as np
import pytest

from screentally.llm import queries
from screentally.llm.embedding_dedup import HnswSettings, find_embedding_groups
from screentally.llm.hnsw import NO_NODE, HnswGraph
from screentally.operators.frames import create_small_df
from tests.llm.corpus import INT64_MAX, reference_components
from tests.support import assert_same_rows, collect_sorted


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in ("vector", "node", "kept", "n_links", "shard")
        ),
    )


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_hnsw_builds_layers_and_finds_near_duplicates():
    rng = np.random.default_rng(9)
    vectors = l2_normalize(rng.standard_normal((3_000, 24))).astype(np.float32)
    graph = HnswGraph.build(vectors, degree=8, beam=32)
    assert [layer.shape for layer in graph.layers] == [
        (3_000, 16),
        (375, 8),
        (46, 8),
        (5, 8),
    ]
    assert all(
        layer.max() < len(layer) and (layer[:, 0] != NO_NODE).all()
        for layer in graph.layers
    )
    nodes, similarities = graph.search(
        l2_normalize(vectors + 0.02 * rng.standard_normal(vectors.shape)), beam=32
    )
    query_idx, result_idx = np.nonzero(similarities >= 0.95)
    assert (query_idx == nodes[query_idx, result_idx]).all() and len(
        query_idx
    ) > 0.98 * len(vectors)


def test_pairs_chains_duplicates_and_large_cluster_match_brute_force(spark):
    rng = np.random.default_rng(10)
    base = l2_normalize(rng.standard_normal((900, 16)))
    chain = [
        math.cos(angle) * base[1] + math.sin(angle) * base[2]
        for angle in np.arange(0, 1.5, 0.15)
    ]
    pairs = base[10:110] + 0.05 * rng.standard_normal((100, 16))
    cluster = base[0] + 0.05 * rng.standard_normal((550, 16))
    vectors = np.vstack([base, chain, pairs, cluster, [base[3]] * 50, 7 * base[4:6]])
    result = find_embedding_groups(embeddings(spark, enumerate(vectors.tolist())))
    assert collect_sorted(result.rows) == brute_force_dedup(vectors)
    audit = result.audit.first()
    assert audit.found_links == audit.true_links > 0


def test_beam_widens_when_recall_audit_fails(spark):
    rng = np.random.default_rng(11)
    base = l2_normalize(rng.standard_normal((1_200, 48)))
    vectors = np.vstack([base, base + 0.03 * rng.standard_normal(base.shape)])
    low_recall_settings = HnswSettings(
        shard_size=1_200, min_shards=1, degree=4, build_beam=12, beam=3, min_recall=0.9
    )
    result = find_embedding_groups(
        embeddings(spark, enumerate(vectors.tolist())), settings=low_recall_settings
    )
    audit = result.audit.first()
    rows = collect_sorted(result.rows)
    assert 3 < audit.widest_beam < 1_000 and audit.recall >= 0.9
    assert all(
        n_links <= 1 and group == (vec_id % 1_200 if n_links else vec_id)
        for vec_id, n_links, group, _ in rows
    )
    assert sum(row[1] for row in rows) >= 0.9 * len(rows)


def test_handles_edge_case_vectors(spark, no_broadcast):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid = [
        (INT64_MAX, [1e300, 0.0]),
        (-1, [1e-300, 0.0]),
        (-1, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
        (20, [-1.0, 0.0]),
    ]
    mixed_dims = [(21, [1.0, 0.0, 0.0]), (22, [3.0]), (23, [1.0]), (None, [0.0, 1.0])]
    actual = find_embedding_groups(
        embeddings(spark, [*enumerate(invalid), *valid, *mixed_dims])
    ).rows
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 20, 21]]
    expected += [
        (INT64_MAX, 3, -1, False),
        (-1, 3, -1, True),
        (-1, 3, -1, True),
        (None, 3, -1, False),
    ]
    assert_same_rows(
        collect_sorted(actual),
        [*expected, (22, 1, 22, True), (23, 1, 22, False), (None, 0, None, False)],
    )


@pytest.mark.parametrize("cosine, links", [(0.95 + 1e-12, 1), (0.95 - 1e-12, 0)])
def test_threshold_uses_double_precision(spark, cosine, links):
    unrelated = np.pad(
        np.random.default_rng(12).standard_normal((200, 30)), ((0, 0), (2, 0))
    )
    pair = np.pad([[1, 0], [cosine, math.sqrt(1 - cosine**2)]], ((0, 0), (0, 30)))
    actual = find_embedding_groups(
        embeddings(spark, enumerate(np.vstack([pair, unrelated]).tolist()))
    ).rows
    assert [row[1] for row in collect_sorted(actual)] == [links, links] + [0] * 200


def test_query_matches_brute_force(spark, small_data):
    rows = (
        queries.read_table(spark, small_data, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert collect_sorted(queries.embedding_duplicates(spark, small_data)) == expected


def test_empty_input_returns_no_rows(spark):
    result = find_embedding_groups(embeddings(spark, []))
    assert result.rows.collect() == [] and result.audit.first().recall == 1
