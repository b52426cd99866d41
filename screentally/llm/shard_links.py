"""Similarity join between two vector shards using their HNSW indexes, with a beam width tuned by a recall audit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from screentally.llm.blocks import to_list_array
from screentally.llm.groups import union_edges
from screentally.llm.hnsw import SEARCH_BATCH_SIZE, HnswGraph

# The HNSW graphs use single precision, so candidates are accepted down to this far below the threshold.
ROUNDING_MARGIN = 1e-4
NUM_AUDIT_PROBES = 512
DOT_PRODUCT_BATCH_SIZE = 1 << 20
LINKS_SCHEMA = "node bigint, links bigint, root bigint, beam bigint, audit_found bigint, audit_true bigint"


@dataclass(frozen=True)
class VectorShard:
    """Deduplicated vectors with their node ids, row counts, audit query mask and HNSW index."""

    nodes: np.ndarray
    copies: np.ndarray
    audited: np.ndarray
    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def read(cls, table: pa.Table) -> VectorShard:
        """Load a shard from the output of :func:`build_shard_index`."""
        table = table.sort_by("place")
        vectors = _get_unit_vectors(table)
        neighbours = table["neighbours"].combine_chunks()
        layer_counts = neighbours.value_lengths().to_numpy()
        offsets = neighbours.offsets.to_numpy()[:-1]
        layers = [
            _to_matrix(neighbours.values.take(offsets[layer_counts > level] + level))
            for level in range(layer_counts[0])
        ]
        columns = (table[name].to_numpy() for name in ("node", "copies", "audited"))
        return cls(*columns, vectors, HnswGraph(vectors.astype(np.float32), layers))


@dataclass(frozen=True)
class SearchResult:
    """Matches from querying an index with one shard's vectors. ``crowded`` marks queries needing brute-force search."""

    queries: np.ndarray
    members: np.ndarray
    crowded: np.ndarray
    beam: int


def build_shard_index(table: pa.Table, degree: int, beam_width: int) -> pa.Table:
    """Build a shard's HNSW graph and append each row's node index (``place``) and per-layer ``neighbours``."""
    table = table.sort_by("ticket")
    layers = HnswGraph.build(
        _get_unit_vectors(table).astype(np.float32), degree, beam_width
    ).layers
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency_lists = pa.concat_arrays(
        [to_list_array(layer.ravel(), np.full(*layer.shape)) for layer in layers]
    )
    neighbours = to_list_array(
        adjacency_lists.take(np.argsort(node_indices, kind="stable")),
        np.bincount(node_indices),
    )
    return table.append_column("place", pa.array(np.arange(len(table)))).append_column(
        "neighbours", neighbours
    )


def link_shards(
    left: VectorShard,
    right: VectorShard,
    threshold: float,
    beam_width: int,
    min_recall: float,
) -> pa.Table:
    """Return ``LINKS_SCHEMA`` rows with each vector's matching row count in the other shard and its union-find root.

    Pairs are counted and merged but never returned, so a large near-duplicate cluster yields one row per member.
    """
    is_self_join = left is right
    forward = _search_with_adaptive_beam(left, right, threshold, beam_width, min_recall)
    backward = (
        forward
        if is_self_join
        else _search_with_adaptive_beam(right, left, threshold, beam_width, min_recall)
    )
    directions = (
        [(left, right, forward)]
        if is_self_join
        else [(left, right, forward), (right, left, backward)]
    )
    nodes = np.concatenate([source.nodes for source, _, _ in directions])
    row_counts = np.concatenate([source.copies for source, _, _ in directions])

    link_counts = np.zeros(len(nodes), np.int64)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for src, dst in _iter_verified_pairs(left, right, forward, backward, threshold):
        src, dst = (
            (src[src < dst], dst[src < dst])
            if is_self_join
            else (src, dst + len(left.nodes))
        )
        for endpoints, neighbours in ((src, dst), (dst, src)):
            np.add.at(link_counts, endpoints, row_counts[neighbours])
            np.add.at(degrees, endpoints, 1)
        union_edges(roots, src, dst)

    is_audited = np.concatenate([source.audited for source, _, _ in directions])
    true_counts = np.zeros(len(nodes), np.int64)
    counts_by_direction = [
        _count_exact_matches(source.vectors[source.audited], target, threshold)
        for source, target, _ in directions
    ]
    true_counts[is_audited] = np.concatenate(counts_by_direction)
    columns = {
        "node": nodes,
        "links": link_counts,
        "root": nodes[roots],
        "beam": np.concatenate(
            [
                np.full(len(source.nodes), result.beam)
                for source, _, result in directions
            ]
        ),
        "audit_found": degrees * is_audited,
        "audit_true": np.maximum(true_counts - is_self_join, 0),
    }
    return pa.table(columns).filter((link_counts > 0) | is_audited)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _get_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = _to_matrix(table["vector"].combine_chunks()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_with_adaptive_beam(
    source: VectorShard,
    target: VectorShard,
    threshold: float,
    beam_width: int,
    min_recall: float,
) -> SearchResult:
    """Double the beam width until audit queries and synthetic probes both reach ``min_recall``, then query all vectors.

    Falls back to brute force once a search would visit as many nodes as the shard has, as that is cheaper and exact.
    """
    audit_sets = [
        source.vectors[source.audited],
        _generate_probes(target.vectors[-NUM_AUDIT_PROBES:], threshold),
    ]
    true_counts = [
        _count_exact_matches(queries, target, threshold) for queries in audit_sets
    ]
    initial_beam_width = beam_width
    max_degree = target.graph.layers[0].shape[1]
    while beam_width == initial_beam_width or beam_width * max_degree < 2 * len(
        target.nodes
    ):
        recalls = (
            _measure_recall(*audit, target, threshold, beam_width)
            for audit in zip(audit_sets, true_counts, strict=True)
        )
        if min(recalls) >= min_recall:
            return _search_with_fixed_beam(
                source.vectors, target, threshold, beam_width
            )
        beam_width *= 2
    no_matches = np.empty(0, np.int64)
    return SearchResult(
        no_matches, no_matches, np.ones(len(source.nodes), bool), len(target.nodes)
    )


def _search_with_fixed_beam(
    queries: np.ndarray, shard: VectorShard, threshold: float, beam_width: int
) -> SearchResult:
    """Search the shard's HNSW index and verify the candidates in double precision.

    A query is marked ``crowded`` if at least half its beam reaches ``threshold**2``, the expected similarity of a
    two-hop neighbour. Such a query is in or next to a near-duplicate cluster, which may exceed any beam width and
    which graph search cannot navigate reliably.
    """
    needs_brute_force = np.zeros(len(queries), bool)
    matches = [np.empty((2, 0), np.int64)]
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        candidates, similarities = shard.graph.search(queries[batch], beam_width)
        needs_brute_force[batch] = (
            2 * (similarities >= threshold**2 - ROUNDING_MARGIN).sum(axis=1)
            >= beam_width
        )
        query_indices, beam_positions = np.nonzero(
            (similarities >= threshold - ROUNDING_MARGIN)
            & ~needs_brute_force[batch, None]
        )
        query_indices, candidate_indices = (
            start + query_indices,
            candidates[query_indices, beam_positions],
        )
        cosines = np.einsum(
            "pd,pd->p", queries[query_indices], shard.vectors[candidate_indices]
        )
        matches.append(
            np.stack([query_indices, candidate_indices])[:, cosines >= threshold]
        )
    return SearchResult(*np.concatenate(matches, axis=1), needs_brute_force, beam_width)


def _generate_probes(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Generate a query just above the threshold for each vector, to measure recall even if the data has few matches."""
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    noise -= vectors * np.einsum("pd,pd->p", noise, vectors)[:, None]
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    cosine = min(threshold + ROUNDING_MARGIN, 1.0)
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def _measure_recall(
    queries: np.ndarray,
    true_counts: np.ndarray,
    shard: VectorShard,
    threshold: float,
    beam_width: int,
) -> float:
    """Return the mean per-query recall. Averaging by query stops large clusters from masking missed pairs."""
    result = _search_with_fixed_beam(
        queries[true_counts > 0], shard, threshold, beam_width
    )
    recalls = (
        np.bincount(result.queries, minlength=len(result.crowded))
        / true_counts[true_counts > 0]
    )
    return float(np.where(result.crowded, 1, recalls).mean()) if len(recalls) else 1.0


def _iter_batch_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    batch_size = max(1, DOT_PRODUCT_BATCH_SIZE // max(num_columns, 1))
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _count_exact_matches(
    queries: np.ndarray, shard: VectorShard, threshold: float
) -> np.ndarray:
    counts = np.zeros(len(queries), np.int64)
    for batch in _iter_batch_slices(len(queries), len(shard.nodes)):
        counts[batch] = (queries[batch] @ shard.vectors.T >= threshold).sum(axis=1)
    return counts


def _iter_verified_pairs(
    left: VectorShard,
    right: VectorShard,
    forward: SearchResult,
    backward: SearchResult,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deduplicated matches from both directions, using brute-force search for ``crowded`` vectors."""
    right_size = len(right.nodes)
    pair_keys = np.union1d(
        forward.queries * right_size + forward.members,
        backward.members * right_size + backward.queries,
    )
    left_indices, right_indices = np.divmod(pair_keys, right_size)
    is_ann_pair = ~forward.crowded[left_indices] & ~backward.crowded[right_indices]
    yield left_indices[is_ann_pair], right_indices[is_ann_pair]
    for left_mask, right_mask in (
        (forward.crowded, np.ones(right_size, bool)),
        (~forward.crowded, backward.crowded),
    ):
        left_indices = np.flatnonzero(left_mask)
        right_indices = np.flatnonzero(right_mask)
        right_vectors = right.vectors[right_mask]
        for batch in _iter_batch_slices(len(left_indices), len(right_indices)):
            left_matches, right_matches = np.nonzero(
                left.vectors[left_indices[batch]] @ right_vectors.T >= threshold
            )
            yield left_indices[batch][left_matches], right_indices[right_matches]
