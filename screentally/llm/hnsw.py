"""Hierarchical navigable small-world (HNSW) index for a single shard (Y. Malkov and D. Yashunin, 2018).

Searches and insertions are batched, so that each step is one vectorized NumPy operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
# Nodes in the same insert batch cannot link to each other, so cap the batch at this fraction of the existing nodes.
INSERT_BATCH_FRACTION = 0.125


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph: unit ``vectors`` in random order, and the adjacency lists of each layer, bottom layer first.

    Because the order is random, each layer can simply be a prefix of the nodes in the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph. Each node links to up to ``degree`` neighbours; the bottom layer holds twice as many."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in zip(layer_sizes, max_degrees, strict=True)
            ],
        )
        start = 1
        while start < len(vectors):
            height = sum(size > start for size in layer_sizes)
            stop = min(
                start + min(int(start * INSERT_BATCH_FRACTION) + 1, SEARCH_BATCH_SIZE),
                layer_sizes[height - 1],
            )
            graph._insert(np.arange(start, stop), height, degree, beam)
            start = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found and their similarities, unsorted, for each query in a small batch."""
        queries, nodes = queries.astype(self.vectors.dtype), np.zeros(
            (len(queries), 1), np.int32
        )
        for level in reversed(range(len(self.layers))):
            nodes, similarities = self._explore(
                self.layers[level], queries, nodes, 1 if level else beam
            )
        return nodes, similarities

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = np.einsum(
            "qnd,qd->qn", self.vectors.take(nodes, axis=0), queries
        )
        return np.where(nodes == NO_NODE, -np.inf, dot_products)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's best open node until its beam has none left."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        similarities = self._similarities(queries, nodes)
        is_open = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], similarities[active], -np.inf).argmax(
                axis=1
            )
            is_open[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True

            candidate_scores = np.hstack(
                [similarities[active], self._similarities(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(-candidate_scores, beam - 1, axis=1)[:, :beam],
            )
            similarities[active] = candidate_scores[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            is_open[active] = np.hstack([is_open[active], neighbours != NO_NODE])[top_k]
        return nodes, similarities

    def _insert(
        self, new_nodes: np.ndarray, height: int, degree: int, beam: int
    ) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nodes, _ = self._explore(
                layer, self.vectors[new_nodes], nodes, beam if level < height else 1
            )
            if level < height:
                layer[new_nodes, :degree] = neighbours = self._select(
                    new_nodes, nodes, degree
                )
                rows, cols = np.nonzero(neighbours != NO_NODE)
                self._link_back(layer, neighbours[rows, cols], new_nodes[rows])

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse edges, one per target at a time. Rerun neighbour selection for targets at maximum degree."""
        while len(targets):
            nodes, first_indices = np.unique(targets, return_index=True)
            degrees = (layer[nodes] != NO_NODE).sum(axis=1)
            is_full = degrees == layer.shape[1]
            layer[nodes[~is_full], degrees[~is_full]] = sources[first_indices[~is_full]]
            if is_full.any():
                candidates = np.column_stack(
                    [layer[nodes[is_full]], sources[first_indices[is_full]]]
                )
                layer[nodes[is_full]] = self._select(
                    nodes[is_full], candidates, layer.shape[1]
                )
            targets = np.delete(targets, first_indices)
            sources = np.delete(sources, first_indices)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select diverse neighbours: the nearest candidates that are closer to the node than to any already selected."""
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.arange(len(nodes))[:, None], np.argsort(-similarities, axis=1)
        candidates = candidates[order]
        similarities = similarities[order]
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :], 1
        )
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1]):
            is_selected &= ~(dominates[:, rank] & is_selected[:, rank, None])
        top_indices = np.argsort(~is_selected, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NODE), top_indices, axis=1
        )
