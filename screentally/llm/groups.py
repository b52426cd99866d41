"""Connected components: each task reduces its edges to a union-find forest, and Spark merges the forests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.operators.components import connected_components
from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize, materialize_result


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, compressing paths so each node points to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def label_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, group`` for every node with an edge, where ``group`` is the minimum ``name`` in its component."""

    def build_labels() -> DataFrame:
        members = materialize(
            connected_components(edges).join(nodes.select("node", "name"), "node")
        )
        labels = materialize(
            members.groupBy("component").agg(F.min("name").alias("group"))
        )
        return join_lookup(members, labels, ["component"]).select("node", "group")

    return materialize_result(edges.sparkSession, build_labels)
