"""Tests for how often the nearest-neighbour search shuffles each vector. The vectors are synthetic."""

import numpy as np

from screentally.operators import neighbours
from screentally.operators.frames import create_small_df


def test_vector_is_shuffled_once_per_parent_cell(spark, monkeypatch):
    original_deal = neighbours._TiledJoin.deal
    row_counts = []

    def deal_spy(tiled_join, *args):
        distributed_df = original_deal(tiled_join, *args)
        row_counts.append(distributed_df.count())
        return distributed_df

    monkeypatch.setattr(neighbours._TiledJoin, "deal", deal_spy)
    vectors = np.random.default_rng(9).random((600, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sparse_vectors = (list(enumerate(vector)) for vector in vectors.tolist())
    points_df = create_small_df(
        spark,
        enumerate(sparse_vectors),
        "id bigint, vector array<struct<place: bigint, value: double>>",
    )
    actual = (
        neighbours.nearest_neighbours(points_df, 1, cell_size=30)
        .orderBy("id")
        .collect()
    )
    assert [row.other_id for row in actual] == np.argsort(vectors @ vectors.T)[
        :, -2
    ].tolist()
    assert max(row_counts) == 600
