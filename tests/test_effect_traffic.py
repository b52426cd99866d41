"""Tests for the shuffle volume of each iteration when fitting movie and user effects."""

import numpy as np

from screentally.cleaning.transform import load_cleaned_tables
from screentally.models.effects import fit_effects
from screentally.operators import aggregates
from tests.datasets import numbered, write_data_folder
from tests.support import assert_same_rows, capture_shuffle_rows, collect_sorted


def test_additional_iteration_shuffles_few_rows(spark, small_data, no_broadcast):
    def count_shuffled_rows(iterations):
        with capture_shuffle_rows(spark) as shuffle_counts:
            fit_effects(load_cleaned_tables(spark, small_data), iterations)
        return sum(shuffle_counts)

    assert count_shuffled_rows(2) - count_shuffled_rows(1) < 50


def reference_effects(ratings):
    user_ids, movie_ids, scores, _ = map(np.array, zip(*ratings))
    ids_by_kind = {"movie": movie_ids, "user": user_ids}
    effects = {}
    other_effects = 0
    for kind, ids in list(ids_by_kind.items()) * 10:
        effects[kind] = np.bincount(ids, scores - scores.mean() - other_effects) / (
            np.bincount(ids) + 10
        )
        other_effects = effects[kind][ids]
    return [
        (
            kind,
            key,
            int((ids == key).sum()),
            scores[ids == key].mean(),
            scores.mean() + effect,
        )
        for kind, ids in ids_by_kind.items()
        for key, effect in enumerate(effects[kind])
    ]


def test_ratings_are_shuffled_once_with_hot_user_preaggregated_by_movie(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(aggregates, "HOT_ROWS", 500)
    regular_ratings = [
        (user, movie, 1.0 + user * movie % 5, 1_000)
        for user in range(1, 201)
        for movie in range(5)
    ]
    hot_user_ratings = [
        (0, epoch_s % 5, 0.5 + epoch_s % 4, epoch_s) for epoch_s in range(3_000)
    ]
    movies = numbered(*((movie, f"Film {movie}", "Drama") for movie in range(5)))
    data_dir = write_data_folder(
        tmp_path,
        raw_movies=movies,
        raw_ratings=numbered(*regular_ratings, *hot_user_ratings),
    )
    tables = load_cleaned_tables(spark, data_dir)
    tables.compute_once("ratings")
    with capture_shuffle_rows(spark) as shuffle_counts:
        effects_df = fit_effects(tables)
    assert_same_rows(
        collect_sorted(effects_df),
        reference_effects([*regular_ratings, *hot_user_ratings]),
    )
    assert [count for count in shuffle_counts if count >= len(regular_ratings)] == [
        len(regular_ratings) + len(movies)
    ]
