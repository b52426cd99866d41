"""Tests that compare the models with brute-force implementations and evaluate them on held-out data."""

import numpy as np
import pandas as pd
import pytest

from screentally.cleaning.transform import load_cleaned_tables
from screentally.models import descriptor_prediction, queries
from screentally.models.effects import fit_effects
from screentally.models.genre_prediction import TARGET_GENRES
from screentally.storage.scratch import materialize
from screentally.storage.versions import VersionedFolder
from tests.datasets import numbered, write_data_folder
from tests.support import assert_same_rows, run_sql_definition, collect_sorted


def load_genome_profiles(data_dir):
    return (
        run_sql_definition(data_dir, "first_scores")
        .pivot(index="movie_id", columns="tag_id", values="relevance")
        .fillna(0.0)
    )


def train_test_split(data_dir):
    ratings = run_sql_definition(data_dir, "clean_ratings")
    return ratings[ratings.line_no % 10 != 0], ratings[ratings.line_no % 10 == 0]


def expected_effects(data_dir, iterations):
    ratings = run_sql_definition(data_dir, "clean_ratings").assign(user=0.0)
    global_mean = ratings.rating.mean()
    effects_by_kind = {}
    for kind, other_kind in [("movie", "user"), ("user", "movie")] * iterations:
        residuals = (ratings.rating - global_mean - ratings[other_kind]).groupby(
            ratings[f"{kind}_id"]
        )
        effects_by_kind[kind] = residuals.sum() / (residuals.size() + 10)
        ratings[kind] = ratings[f"{kind}_id"].map(effects_by_kind[kind])
    return [
        (
            kind,
            int(entity_id),
            len(group),
            float(group.mean()),
            float(global_mean + effects[entity_id]),
        )
        for kind, effects in effects_by_kind.items()
        for entity_id, group in ratings.groupby(f"{kind}_id").rating
    ]


def test_effects_match_reference_implementation(spark, small_data):
    assert_same_rows(
        collect_sorted(queries.user_movie_bias_fit(spark, small_data)),
        expected_effects(small_data, 10),
    )


def test_effects_match_reference_with_broadcast_disabled(
    spark, awkward_data, no_broadcast
):
    effects_df = fit_effects(load_cleaned_tables(spark, awkward_data), iterations=2)
    assert_same_rows(collect_sorted(effects_df), expected_effects(awkward_data, 2))


def test_profile_models_support_high_dimensional_features(spark, tmp_path):
    # Each movie has about 1,000 descriptors unique to it, plus one that is correlated with its genre.
    unique_scores = ((tag_id % 20, tag_id, 0.01) for tag_id in range(2, 20_001))
    data_dir = write_data_folder(
        tmp_path,
        raw_movies=numbered(
            *((movie_id, "", ("War", "Drama")[movie_id % 2]) for movie_id in range(20))
        ),
        raw_genome_tags=numbered(*((tag_id, "name") for tag_id in range(20_001))),
        raw_genome_scores=numbered(
            *unique_scores, *((movie_id, movie_id % 2, 1.0) for movie_id in range(20))
        ),
    )
    neighbours = queries.approx_similar_movies(spark, data_dir).collect()
    assert len(neighbours) == 200
    assert all(
        (row.movie_id % 2 == row.other_movie_id % 2) == (row.neighbour_rank < 10)
        for row in neighbours
    )
    clusters = {
        (row.cluster_id, row.movie_id % 2)
        for row in queries.cluster_movies(spark, data_dir).collect()
    }
    assert len(clusters) == 10
    assert all(
        row.listed == (row.probability > 0.5)
        for row in queries.predict_genres(spark, data_dir).collect()
    )


def test_descriptor_predictions_outperform_mean_baseline(
    spark, medium_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(descriptor_prediction, "DESCRIPTORS_AT_ONCE", 100)
    movies = run_sql_definition(medium_data, "clean_movies")
    scores = run_sql_definition(medium_data, "first_scores")
    train_scores = scores[
        scores.movie_id.isin(movies.movie_id[movies.line_no % 5 != 0])
    ]
    predictions = queries.predict_descriptor_scores(
        spark, medium_data, str(tmp_path)
    ).toPandas()
    assert (
        len(predictions)
        == (len(movies) - train_scores.movie_id.nunique())
        * train_scores.tag_id.nunique()
    )
    assert predictions.prediction.between(0, 1).all()

    held_out = predictions.dropna()
    baseline = held_out.tag_id.map(train_scores.groupby("tag_id").relevance.mean())
    assert len(held_out) == len(scores) - len(train_scores)
    assert ((held_out.prediction - held_out.relevance) ** 2).mean() <= 0.6 * (
        (baseline - held_out.relevance) ** 2
    ).mean()
    stored_df = VersionedFolder(spark, str(tmp_path)).current().read("predicted_scores")
    assert stored_df.count() == (~predictions.movie_id.isin(scores.movie_id)).sum()


def test_approx_similar_movies_has_high_recall(spark, data):
    profiles = load_genome_profiles(data)
    profiles = profiles[profiles.sum(axis=1) > 0]
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)

    neighbours = (
        queries.approx_similar_movies(spark, data)
        .orderBy("movie_id", "neighbour_rank")
        .toPandas()
    )
    assert list(neighbours.neighbour_rank) == list(range(1, 11)) * len(profiles)
    assert (neighbours.groupby("movie_id").similarity.diff().dropna() <= 0).all()
    movie_idx = profiles.index.get_indexer(neighbours.movie_id)
    other_idx = profiles.index.get_indexer(neighbours.other_movie_id)
    assert np.allclose(
        neighbours.similarity, cosines[movie_idx, other_idx], rtol=0, atol=1e-12
    )
    assert (
        neighbours.similarity >= np.sort(cosines)[movie_idx, -10] - 1e-12
    ).mean() >= 0.95


def test_clusters_have_low_within_cluster_variance(spark, data):
    profiles = load_genome_profiles(data)
    assignments = (
        queries.cluster_movies(spark, data)
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    assert assignments.index.equals(profiles.index) and set(
        assignments.cluster_id
    ) == set(range(10))
    assert (
        assignments.cluster_size
        == assignments.groupby("cluster_id").cluster_id.transform("size")
    ).all()
    squared_distances = (
        (profiles - profiles.groupby(assignments.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert np.allclose(assignments.squared_distance, squared_distances)
    assert (
        squared_distances.sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        raw_movies=numbered(*((movie_id, "Film", "War") for movie_id in range(30))),
        raw_genome_tags=numbered((1, "one"), (2, "two")),
        raw_genome_scores=numbered(
            *((movie_id, 2, movie_id % 3 / 10) for movie_id in range(30))
        ),
    )
    rows = queries.cluster_movies(spark, data_dir).collect()
    assert (
        len({(row.movie_id % 3, row.cluster_id) for row in rows})
        == len({row.cluster_id for row in rows})
        == 3
    )
    assert [row.squared_distance for row in rows] == pytest.approx([0] * 30)


def test_genre_predictions_outperform_base_rates(spark, medium_data):
    scored_movies = (
        run_sql_definition(medium_data, "clean_movies")
        .set_index("movie_id")
        .loc[load_genome_profiles(medium_data).index]
    )
    genres = run_sql_definition(medium_data, "explode_genres")
    labels = pd.crosstab(genres.movie_id, genres.genre_name).reindex(
        scored_movies.index, columns=TARGET_GENRES, fill_value=0
    )
    train_mask = (labels.sum(axis=1) > 0) & (scored_movies.line_no % 5 != 0)

    predictions = queries.predict_genres(spark, medium_data).toPandas()
    assert sorted(predictions.movie_id) == sorted(
        list(scored_movies.index[~train_mask]) * len(TARGET_GENRES)
    )
    assert predictions.probability.between(0, 1).all()
    assert set(predictions.movie_id[predictions.listed.isna()]) == set(
        labels.index[labels.sum(axis=1) == 0]
    )
    held_out = predictions.dropna()
    true_labels = np.array(
        [labels.at[row.movie_id, row.genre_name] for row in held_out.itertuples()]
    )
    assert list(held_out.listed) == list(true_labels == 1)
    base_rates = held_out.genre_name.map(labels[train_mask].mean())
    assert ((held_out.probability - true_labels) ** 2).mean() <= 0.3 * (
        (base_rates - true_labels) ** 2
    ).mean()


@pytest.mark.parametrize("movies", [1, 39])
def test_genre_prediction_handles_constant_features_and_perfect_separation(
    spark, tmp_path, movies
):
    data_dir = write_data_folder(
        tmp_path,
        raw_movies=numbered(
            *(
                (movie_id, "", ("War", "Drama")[movie_id % 2])
                for movie_id in range(movies)
            ),
            (-1, "", None),
        ),
        raw_genome_tags=numbered((1, "tears"), (2, "constant"), (3, "never scored")),
        raw_genome_scores=numbered(
            *(
                (movie_id, tag_id, 0.5 if tag_id == 2 else movie_id % 2)
                for movie_id in range(-1, movies)
                for tag_id in (1, 2)
            )
        ),
    )
    predictions = (
        queries.predict_genres(spark, data_dir)
        .where("movie_id = -1 AND listed IS NULL")
        .collect()
    )
    assert len(predictions) == len(TARGET_GENRES) and all(
        0 <= row.probability <= 1 for row in predictions
    )
    assert [row.genre_name for row in predictions if row.probability > 0.5] == (
        ["Drama"] if movies > 1 else []
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_similar_movies,
        queries.cluster_movies,
        queries.predict_genres,
        queries.predict_descriptor_scores,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
