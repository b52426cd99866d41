"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from screentally.cleaning.transform import load_cleaned_tables
from screentally.estimates import queries
from screentally.estimates.sampled import genre_estimates
from tests.datasets import numbered, write_data_folder
from tests.support import run_sql_definition, physical_plan


def test_approx_genre_reach_is_within_five_percent(spark, data):
    ratings = run_sql_definition(data, "genre_ratings")
    groups = (
        pd.concat([ratings, ratings.assign(rating_year=0)])
        .groupby(["genre_name", "rating_year"])
        .user_id
    )
    rating_counts = groups.size()
    user_counts = groups.nunique()
    rows = queries.approx_genre_reach(spark, data).collect()
    assert {
        (row.genre_name, row.rating_year): row.total_ratings for row in rows
    } == rating_counts.to_dict()
    for row in rows:
        exact = user_counts[row.genre_name, row.rating_year]
        assert abs(row.approx_users - exact) <= max(2, 0.05 * exact)


def test_approx_quartiles_are_observed_scores_within_rank_error(spark, data):
    scores = {
        tag_id: group.to_numpy()
        for tag_id, group in run_sql_definition(data, "first_scores")
        .groupby("tag_id")
        .relevance
    }
    rows = queries.approx_relevance_quartiles(spark, data).collect()
    assert {row.tag_id: row.scored_movies for row in rows} == {
        tag_id: len(values) for tag_id, values in scores.items()
    }
    for tag_id, n, *estimates in rows:
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert estimate in scores[tag_id]
            assert (scores[tag_id] < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (scores[tag_id] <= estimate).sum() >= (quantile - 0.01) * n - 1


def check_frequent_tags(spark, data_dir):
    counts = run_sql_definition(data_dir, "clean_tags").tag.value_counts()
    total = counts.sum()
    rows = queries.approx_frequent_tags(spark, data_dir).collect()
    assert set(counts.index[counts >= total / 1000]) <= {row.tag for row in rows}
    for row in rows:
        assert row.total_tags == total
        assert (
            counts[row.tag] >= total / 2000 >= abs(row.approx_count - counts[row.tag])
        )


def test_frequent_tags(spark, data):
    check_frequent_tags(spark, data)


def test_frequent_tags_when_cardinality_exceeds_counter_capacity(spark, tmp_path):
    word_ids = np.random.default_rng(0).zipf(1.1, 150_000)
    tags = numbered(
        *(
            (user_id, 1, f"word {word_id}", 0)
            for user_id, word_id in enumerate(word_ids)
        )
    )
    check_frequent_tags(
        spark,
        write_data_folder(
            tmp_path, raw_movies=numbered((1, "One", "War")), raw_tags=tags
        ),
    )


def test_sampled_estimates_are_within_sampling_error(spark, medium_data):
    exact = (
        run_sql_definition(medium_data, "genre_ratings")
        .groupby("genre_name")
        .rating.agg(["size", "mean", "std"])
    )
    estimates = {
        row.genre_name: row
        for row in queries.sampled_genre_estimates(spark, medium_data).collect()
    }
    for genre, n, mean, stddev in exact[exact["size"] >= 500].itertuples():
        estimate = estimates[genre]
        standard_error = stddev / math.sqrt(0.1 * n)
        assert estimate.est_ratings == 10 * estimate.sampled_ratings
        assert abs(estimate.est_ratings - n) <= 15 * math.sqrt(n)
        assert abs(estimate.est_avg_rating - mean) <= 5 * standard_error
        assert 0.5 <= estimate.std_error / standard_error <= 2


def test_full_sample_returns_exact_statistics(spark, awkward_data):
    exact = (
        run_sql_definition(awkward_data, "genre_ratings")
        .groupby("genre_name")
        .rating.agg(["size", "mean", "sem"])
    )
    rows = genre_estimates(
        load_cleaned_tables(spark, awkward_data), fraction=1.0
    ).collect()
    assert {row.genre_name: row[2:] for row in rows} == {
        row[0]: pytest.approx(row[1:]) for row in exact.itertuples()
    }


def test_ratings_are_sampled_before_any_shuffle(spark, small_data):
    plan_lines = physical_plan(
        queries.sampled_genre_estimates(spark, small_data)
    ).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "epoch_s" in line
    )
    assert (
        "Filter" in plan_lines[scan_index - 1]
        and "xxhash64" in plan_lines[scan_index - 1]
    )
