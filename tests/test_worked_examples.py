"""Test reports and streams against hand-computed results on synthetic rows covering thresholds, ties and edge cases."""

from datetime import datetime, timedelta

import pytest

from screentally.cleaning.transform import load_cleaned_tables
from screentally.reports import movies, profiles
from screentally.session import settings
from screentally.streaming import queries as streams
from tests.datasets import numbered, write_data_folder, write_table
from tests.support import assert_same_rows, collect_sorted

NEW_YEAR_2021 = 1_609_459_200
SUNDAY = datetime(2024, 1, 7)
MIDNIGHT = 1_704_585_600
DAY = 86_400
MOVIES = numbered(
    (1, "A (1990)", "War|Drama"), (2, "B", "War"), (3, "C", "Drama"), (4, "D", "Comedy")
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build cleaned tables with ratings A: [5, 3], B: [4, 4, 4], C: [4, 4] and D: [5], for a global mean of 33 / 8."""
    year_end = NEW_YEAR_2021 - 1
    new_year = NEW_YEAR_2021
    ratings = [
        (1, 1, 5.0, year_end),
        (2, 1, 3.0, year_end),
        (1, 2, 4.0, year_end),
        (2, 2, 4.0, year_end),
    ]
    ratings += [
        (3, 2, 4.0, new_year),
        (1, 3, 4.0, new_year),
        (3, 3, 4.0, new_year),
        (3, 4, 5.0, new_year),
    ]
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("worked"),
        raw_movies=MOVIES,
        raw_ratings=numbered(*ratings),
        raw_tags=numbered((1, 1, " GRIM ", 0), (9, 1, "grim", 0), (9, 4, "grim", 0)),
        raw_genome_tags=numbered((1, "Grim"), (2, "unscored")),
        raw_genome_scores=numbered(
            (1, 1, 0.75), (1, 1, 0.0), (2, 1, 0.25), (3, 1, 0.5)
        ),
    )
    return load_cleaned_tables(spark, data_dir)


@pytest.fixture
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_top_rated_movies_break_ties_by_count_then_id(tables):
    actual = movies.top_rated_movies(tables, min_ratings=2).collect()
    expected = [
        (2, "B", None, 3, 4.0, 0.0),
        (1, "A", 1990, 2, 4.0, 2**0.5),
        (3, "C", None, 2, 4.0, 0.0),
    ]
    assert_same_rows(list(map(tuple, actual)), expected, ordered=True)


def test_controversial_movies_are_ranked_by_rounded_stddev_then_count(tables):
    actual = movies.controversial_movies(tables, min_ratings=2, k=2).collect()
    assert actual == [(1, "A", 1990, 2, 4.0, 1.414), (2, "B", None, 3, 4.0, 0.0)]


def test_weighted_rating_shrinks_small_samples_towards_global_mean(tables):
    ranking = movies.weighted_movie_ranking(tables, prior_ratings=8).select(
        "overall_rank", "title", "weighted_rating"
    )
    assert collect_sorted(ranking) == [
        (1, "D", 4.222222),
        (2, "A", 4.1),
        (3, "C", 4.1),
        (4, "B", 4.090909),
    ]


def test_user_profiles_break_genre_ties_by_name_and_include_tag_only_users(tables):
    assert profiles.user_profiles(tables).orderBy("user_id").collect() == [
        (1, 3, 3, 1, 4.333, 0.208, "Drama"),
        (2, 2, 2, 0, 3.5, -0.625, "War"),
        (3, 3, 3, 0, 4.333, 0.208, "Comedy"),
        (9, 0, 0, 2, None, None, None),
    ]


def test_trending_movies_count_rating_in_seven_sliding_windows(
    spark, tmp_path, few_state_partitions
):
    ratings = [
        (1, 1, 4.0, -DAY),
        (2, 2, 2.0, -DAY - 1),
        (3, 2, 3.0, -8 * DAY),
        (4, 3, 5.0, -14 * DAY - 1),
    ]
    delivered = numbered(
        *(
            (user_id, movie_id, rating, MIDNIGHT + offset, SUNDAY)
            for user_id, movie_id, rating, offset in ratings
        )
    )
    data_dir = write_data_folder(tmp_path, raw_movies=MOVIES, weekly_ratings=delivered)
    rankings = [
        ((start - SUNDAY).days, *rest)
        for start, *rest in collect_sorted(
            streams.stream_trending_movies(spark, data_dir)
        )
    ]
    assert rankings == [
        *((day, 1, 2, 1, 3.0) for day in range(-14, -8)),
        (-8, 1, 2, 2, 2.5),
        *(
            row
            for day in range(-7, -1)
            for row in ((day, 1, 1, 1, 4.0), (day, 2, 2, 1, 2.0))
        ),
        (-1, 1, 1, 1, 4.0),
    ]


def test_genre_summary_accumulates_across_deliveries_and_ignores_duplicates(
    spark, tmp_path, few_state_partitions
):
    next_sunday = SUNDAY + timedelta(days=7)
    delivered = [
        (1, 1, 4.0, MIDNIGHT, SUNDAY),
        (2, 2, 1.0, MIDNIGHT - 5, SUNDAY),
        (3, 9, 1.0, MIDNIGHT, SUNDAY),
    ]
    delivered += [
        (1, 1, 0.5, MIDNIGHT, next_sunday),
        (3, 2, 2.0, MIDNIGHT + 60, next_sunday),
    ]
    data_dir = write_data_folder(
        tmp_path, raw_movies=MOVIES, weekly_ratings=numbered(*delivered)
    )
    expected = [
        ("Drama", 1, 4.0, SUNDAY),
        ("War", 3, 2.333, SUNDAY + timedelta(minutes=1)),
    ]
    assert collect_sorted(streams.stream_genre_summary(spark, data_dir)) == expected
