"""Test materializing the catalogue so it is cleaned once per load. The movies are synthetic, some deliberately invalid."""

import pytest

from screentally.cleaning.transform import load_cleaned_tables
from screentally.model import TABLES
from tests.datasets import numbered, write_data_folder
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def odd_movies(tmp_path_factory):
    movies = [
        (None, "No id", "Crime"),
        (1, "One (1999)", "War|Drama"),
        (1, "Again", "Horror"),
        (2, None, None),
    ]
    movie_ids = [None, 1, 1, 2, 3]
    return write_data_folder(
        tmp_path_factory.mktemp("odd_movies"),
        raw_movies=numbered(*movies),
        raw_ratings=numbered(*((7, movie_id, 1.0, 0) for movie_id in movie_ids)),
        raw_tags=numbered(*((7, movie_id, "odd", 0) for movie_id in movie_ids)),
        raw_links=numbered(
            *((movie_id and str(movie_id), "007", None) for movie_id in movie_ids)
        ),
        raw_genome_tags=numbered((1, "odd")),
        raw_genome_scores=numbered(*((movie_id, 1, 0.5) for movie_id in movie_ids)),
    )


@pytest.mark.parametrize("folder", ["odd_movies", "empty_data"])
def test_materializing_catalogue_preserves_table_schemas_and_rows(
    spark, request, folder
):
    original = load_cleaned_tables(spark, request.getfixturevalue(folder))
    materialized = original.with_saved_catalogue()
    for name in TABLES:
        assert (materialized[name].dtypes, collect_sorted(materialized[name])) == (
            original[name].dtypes,
            collect_sorted(original[name]),
        )
