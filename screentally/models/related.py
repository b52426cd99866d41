"""Finds related movies by fan overlap, descriptor similarity or duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.sparse import collect_sparse_vector, l2_normalise
from screentally.functions.text import lower_case
from screentally.operators.components import connected_components
from screentally.operators.joins import join_lookup
from screentally.operators.neighbours import nearest_neighbours
from screentally.operators.overlap import most_similar_sets
from screentally.storage.scratch import materialize
from screentally.tables import Tables

# The lowest rating that counts as liking a movie.
MIN_LIKED_RATING = 4.0


def co_liked_movies(tables: Tables, min_shared: int = 20, k: int = 10) -> DataFrame:
    """Return each movie's top ``k`` neighbours by exact Jaccard similarity of their sets of fans.

    A fan is a user whose latest rating of the movie is at least ``MIN_LIKED_RATING``.
    """
    fans_df = (
        tables.ratings.groupBy(
            F.col("movie_id").alias("set_id"), F.col("user_id").alias("member")
        )
        .agg(F.max_by("rating", "rating_date").alias("latest"))
        .filter(F.col("latest") >= MIN_LIKED_RATING)
        .drop("latest")
    )
    neighbours_df = most_similar_sets(fans_df, min_shared, k)
    return neighbours_df.toDF(
        "movie_id", "neighbour_rank", "other_movie_id", "shared_fans", "similarity"
    )


def similar_movies(tables: Tables, k: int = 10) -> DataFrame:
    """Return ``k`` approximate nearest neighbours by descriptor cosine similarity for movies with a score above 0."""
    vectors_df = (
        tables.first_scores.filter(F.col("relevance") > 0)
        .groupBy(F.col("movie_id").alias("id"))
        .agg(collect_sparse_vector(F.col("tag_id"), F.col("relevance")).alias("vector"))
        .withColumn("vector", l2_normalise(F.col("vector")))
    )
    return nearest_neighbours(vectors_df, k).toDF(
        "movie_id", "other_movie_id", "similarity", "neighbour_rank"
    )


def duplicate_movie_groups(tables: Tables) -> DataFrame:
    """Group duplicate movies, using the lowest movie id as the group id.

    Two movies match on an external id, or on release year and case-insensitive title, and matches are transitive.
    Each movie is linked only to the lowest id with the same match key, so n duplicates produce n edges instead of n^2.
    """
    title_and_year = F.when(
        F.col("title") != "",
        F.concat("release_year", F.lit(" "), lower_case(F.col("title"))),
    )
    match_keys_df = materialize(
        tables.movies.join(tables.first_links, "movie_id", "left")
        .select(
            "movie_id",
            F.posexplode(F.array(title_and_year, "imdb_id", "tmdb_id")).alias(
                "kind", "mark"
            ),
        )
        .filter(F.col("mark") != "")
    )
    duplicate_keys_df = (
        match_keys_df.groupBy("kind", "mark")
        .agg(F.min("movie_id").alias("lowest"), F.count("*").alias("movies"))
        .filter(F.col("movies") > 1)
    )
    edges_df = join_lookup(match_keys_df, duplicate_keys_df, ["kind", "mark"]).select(
        "movie_id", "lowest"
    )
    groups_df = connected_components(edges_df).toDF("movie_id", "group_id")
    group_sizes_df = groups_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(groups_df, group_sizes_df, ["group_id"]).select(
        "movie_id", "group_id", "group_size"
    )
