"""Denormalized profile tables with one row per movie or user.

Each source is aggregated to one row per movie or user before it is joined. This prevents join fan-out from inflating
counts and lets all joins reuse the partitioning of the aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions import ratings
from screentally.functions.genres import has_genre, format_genres, decode_genre_bitmask
from screentally.model import KNOWN_GENRES
from screentally.reports.movies import MOVIE_COLUMNS
from screentally.storage.scratch import materialize
from screentally.tables import Tables


def movie_profiles(tables: Tables) -> DataFrame:
    """Return every movie with its genres, external ids, rating statistics, top tag and top descriptor."""
    tag_stats_df = (
        tables.tags.groupBy("movie_id", "tag")
        .count()
        .groupBy("movie_id")
        .agg(
            F.sum("count").alias("tag_count"),
            _top_value_by("tag", by="count").alias("top_tag"),
        )
    )
    descriptors_df = tables.first_scores.groupBy("movie_id").agg(
        _top_value_by("tag_id", by="relevance").alias("top_descriptor_id")
    )
    profiles_df = tables.movies
    for df in (
        tables.genre_sets,
        tables.first_links.drop("line_no"),
        tables.movie_totals,
        tag_stats_df,
        descriptors_df,
    ):
        profiles_df = profiles_df.join(df, "movie_id", "left")
    return profiles_df.select(
        *MOVIE_COLUMNS,
        format_genres(decode_genre_bitmask(F.col("genre_bits"))).alias("genres"),
        "imdb_id",
        "tmdb_id",
        F.col("total_ratings").alias("rating_count"),
        ratings.rounded_mean().alias("avg_rating"),
        "tag_count",
        "top_tag",
        "top_descriptor_id",
    ).fillna({"imdb_id": "", "tmdb_id": "", "rating_count": 0, "tag_count": 0})


def user_profiles(tables: Tables) -> DataFrame:
    """Return every user who rated or tagged a movie, with activity counts, rating bias and most rated genre."""
    rating_stats_df = (
        tables.ratings_with_genres.groupBy("user_id", "movie_id", "genre_bits")
        .agg(*ratings.totals())
        .groupBy("user_id")
        .agg(
            *ratings.rollup_aggregates(),
            F.count("*").alias("distinct_movies"),
            _most_rated_genre().alias("top_genre"),
        )
    )
    tag_counts_df = tables.tags.groupBy("user_id").agg(F.count("*").alias("tag_count"))
    users_df = materialize(rating_stats_df.join(tag_counts_df, "user_id", "full"))
    return (
        ratings.with_global_totals(users_df)
        .select(
            "user_id",
            "total_ratings",
            "distinct_movies",
            "tag_count",
            ratings.rounded_mean().alias("avg_rating"),
            ratings.rounded_bias().alias("bias_vs_global"),
            "top_genre",
        )
        .fillna({"total_ratings": 0, "distinct_movies": 0, "tag_count": 0})
    )


def _top_value_by(column: str, by: str) -> Column:
    """Return the value of ``column`` in the row with the highest ``by``, breaking ties by the lowest value."""
    return F.min_by(column, F.struct(-F.col(by), column))


def _most_rated_genre() -> Column:
    """Return an aggregate expression for the most rated genre, over rating totals with ``genre_bits``.

    Ties are broken alphabetically. The result is null if there is no genre.
    """
    genres = sorted(KNOWN_GENRES)
    counts = F.array(
        *(F.sum(has_genre(genre) * F.col("total_ratings")) for genre in genres)
    )
    max_count = F.array_max(counts)
    return F.when(
        max_count > 0,
        F.element_at(F.lit(genres), F.array_position(counts, max_count).cast("int")),
    )
