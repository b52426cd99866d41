"""Clean the catalogue: movies, their genres and their links to external catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.genres import known_genres
from screentally.functions.numbers import parse_exact
from screentally.functions.text import release_year, strip_title_year, trim_or_empty
from screentally.operators.dedup import deduplicate
from screentally.operators.joins import join_lookup


def parse_movies(raw_movies: DataFrame) -> DataFrame:
    """Extract ``release_year`` from the title and parse ``genres`` into an array of known genre names."""
    title = F.col("title")
    return raw_movies.withColumns(
        {
            "title": strip_title_year(title),
            "release_year": release_year(title),
            "genres": known_genres(F.col("genres")),
        }
    )


def build_movie_catalogue(raw_movies: DataFrame) -> DataFrame:
    """Deduplicate movies by non-null ``movie_id``, keeping the first row, and parse them."""
    return parse_movies(
        deduplicate(raw_movies.filter(F.col("movie_id").isNotNull()), ["movie_id"])
    )


def explode_genres(catalogue: DataFrame) -> DataFrame:
    """Return one row per movie and genre."""
    return catalogue.select("movie_id", F.explode("genres").alias("genre_name"))


def build_genres(catalogue: DataFrame) -> DataFrame:
    """Build the genre lookup table: one row per genre present, with ids from 1 in order of first appearance."""
    first_seen = (
        catalogue.select("line_no", F.posexplode("genres").alias("place", "genre_name"))
        .groupBy("genre_name")
        .agg(F.min(F.struct("line_no", "place")).alias("seen"))
    )
    sorted_genres = first_seen.agg(
        F.sort_array(F.collect_list(F.struct("seen", "genre_name"))).alias("genres")
    )
    return sorted_genres.select(
        F.posexplode("genres.genre_name").alias("place", "genre_name")
    ).select((F.col("place") + 1).alias("genre_id"), "genre_name")


def build_movie_genres(catalogue: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the movie-genre bridge table. ``genres`` has at most 20 rows, so it is safe to broadcast."""
    return (
        explode_genres(catalogue)
        .join(F.broadcast(genres), "genre_name")
        .select("movie_id", "genre_id")
    )


def clean_links(raw_links: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Return the first link per numeric key for known movies, with trimmed, non-null external ids.

    Keys are truncated to integers after deduplication, so '7' and '7.5' are both kept as movie 7.
    """
    parsed_links = raw_links.withColumn("movie_id", parse_exact(F.col("movie_id")))
    links = deduplicate(parsed_links, ["movie_id"]).select(
        "line_no",
        F.col("movie_id").try_cast("bigint").alias("movie_id"),
        trim_or_empty(F.col("imdb_id")).alias("imdb_id"),
        trim_or_empty(F.col("tmdb_id")).alias("tmdb_id"),
    )
    return join_lookup(links, movie_ids, ["movie_id"], "semi").select(*links.columns)
