"""Entry points that run each report on a data directory with default parameters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from screentally.cleaning.transform import load_cleaned_tables
from screentally.reports import movies, profiles
from screentally.storage.versions import output_folder

# A data directory is a snapshot, so its reports use a fixed as-of time instead of the current time.
SNAPSHOT_TIME = datetime(2024, 1, 15, 12)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-rated movies with at least 500 ratings."""
    return movies.top_rated_movies(load_cleaned_tables(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 movies with the most ratings."""
    return movies.most_rated_movies(load_cleaned_tables(spark, data_dir))


def controversial_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 movies by rating standard deviation, among those with at least 200 ratings."""
    return movies.controversial_movies(load_cleaned_tables(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with no ratings."""
    return movies.unrated_movies(load_cleaned_tables(spark, data_dir))


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for every movie and register them as the temporary view ``movie_stats``."""
    movies.movie_stats(load_cleaned_tables(spark, data_dir)).createOrReplaceTempView(
        "movie_stats"
    )
    return spark.table("movie_stats")


def rolling_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's yearly mean rating and its rolling mean over the last three years with ratings."""
    return movies.rolling_movie_rating(load_cleaned_tables(spark, data_dir))


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by Bayesian average, which shrinks each mean towards the global mean."""
    return movies.weighted_movie_ranking(load_cleaned_tables(spark, data_dir))


def top_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated titles with at least 200 ratings."""
    return movies.top_rated_titles(load_cleaned_tables(spark, data_dir))


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles with the most ratings."""
    return movies.most_rated_titles(load_cleaned_tables(spark, data_dir))


def decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics per release decade."""
    return movies.decade_ratings(load_cleaned_tables(spark, data_dir))


def release_year_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for each release year since 1950 with at least 1,000 ratings."""
    return movies.release_year_quality(load_cleaned_tables(spark, data_dir))


def movie_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the movie profiles table in ``target`` and return it."""
    profiles_df = profiles.movie_profiles(load_cleaned_tables(spark, data_dir))
    return output_folder(spark, target).replace("movie_profiles", profiles_df)


def user_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the user profiles table in ``target`` and return it."""
    profiles_df = profiles.user_profiles(load_cleaned_tables(spark, data_dir))
    return output_folder(spark, target).replace("user_profiles", profiles_df)
