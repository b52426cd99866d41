"""Reports on movies, titles and release years.

Ratings are aggregated to one row per movie before they are joined to the movies table, so heavily rated movies do
not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentally.functions import ratings
from screentally.functions.numbers import round_half_up, rounded_ratio
from screentally.operators.ranking import rank_rows
from screentally.tables import Tables

MOVIE_COLUMNS = ("movie_id", "title", "release_year")


def rated_movies(tables: Tables) -> DataFrame:
    """Return every rated movie with its rating totals and rounded ``avg_rating``."""
    return tables.movie_totals.join(tables.movies, "movie_id").withColumn(
        "avg_rating", ratings.rounded_mean()
    )


def top_rated_movies(tables: Tables, min_ratings: int = 500, k: int = 20) -> DataFrame:
    """Return the top ``k`` movies by rounded mean rating, among those with at least ``min_ratings`` ratings."""
    return (
        rated_movies(tables)
        .filter(F.col("total_ratings") >= min_ratings)
        .select(
            *MOVIE_COLUMNS,
            "total_ratings",
            "avg_rating",
            ratings.sample_stddev().alias("rating_stddev"),
        )
        .orderBy(F.desc("avg_rating"), F.desc("total_ratings"), "movie_id")
        .limit(k)
    )


def most_rated_movies(tables: Tables, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by rating count."""
    return (
        rated_movies(tables)
        .select(*MOVIE_COLUMNS, "total_ratings", "avg_rating")
        .orderBy(F.desc("total_ratings"), "movie_id")
        .limit(k)
    )


def controversial_movies(
    tables: Tables, min_ratings: int = 200, k: int = 25
) -> DataFrame:
    """Return the top ``k`` movies by rounded standard deviation, among those with at least ``min_ratings`` ratings."""
    rounded_stddev = round_half_up(ratings.sample_stddev(), ratings.MEAN_DECIMAL_PLACES)
    return (
        rated_movies(tables)
        .filter(F.col("total_ratings") >= min_ratings)
        .select(
            *MOVIE_COLUMNS,
            "total_ratings",
            "avg_rating",
            rounded_stddev.alias("rating_stddev"),
        )
        .orderBy(F.desc("rating_stddev"), F.desc("total_ratings"), "movie_id")
        .limit(k)
    )


def unrated_movies(tables: Tables) -> DataFrame:
    """Return all movies with no ratings, newest first."""
    return (
        tables.movies.select(*MOVIE_COLUMNS)
        .join(tables.movie_totals, "movie_id", "anti")
        .orderBy(F.desc_nulls_last("release_year"), "movie_id")
    )


def movie_stats(tables: Tables) -> DataFrame:
    """Return each movie's rating count, mean, minimum and maximum. Unrated movies get a count of 0 and nulls."""
    return tables.movies.join(tables.movie_totals, "movie_id", "left").select(
        *MOVIE_COLUMNS,
        F.coalesce("total_ratings", F.lit(0)).alias("rating_count"),
        ratings.mean().alias("avg_rating"),
        "min_rating",
        "max_rating",
    )


def rolling_movie_rating(tables: Tables) -> DataFrame:
    """Return each movie's yearly mean rating and its unweighted three-year rolling mean.

    The window covers the last three years that have ratings, which need not be consecutive.
    """
    rolling_window = (
        Window.partitionBy("movie_id").orderBy("yr").rowsBetween(-2, Window.currentRow)
    )
    return (
        tables.valid_ratings.groupBy("movie_id", F.year("rating_date").alias("yr"))
        .agg(*ratings.totals())
        .withColumn("yr_avg", ratings.mean())
        .withColumn("rolling_3yr_avg", F.avg("yr_avg").over(rolling_window))
        .join(tables.movies, "movie_id")
        .select(
            "movie_id",
            "title",
            "yr",
            "yr_avg",
            F.col("total_ratings").alias("yr_count"),
            "rolling_3yr_avg",
        )
        .orderBy("movie_id", "yr")
    )


def weighted_movie_ranking(tables: Tables, prior_ratings: int = 500) -> DataFrame:
    """Rank every rated movie by Bayesian average, with a prior of ``prior_ratings`` ratings at the global mean.

    Movies with few ratings stay close to the global mean, so no minimum rating count is needed.
    """
    global_count = F.col("global_ratings")
    weighted_rating = rounded_ratio(
        F.col("tenths") * global_count + F.col("global_tenths") * prior_ratings,
        (F.col("total_ratings") + prior_ratings) * global_count * 10,
        places=6,
    )
    scored_df = ratings.with_global_totals(rated_movies(tables)).select(
        "movie_id",
        "title",
        "total_ratings",
        ratings.mean().alias("avg_rating"),
        weighted_rating.alias("weighted_rating"),
    )
    return rank_rows(
        scored_df,
        [F.desc("weighted_rating"), F.desc("total_ratings"), "movie_id"],
        "overall_rank",
    )


def top_rated_titles(tables: Tables, min_ratings: int = 200, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles by rounded mean rating, among those with at least ``min_ratings`` ratings.

    Movies that share a title, such as remakes, are aggregated together.
    """
    return (
        _aggregate_movies_by(tables, F.col("title"))
        .filter(F.col("total_ratings") >= min_ratings)
        .select("title", "total_ratings", "avg_rating")
        .orderBy(F.desc("avg_rating"), "title")
        .limit(k)
    )


def most_rated_titles(tables: Tables, k: int = 5) -> DataFrame:
    """Return the top ``k`` titles by rating count, as a quick sanity check after a load."""
    return (
        _aggregate_movies_by(tables, F.col("title"))
        .select(
            "title", F.col("total_ratings").alias("cnt"), ratings.mean().alias("avg_rt")
        )
        .orderBy(F.desc("cnt"), "title")
        .limit(k)
    )


def decade_ratings(tables: Tables) -> DataFrame:
    """Return the rated movie count, rating count and mean rating per release decade."""
    year = F.col("release_year")
    return (
        _aggregate_movies_by(tables, (year - year % 10).alias("decade"))
        .filter(F.col("decade").isNotNull())
        .select("decade", "movie_count", "total_ratings", "avg_rating")
        .orderBy("decade")
    )


def release_year_quality(
    tables: Tables, min_year: int = 1950, min_ratings: int = 1000
) -> DataFrame:
    """Return the rated movie count, rating count and mean rating per release year.

    Only years from ``min_year`` onwards with at least ``min_ratings`` ratings are included.
    """
    return (
        _aggregate_movies_by(tables, F.col("release_year"))
        .filter(
            (F.col("release_year") >= min_year)
            & (F.col("total_ratings") >= min_ratings)
        )
        .select("release_year", "movie_count", "total_ratings", "avg_rating")
        .orderBy("release_year")
    )


def _aggregate_movies_by(tables: Tables, group_key: Column) -> DataFrame:
    return (
        rated_movies(tables)
        .groupBy(group_key)
        .agg(F.count("*").alias("movie_count"), *ratings.rollup_aggregates())
        .withColumn("avg_rating", ratings.rounded_mean())
    )
