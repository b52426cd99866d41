"""Statistics estimated from a random sample of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions import ratings
from screentally.functions.genres import explode_genres
from screentally.operators.sampling import DEFAULT_SEED, sample_fraction
from screentally.tables import Tables


def genre_estimates(
    tables: Tables, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each genre's rating count and mean rating, with the standard error of the mean.

    Ratings are sampled by their deduplication key, so Spark can apply the sampling filter before the shuffle.
    """
    sampled_ratings = sample_fraction(
        tables.valid_ratings, ["user_id", "movie_id", "rating_date"], fraction, seed
    )
    movie_totals = sampled_ratings.groupBy("movie_id").agg(
        *ratings.totals(), ratings.squares()
    )
    sample_size = F.col("total_ratings")
    return (
        explode_genres(movie_totals.join(tables.genre_sets, "movie_id"))
        .groupBy("genre_name")
        .agg(*ratings.rollup_aggregates(), F.sum("squares").alias("squares"))
        .select(
            "genre_name",
            sample_size.alias("sampled_ratings"),
            F.round(sample_size / fraction).cast("bigint").alias("est_ratings"),
            ratings.mean().alias("est_avg_rating"),
            (ratings.sample_stddev() / F.sqrt(sample_size)).alias("std_error"),
        )
    )
