"""Approximate distinct counts, quartiles and frequent items using Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.genres import has_genre
from screentally.model import KNOWN_GENRES
from screentally.reports.genres import ALL_YEARS
from screentally.tables import Tables

# 2^14 registers take 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 2_000


def reach_sketches(tables: Tables) -> DataFrame:
    """Compute the exact rating count and a HyperLogLog sketch of user ids per genre and year.

    Ratings are pre-aggregated to one row per user and year, then to one row per year with a sketch for each genre.
    Genres are exploded only at the end, so each task has few enough groups to avoid sort-based aggregation.
    """
    count_cols = [f"ratings_{index}" for index in range(len(KNOWN_GENRES))]
    user_year_counts = tables.ratings_with_genres.groupBy(
        "user_id", F.year("rating_date").alias("rating_year")
    ).agg(
        *(
            F.sum(has_genre(genre)).alias(count_col)
            for genre, count_col in zip(KNOWN_GENRES, count_cols, strict=True)
        )
    )
    genre_aggregates = (
        F.struct(
            F.lit(genre).alias("genre_name"),
            F.sum(count_col).alias("total_ratings"),
            F.hll_sketch_agg(
                F.when(F.col(count_col) > 0, F.col("user_id")), HLL_PRECISION
            ).alias("users"),
        )
        for genre, count_col in zip(KNOWN_GENRES, count_cols, strict=True)
    )
    return (
        user_year_counts.groupBy("rating_year")
        .agg(F.array(*genre_aggregates).alias("genres"))
        .select("rating_year", F.inline("genres"))
        .filter(F.col("total_ratings") > 0)
        .select("genre_name", "rating_year", "total_ratings", "users")
    )


def estimate_genre_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and year, and per genre across all years by merging the sketches."""
    all_years = sketches.groupBy(
        "genre_name", F.lit(ALL_YEARS).alias("rating_year")
    ).agg(
        F.sum("total_ratings").alias("total_ratings"),
        F.hll_union_agg("users").alias("users"),
    )
    return sketches.unionByName(all_years).select(
        "genre_name",
        "rating_year",
        "total_ratings",
        F.hll_sketch_estimate("users").alias("approx_users"),
    )


def relevance_quartiles(tables: Tables) -> DataFrame:
    """Compute approximate relevance quartiles per descriptor. Each is an observed score, not an interpolation."""
    quartiles = F.percentile_approx("relevance", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    quartile_cols = ("p25_relevance", "median_relevance", "p75_relevance")
    return tables.first_scores.groupBy("tag_id").agg(
        F.count("*").alias("scored_movies"),
        *(quartiles[index].alias(name) for index, name in enumerate(quartile_cols)),
    )


def frequent_tags(tables: Tables, share: float = 0.001) -> DataFrame:
    """Return every tag with at least ``share`` of all tag rows and none below half that, without shuffling by tag.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized to keep the
    error below ``share / 4``, so a threshold of ``0.75 * share`` satisfies both bounds.
    """
    max_tags = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    sketch = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(max_tags), F.lit(num_counters)
    )
    return (
        tables.tags.agg(sketch.alias("leaders"), F.count("*").alias("total_tags"))
        .select(F.inline("leaders").alias("tag", "approx_count"), "total_tags")
        .filter(F.col("approx_count") >= F.col("total_tags") * 0.75 * share)
    )
