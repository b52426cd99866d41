"""Query entry points that run the approximate queries on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentally.cleaning.transform import load_cleaned_tables
from screentally.estimates import sampled, sketches
from screentally.storage.versions import output_folder


def approx_genre_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a distinct-user sketch per genre and year to ``target``, and estimate reach from the stored sketches."""
    user_sketches = sketches.reach_sketches(load_cleaned_tables(spark, data_dir))
    return sketches.estimate_genre_reach(
        output_folder(spark, target).replace("reach_sketches", user_sketches)
    )


def approx_relevance_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate relevance quartiles of each descriptor."""
    return sketches.relevance_quartiles(load_cleaned_tables(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that account for roughly 0.1% or more of all tag rows."""
    return sketches.frequent_tags(load_cleaned_tables(spark, data_dir))


def sampled_genre_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate genre statistics from a 10% sample of the ratings."""
    return sampled.genre_estimates(load_cleaned_tables(spark, data_dir))
