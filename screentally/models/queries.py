"""Entry points that run the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentally.cleaning.transform import load_cleaned_tables
from screentally.models import (
    clusters,
    descriptor_prediction,
    effects,
    genre_prediction,
    related,
)
from screentally.operators.frames import create_small_df
from screentally.storage.scratch import materialize_result
from screentally.storage.versions import output_folder


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by fan overlap, requiring at least 20 shared fans."""
    return related.co_liked_movies(load_cleaned_tables(spark, data_dir))


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored movie's ten approximate nearest neighbours by descriptor profile."""
    return related.similar_movies(load_cleaned_tables(spark, data_dir))


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of movie ids that refer to the same film."""
    return related.duplicate_movie_groups(load_cleaned_tables(spark, data_dir))


def user_movie_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating adjusted for user bias, and each user's adjusted for movie bias."""
    return effects.fit_effects(load_cleaned_tables(spark, data_dir))


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the scored movies into ten clusters by descriptor profile."""
    return clusters.cluster_movies(load_cleaned_tables(spark, data_dir))


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genre probabilities for scored movies without genres, and for a 20% holdout of the labelled ones."""
    return genre_prediction.predict_genres(load_cleaned_tables(spark, data_dir))


def predict_descriptor_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict descriptor scores for unscored movies and a 20% holdout of the rest; write the former to ``target``."""
    tables = load_cleaned_tables(spark, data_dir)
    predictions_df = materialize_result(
        spark, lambda: descriptor_prediction.predict_descriptor_scores(tables)
    )
    unscored_df = predictions_df.filter(~predictions_df.is_scored).select(
        "movie_id", "tag_id", "prediction"
    )
    output_folder(spark, target).replace("predicted_scores", unscored_df)
    return predictions_df.drop("is_scored")
