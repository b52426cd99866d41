"""Incremental jobs over a data directory. Rerunning a job with the same ``target`` resumes from its stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentally.cleaning.transform import load_cleaned_tables
from screentally.incremental.catalogue import CatalogueStore
from screentally.incremental.erasure import ActivityStore
from screentally.incremental.history import CatalogueHistory
from screentally.incremental.ratings import RatingStore, read_known_movies
from screentally.incremental.waiting import PendingRatingStore
from screentally.sources.raw_tables import read_deliveries
from screentally.storage.versions import output_folder


def merge_weekly_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the rating deliveries into the stored dump and return per-delivery row counts by outcome."""
    store = RatingStore(output_folder(spark, target))
    store.start(load_cleaned_tables(spark, data_dir).ratings)
    return store.merge(
        read_deliveries(spark, data_dir, "ratings"), read_known_movies(spark, data_dir)
    )


def incremental_movie_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the rating deliveries and incrementally update the stored per-movie summary from the new ratings."""
    ratings_folder = output_folder(spark, target)
    merge_weekly_ratings(spark, data_dir, ratings_folder.root.uri)
    return (
        RatingStore(ratings_folder)
        .update_summary()
        .read(read_known_movies(spark, data_dir))
    )


def upsert_movie_catalogue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the catalogue deliveries into the stored movies and genres, and return the resulting catalogue."""
    catalogue = CatalogueStore(output_folder(spark, target))
    catalogue.start(load_cleaned_tables(spark, data_dir).entries)
    catalogue.upsert(read_deliveries(spark, data_dir, "movies"))
    return catalogue.read()


def movie_catalogue_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the catalogue deliveries to the SCD2 history and return every movie version with its validity period."""
    history = CatalogueHistory(output_folder(spark, target))
    history.start(load_cleaned_tables(spark, data_dir).entries)
    history.apply(read_deliveries(spark, data_dir, "movies"))
    return history.read()


def release_waiting_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Buffer ratings that are delivered before their movie, and return them with their release timestamps."""
    store = PendingRatingStore(output_folder(spark, target))
    store.start(load_cleaned_tables(spark, data_dir).movie_ids)
    store.apply(
        read_deliveries(spark, data_dir, "movies"),
        read_deliveries(spark, data_dir, "ratings"),
    )
    return store.read()
