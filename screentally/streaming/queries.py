"""Entry points that set up each streaming job with a data folder's catalogue and backfill it from its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentally.cleaning.transform import load_cleaned_tables
from screentally.sources.raw_tables import read_deliveries
from screentally.storage.versions import output_folder
from screentally.streaming.backfill import backfill
from screentally.streaming.deliveries import open_rating_stream
from screentally.streaming.tag_matches import TagRatingMatches


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each cleaned rating from the deliveries exactly once and return the resulting table."""
    return _backfill_ratings("ingest", spark, data_dir, target)


def stream_current_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the dump and return the latest rating per user and movie."""
    return _backfill_ratings("current", spark, data_dir, target)


def stream_genre_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return running per-genre aggregates of the delivered ratings, for movies in the dump."""
    return _backfill_ratings("genres", spark, data_dir, target)


def stream_daily_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count delivered ratings by event date, with a separate count for those over 14 days late."""
    return _backfill_ratings("daily", spark, data_dir, target)


def stream_trending_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top ten movies by rating count in each one-week sliding window."""
    return _backfill_ratings("trending", spark, data_dir, target)


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each user's delivered ratings, starting a new session after a gap of over 30 minutes."""
    return _backfill_ratings("sessions", spark, data_dir, target)


def stream_tag_rating_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the dump as two streams and join each tag to ratings for the same user and movie within an hour."""
    tables = load_cleaned_tables(spark, data_dir)
    folder = output_folder(spark, target)
    tag_input_dir = (folder.root / "tag-inbox").uri
    rating_input_dir = (folder.root / "inbox").uri
    job = TagRatingMatches(
        folder, tag_input_dir, rating_input_dir, lambda: tables.movie_ids
    )
    return backfill(
        job,
        {tag_input_dir: tables.raw["tags"], rating_input_dir: tables.raw["ratings"]},
        "line_no",
    )


def _backfill_ratings(
    name: str, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    folder = output_folder(spark, target)
    job = open_rating_stream(name, folder, (folder.root / "inbox").uri, data_dir)
    return backfill(
        job, {job.inbox: read_deliveries(spark, data_dir, "ratings")}, "delivered_at"
    )
