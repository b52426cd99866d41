"""Create streaming jobs for rating deliveries, using the movie catalogue from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from screentally.cleaning.transform import load_cleaned_tables
from screentally.incremental.ratings import read_known_movies
from screentally.storage.versions import VersionedFolder
from screentally.streaming.ratings import CurrentRatings, IngestRatings, RatingStream
from screentally.streaming.sessions import RatingSessions
from screentally.streaming.summaries import DailyVolume, GenreSummary, TrendingMovies

RATING_STREAMS = {
    "ingest": IngestRatings,
    "current": CurrentRatings,
    "genres": GenreSummary,
    "daily": DailyVolume,
    "trending": TrendingMovies,
    "sessions": RatingSessions,
}


def open_rating_stream(
    name: str, folder: VersionedFolder, input_dir: str, data_dir: str
) -> RatingStream:
    """Create the named ``RATING_STREAMS`` job on ``input_dir``, with its movie lookup and any seed data it needs."""
    job_class = RATING_STREAMS[name]
    spark = folder.spark

    def read_movies() -> DataFrame:
        if job_class is GenreSummary:
            return load_cleaned_tables(spark, data_dir).genre_sets
        return read_known_movies(spark, data_dir).select("movie_id")

    job = job_class(folder, input_dir, read_movies)
    if isinstance(job, CurrentRatings):
        job.seed(load_cleaned_tables(spark, data_dir).ratings)
    return job
