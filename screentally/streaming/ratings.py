"""Streaming jobs that ingest rating deliveries and store the individual ratings."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.cleaning.activity import convert_ratings, has_rating_key
from screentally.model import RATING_KEY
from screentally.operators.joins import join_lookup
from screentally.sources.raw_tables import delivery_schema
from screentally.storage.keyed_table import LatestRowTable
from screentally.storage.versions import DraftVersion, VersionedFolder
from screentally.streaming.job import StreamJob, deduplicate_stream, read_input_stream

ALLOWED_LATENESS = timedelta(days=14)


def is_late() -> Column:
    """Return a predicate for ratings delivered more than ``ALLOWED_LATENESS`` after their event time.

    Unlike a watermark, this depends only on the row itself and not on the other rows in the batch.
    """
    return F.col("delivered_at") > F.col("rating_date") + F.lit(ALLOWED_LATENESS)


class RatingStream(StreamJob):
    """Base class for jobs that clean and process ratings arriving as Parquet in ``input_dir``, in whole deliveries.

    ``read_movies`` returns one row per known ``movie_id``; any additional columns are joined onto the ratings.
    It is called for every micro-batch, so a running job picks up movies delivered after it started.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        input_dir: str,
        read_movies: Callable[[], DataFrame],
    ):
        super().__init__(folder)
        self.inbox = input_dir
        self._read_movies = read_movies

    @abstractmethod
    def take_in(self, ratings_df: DataFrame, draft: DraftVersion) -> None:
        """Process a batch of new, cleaned ratings and write the changes to ``draft``."""

    def arrivals(self) -> DataFrame:
        raw_df = read_input_stream(self.spark, self.inbox, delivery_schema("ratings"))
        return deduplicate_stream(
            raw_df.filter(has_rating_key()), RATING_KEY, ["delivered_at", "line_no"]
        )

    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        self.take_in(
            convert_ratings(join_lookup(batch_df, self._read_movies(), ["movie_id"])),
            draft,
        )


class IngestRatings(RatingStream):
    """Appends every cleaned rating to a table."""

    def take_in(self, ratings_df: DataFrame, draft: DraftVersion) -> None:
        draft.write("ratings", ratings_df)

    def result(self) -> DataFrame:
        return self.folder.read_appended("ratings")


class CurrentRatings(RatingStream):
    """Maintains the latest rating per user and movie. Only a strictly later rating replaces the stored one."""

    KEY = ["user_id", "movie_id"]

    @property
    def _table(self) -> LatestRowTable:
        return LatestRowTable(self.folder, "current_ratings", self.KEY, "rating_date")

    def seed(self, cleaned_df: DataFrame) -> None:
        """Initialize the table from the cleaned dump, unless it already exists."""
        if self.folder.latest() is None:
            with self.folder.draft() as draft:
                self.take_in(
                    cleaned_df.withColumn(
                        "delivered_at", F.lit(None).cast("timestamp_ntz")
                    ),
                    draft,
                )

    def take_in(self, ratings_df: DataFrame, draft: DraftVersion) -> None:
        latest_df = ratings_df.groupBy(*self.KEY).agg(
            F.max_by("rating", "rating_date").alias("rating"),
            F.max("rating_date").alias("rating_date"),
            F.max_by("delivered_at", "rating_date").alias("delivered_at"),
        )
        self._table.upsert(draft, latest_df)

    def result(self) -> DataFrame:
        return self._table.read()
