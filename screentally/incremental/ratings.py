"""Append-only ratings table, loaded one delivery at a time, with an incrementally maintained per-movie summary."""

from __future__ import annotations

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.cleaning.activity import convert_ratings, is_valid_rating
from screentally.functions import ratings
from screentally.functions.times import to_epoch_seconds, timestamp_ntz_literal
from screentally.operators.frames import create_small_df
from screentally.operators.joins import join_lookup
from screentally.operators.ranking import top_per_group
from screentally.operators.tasks import bounded_partition_sizes
from screentally.sources.raw_tables import RawTables, read_deliveries
from screentally.storage.history_table import HistoryTable
from screentally.storage.scratch import materialize, scratch_scope
from screentally.storage.versions import VersionedFolder

_DEDUP_KEY = ["user_id", "movie_id", "rating_date"]
_REPORT_SCHEMA = "delivered_at timestamp_ntz, received bigint, invalid bigint, duplicates bigint, inserted bigint, table_rows bigint"


def read_known_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``movie_id, known_since`` for every movie, using ``datetime.min`` for movies in the initial dump."""
    initial_movies = RawTables(spark, data_dir)["movies"].select(
        "movie_id", timestamp_ntz_literal(datetime.min).alias("delivered_at")
    )
    return (
        initial_movies.unionByName(
            read_deliveries(spark, data_dir, "movies").select(
                "movie_id", "delivered_at"
            )
        )
        .dropna()
        .groupBy("movie_id")
        .agg(F.min("delivered_at").alias("known_since"))
    )


class RatingStore:
    """An append-only table of cleaned ratings. ``delivered_at`` is null for ratings from the initial dump."""

    def __init__(self, folder: VersionedFolder):
        self.folder = folder
        self._table = HistoryTable(
            folder, "ratings", _DEDUP_KEY, to_epoch_seconds(F.col("rating_date"))
        )

    def start(self, cleaned_ratings: DataFrame) -> None:
        """Store the cleaned dump, unless the table already exists."""
        if self.folder.latest() is None:
            self._append(
                cleaned_ratings.withColumn(
                    "delivered_at", F.lit(None).cast("timestamp_ntz")
                )
            )

    def read(self) -> DataFrame:
        stored = self._table.read()
        if stored is None:
            raise FileNotFoundError(f"no ratings are stored in {self.folder.root.uri}")
        return stored

    @scratch_scope()
    def merge(self, deliveries: DataFrame, movies: DataFrame) -> DataFrame:
        """Append each delivery's valid, new ratings, oldest delivery first, and return its row counts by outcome.

        ``movies`` comes from :func:`read_known_movies`. Each delivery is committed separately, but the stored table
        is scanned for duplicates only once, pruned to the periods that contain the incoming rating dates.
        """
        is_known_movie = F.coalesce(
            F.col("known_since") <= F.col("delivered_at"), F.lit(False)
        )
        with bounded_partition_sizes(deliveries, movies):
            joined = join_lookup(deliveries, movies, ["movie_id"], "left")
            validated = joined.withColumn("valid", is_valid_rating() & is_known_movie)
            new_ratings = self._not_yet_stored(
                convert_ratings(validated.filter("valid").select(*deliveries.columns))
            )
            delivery_counts = (
                validated.groupBy("delivered_at")
                .agg(F.count("*"), F.count_if("valid"))
                .collect()
            )

        inserted_counts = dict(new_ratings.groupBy("delivered_at").count().collect())
        report = []
        for delivered_at, received, valid in sorted(delivery_counts):
            if inserted := inserted_counts.get(delivered_at, 0):
                self._append(
                    new_ratings.filter(
                        F.col("delivered_at") == timestamp_ntz_literal(delivered_at)
                    )
                )
            report.append(
                (
                    delivered_at,
                    received,
                    received - valid,
                    valid - inserted,
                    inserted,
                    self._table.size(),
                )
            )
        return create_small_df(self.folder.spark, report, _REPORT_SCHEMA)

    def update_summary(self) -> MovieSummary:
        """Incrementally update and return the per-movie summary stored alongside the ratings."""
        summary = MovieSummary(
            VersionedFolder(self.folder.spark, (self.folder.root / "movie_summary").uri)
        )
        summary.catch_up(self)
        return summary

    def _not_yet_stored(self, valid_ratings: DataFrame) -> DataFrame:
        deduplicated = materialize(
            top_per_group(
                valid_ratings, _DEDUP_KEY, ["delivered_at", "line_no"], 1
            ).drop("rank")
        )
        new_ratings = deduplicated.join(
            self._table.find(deduplicated), _DEDUP_KEY, "anti"
        ).select(*valid_ratings.columns)
        return materialize(new_ratings.sortWithinPartitions("delivered_at"))

    def _append(self, df: DataFrame) -> None:
        with self.folder.draft() as draft:
            self._table.append(draft, df)


class MovieSummary:
    """Stored per-movie rating aggregates. Each version records the last :class:`RatingStore` version it includes."""

    def __init__(self, folder: VersionedFolder):
        self.folder = folder

    def catch_up(self, store: RatingStore) -> None:
        """Merge all unprocessed versions of ``store`` into the summary, reading each rating only once."""
        latest = self.folder.latest()
        summary, last_processed = (
            (latest.read("summary"), latest.notes["covers_version"])
            if latest
            else (None, 0)
        )
        pending = takewhile(
            lambda version: version.number > last_processed, store.folder.history()
        )
        for version in reversed(list(pending)):
            increment = version.read("ratings").select(
                "movie_id",
                F.lit(1).alias("total_ratings"),
                ratings.rating_in_tenths().alias("tenths"),
                F.col("delivered_at").isNotNull().cast("int").alias("added_ratings"),
                F.col("rating").alias("min_rating"),
                F.col("rating").alias("max_rating"),
            )
            with self.folder.draft() as draft:
                draft.notes["covers_version"] = version.number
                summary = draft.write(
                    "summary",
                    _merge_summaries(
                        increment if summary is None else summary.unionByName(increment)
                    ),
                )

    def read(self, movies: DataFrame) -> DataFrame:
        """Return rating statistics for all ``movies``. Unrated movies have zero counts and a null mean."""
        summary = self.folder.current().read("summary")
        return movies.join(summary, "movie_id", "left").select(
            "movie_id",
            F.coalesce("total_ratings", F.lit(0)).alias("rating_count"),
            F.coalesce("added_ratings", F.lit(0)).alias("added_ratings"),
            ratings.mean().alias("avg_rating"),
            "min_rating",
            "max_rating",
        )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("movie_id").agg(
        *ratings.rollup_aggregates(),
        F.sum("added_ratings").alias("added_ratings"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )
