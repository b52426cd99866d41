"""Buffer early-arriving ratings until their movie appears in the catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.cleaning.activity import convert_ratings
from screentally.functions.times import timestamp_ntz_literal
from screentally.operators.dedup import deduplicate
from screentally.operators.frames import create_small_df
from screentally.operators.joins import join_lookup
from screentally.session import run_concurrently
from screentally.storage.versions import VersionedFolder

_DEDUP_KEY = ["user_id", "movie_id", "rating_date"]
_PENDING_SCHEMA = (
    "line_no bigint, user_id bigint, movie_id bigint, rating double, rating_date timestamp_ntz, "
    "delivered_at timestamp_ntz"
)


class PendingRatingStore:
    """Three tables committed atomically: ``known`` movies, ``waiting`` ratings and ``released`` ratings.

    Each version records the delivery it applied, so an interrupted run resumes and a replayed delivery is skipped.
    """

    def __init__(self, folder: VersionedFolder):
        self.folder = folder

    def start(self, movie_ids: DataFrame) -> None:
        """Initialise the tables with the dump's movies and no pending ratings, unless they already exist."""
        if self.folder.latest() is None:
            empty_df = create_small_df(
                self.folder.spark, [], f"{_PENDING_SCHEMA}, released_at timestamp_ntz"
            )
            self._publish(
                None,
                known=movie_ids.dropna(),
                waiting=empty_df.drop("released_at"),
                released=empty_df,
            )

    def apply(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Apply deliveries newer than the last one applied, in chronological order and movies before ratings."""
        last_applied = self.folder.current().notes["applied"]
        delivery_times = (
            movies.select("delivered_at")
            .union(ratings.select("delivered_at"))
            .distinct()
        )
        for (delivered_at,) in sorted(delivery_times.collect()):
            if last_applied is None or delivered_at > datetime.fromisoformat(
                last_applied
            ):
                in_delivery = F.col("delivered_at") == timestamp_ntz_literal(
                    delivered_at
                )
                self._apply_one(
                    delivered_at,
                    movies.filter(in_delivery),
                    ratings.filter(in_delivery),
                )

    def read(self) -> DataFrame:
        """Return all released and pending ratings. ``released_at`` is null for those still pending."""
        pending = self.folder.current().read("waiting")
        combined = self.folder.read_appended("released").unionByName(
            pending, allowMissingColumns=True
        )
        return combined.select(
            "line_no",
            "user_id",
            "movie_id",
            "rating",
            "rating_date",
            "delivered_at",
            "released_at",
        )

    def _apply_one(
        self, delivered_at: datetime, movies: DataFrame, ratings: DataFrame
    ) -> None:
        delivered_ids = movies.select("movie_id").dropna()
        pending = self.folder.current().read("waiting")
        known_ids = self.folder.read_appended("known").union(delivered_ids)
        # A redelivered rating is never buffered twice: either the original is still pending or its movie is known.
        unmatched = deduplicate(
            join_lookup(convert_ratings(ratings), known_ids, ["movie_id"], "anti"),
            _DEDUP_KEY,
        )
        self._publish(
            delivered_at,
            known=delivered_ids,
            waiting=join_lookup(
                pending, delivered_ids, ["movie_id"], "anti"
            ).unionByName(unmatched.join(pending, _DEDUP_KEY, "anti")),
            released=join_lookup(
                pending, delivered_ids, ["movie_id"], "semi"
            ).withColumn("released_at", timestamp_ntz_literal(delivered_at)),
        )

    def _publish(self, delivered_at: datetime | None, **tables: DataFrame) -> None:
        with self.folder.draft() as draft:
            draft.notes["applied"] = delivered_at and delivered_at.isoformat()
            run_concurrently(
                self.folder.spark, lambda name: draft.write(name, tables[name]), tables
            )
