"""A stream-stream interval join of tags to ratings by the same user for the same movie."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.cleaning.activity import convert_ratings, convert_tags, has_rating_key
from screentally.model import RATING_KEY, SOURCE_FILES, TAG_KEY
from screentally.operators.bitmaps import prefilter_by_key
from screentally.operators.dedup import deduplicate_unseen
from screentally.operators.joins import join_lookup
from screentally.storage.history_table import HistoryTable
from screentally.storage.versions import DraftVersion, VersionedFolder
from screentally.streaming.job import StreamJob, read_input_stream

MAX_SECONDS_APART = 3_600

_PAIR_KEY = ["user_id", "movie_id"]
_TIME_BUCKET_KEY = [*_PAIR_KEY, "slot"]


class TagRatingMatches(StreamJob):
    """Appends each matching tag-rating pair exactly once, in the batch where the second of the two arrives.

    Lateness is unbounded, so both sides must be retained indefinitely. That is the entire dump, far too large for
    Spark's state store, so first occurrences are stored in history tables, used for both deduplication and the join.

    The join key includes a two-hour time bucket (``slot``), and each tag probes the two buckets that its interval
    overlaps. This spreads a long history for one user and movie across tasks and avoids an all-pairs comparison. A
    batch reads only the periods it affects and shuffles no stored rows outside its own buckets. Few ratings have a
    tag, so a prefilter drops most of them before the join's shuffle.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        tag_input_dir: str,
        rating_input_dir: str,
        read_movie_ids: Callable[[], DataFrame],
    ):
        super().__init__(folder)
        self._inboxes = {"tags": tag_input_dir, "ratings": rating_input_dir}
        self._read_movie_ids = read_movie_ids
        bucket_start = F.col("slot") * (2 * MAX_SECONDS_APART)
        self._tags, self._ratings = (
            HistoryTable(folder, name, _TIME_BUCKET_KEY, bucket_start)
            for name in self._inboxes
        )

    def arrivals(self) -> DataFrame:
        tags, ratings = (
            read_input_stream(self.spark, path, SOURCE_FILES[name].schema)
            for name, path in self._inboxes.items()
        )
        events = tags.filter(F.col("tag").isNotNull()).unionByName(
            ratings, allowMissingColumns=True
        )
        return events.filter(has_rating_key())

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        movie_ids = self._read_movie_ids()
        batch_tags = batch.filter(F.col("tag").isNotNull()).drop("rating")
        batch_ratings = batch.filter(F.col("tag").isNull()).drop("tag")

        if self.folder.latest() is None:
            stored_tags = _with_time_bucket(batch_tags).limit(0)
            stored_ratings = _with_time_bucket(batch_ratings).limit(0)
        else:
            stored_tags = self._tags.find(
                _time_buckets_to_search(batch_tags, batch_ratings), sift=True
            )
            stored_ratings = self._ratings.find(
                _time_buckets_to_search(batch_ratings, batch_tags).distinct()
            )

        new_tags = deduplicate_unseen(
            batch_tags, stored_tags, TAG_KEY, movie_ids, "movie_id"
        )
        new_ratings = deduplicate_unseen(
            batch_ratings, stored_ratings, RATING_KEY, movie_ids, "movie_id"
        )
        tags = self._tags.append(draft, _with_time_bucket(new_tags))
        ratings = self._ratings.append(draft, _with_time_bucket(new_ratings))

        all_tags = stored_tags.unionByName(tags)
        new_rating_matches = _join_tags_to_ratings(
            all_tags, prefilter_by_key(ratings, all_tags, _PAIR_KEY)
        )
        stored_rating_matches = _join_tags_to_ratings(
            prefilter_by_key(tags, stored_ratings, _PAIR_KEY), stored_ratings
        )
        draft.write("matches", new_rating_matches.union(stored_rating_matches))

    def result(self) -> DataFrame:
        return self.folder.read_appended("matches")


def _time_bucket(offset_seconds: int) -> Column:
    return F.floor((F.col("epoch_s") + offset_seconds) / (2 * MAX_SECONDS_APART))


def _with_time_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("slot", _time_bucket(0))


def _time_buckets_to_search(same_side: DataFrame, other_side: DataFrame) -> DataFrame:
    """Return history lookup keys: each event's own bucket for duplicates, its two overlapping buckets for matches."""
    dedup_buckets = _with_time_bucket(same_side)
    join_buckets = _explode_time_buckets(other_side)
    return dedup_buckets.select(*_TIME_BUCKET_KEY).union(
        join_buckets.select(*_TIME_BUCKET_KEY)
    )


def _explode_time_buckets(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "slot",
        F.explode(
            F.array(_time_bucket(-MAX_SECONDS_APART), _time_bucket(MAX_SECONDS_APART))
        ),
    )


def _join_tags_to_ratings(raw_tags: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Clean and join both sides. A bucket has at most one rating per second, but may have any number of tags."""
    tags = convert_tags(_explode_time_buckets(raw_tags)).withColumnRenamed(
        "line_no", "tag_line_no"
    )
    ratings = convert_ratings(raw_ratings).withColumnRenamed(
        "line_no", "rating_line_no"
    )
    return (
        join_lookup(tags, ratings, _TIME_BUCKET_KEY)
        .withColumn(
            "seconds_after", (F.col("tag_date") - F.col("rating_date")).cast("bigint")
        )
        .filter(F.abs("seconds_after") <= MAX_SECONDS_APART)
        .select(
            "tag_line_no",
            "rating_line_no",
            "user_id",
            "movie_id",
            "tag",
            "rating",
            "seconds_after",
        )
    )
