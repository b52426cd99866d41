"""A streaming job that sessionizes each user's ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentally.functions.ratings import rounded_mean, rollup_aggregates, totals
from screentally.functions.times import to_epoch_seconds
from screentally.operators.joins import join_lookup
from screentally.storage.keyed_table import KeyedTable
from screentally.storage.versions import DraftVersion
from screentally.streaming.ratings import RatingStream, is_late

# Maximum inactivity gap within a session.
MAX_GAP = timedelta(minutes=30)


class RatingSessions(RatingStream):
    """Maintains a sessions table, excluding late ratings. A new rating may extend a stored session or merge two.

    Spark's ``session_window`` is not used: it emits a session only after the watermark has passed it, and it sends
    all ratings of a high-volume user to one task. Instead, ratings are pre-aggregated per user and 30-minute bucket.
    """

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder, "sessions", ["user_id", "session_start"])

    def take_in(self, ratings: DataFrame, draft: DraftVersion) -> None:
        time_bucket = F.floor(
            to_epoch_seconds(F.col("rating_date")) / MAX_GAP.total_seconds()
        )
        partial_sessions = (
            ratings.filter(~is_late())
            .groupBy("user_id", time_bucket.alias("slot"))
            .agg(*_span("rating_date", "rating_date"), *totals())
            .drop("slot")
        )
        stored_sessions = self._table.read()
        if stored_sessions is None:
            self._table.upsert(draft, _merge_sessions(partial_sessions))
        else:
            mergeable = _find_mergeable_sessions(stored_sessions, partial_sessions)
            self._table.upsert(
                draft,
                _merge_sessions(partial_sessions.unionByName(mergeable)),
                cleared=mergeable,
            )

    def result(self) -> DataFrame:
        return self._table.read().select(
            "user_id",
            "session_start",
            "session_end",
            F.col("total_ratings").alias("ratings_count"),
            rounded_mean().alias("avg_rating"),
        )


def _span(
    start_col: str = "session_start", end_col: str = "session_end"
) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]


def _find_mergeable_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return stored sessions that could merge with the new ones. The first filter lets the scan skip old files."""
    gap = F.lit(MAX_GAP)
    user_bounds = partial_sessions.groupBy("user_id").agg(
        (F.min("session_start") - gap).alias("earliest"),
        (F.max("session_end") + gap).alias("latest"),
    )
    recent_sessions = stored_sessions.filter(
        F.col("session_end") >= user_bounds.agg(F.min("earliest")).scalar()
    )
    return (
        join_lookup(recent_sessions, user_bounds, ["user_id"])
        .filter(
            (F.col("session_end") >= F.col("earliest"))
            & (F.col("session_start") <= F.col("latest"))
        )
        .select(*stored_sessions.columns)
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``MAX_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", F.col("session_start") > max_previous_end + F.lit(MAX_GAP)
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(*_span(), *rollup_aggregates())
        .drop("session")
    )
