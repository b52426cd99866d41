"""Erase user accounts from the stored ratings and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions import ratings
from screentally.operators.joins import LookupJoin, join_lookup
from screentally.session import run_concurrently
from screentally.storage.scratch import materialize, scratch_scope
from screentally.storage.versions import VersionedFolder
from screentally.tables import Tables

_ACTIVITY_TABLES = ("ratings", "tags")


class ActivityStore:
    """Versioned store that updates the ``ratings``, ``tags`` and per-movie ``summary`` tables atomically.

    An erasure publishes a new version without the users' rows. Earlier versions still contain those rows and must be
    expired to complete the erasure.
    """

    def __init__(self, folder: VersionedFolder):
        self.folder = folder

    def start(self, tables: Tables) -> None:
        """Run the initial load of the cleaned ratings, tags and their summary, unless the tables already exist."""
        if self.folder.latest() is None:
            with self.folder.draft() as draft:
                activity = run_concurrently(
                    self.folder.spark,
                    lambda name: draft.write(name, tables[name]),
                    _ACTIVITY_TABLES,
                )
                draft.write(
                    "summary",
                    _build_movie_summary(
                        tables.movies.select("movie_id", "title", "release_year"),
                        activity,
                    ),
                )

    @scratch_scope()
    def erase(self, users: DataFrame) -> DataFrame:
        """Delete all rows for any number of ``user_id`` values. Null, duplicate and unknown ids are ignored.

        The summary is recomputed only for affected movies. Returns each movie's deleted row counts and its updated
        summary statistics.
        """
        snapshot, users = self.folder.current(), materialize(
            users.select("user_id").dropna().distinct()
        )
        user_joins = {
            name: LookupJoin(snapshot.read(name), ["user_id"])
            for name in _ACTIVITY_TABLES
        }
        with self.folder.draft() as draft:
            retained = {
                name: draft.write(name, user_join.join(users, "anti"))
                for name, user_join in user_joins.items()
            }
            erased_rating_counts, erased_tag_counts = (
                user_join.join(users, "semi")
                .groupBy("movie_id")
                .agg(F.count("*").alias(f"erased_{name}"))
                for name, user_join in user_joins.items()
            )
            erased_counts = draft.write(
                "erased",
                erased_rating_counts.join(erased_tag_counts, "movie_id", "full"),
            )
            summary = snapshot.read("summary")
            recomputed = _build_movie_summary(
                summary.join(erased_counts, "movie_id", "semi").select(
                    "movie_id", "title", "release_year"
                ),
                {
                    name: join_lookup(df, erased_counts, ["movie_id"], "semi")
                    for name, df in retained.items()
                },
            )
            summary = draft.write(
                "summary",
                summary.join(erased_counts, "movie_id", "anti").unionByName(recomputed),
            )
        erased_cols = (
            F.coalesce(f"erased_{name}", F.lit(0)).alias(f"erased_{name}")
            for name in _ACTIVITY_TABLES
        )
        return summary.join(erased_counts, "movie_id", "left").select(
            "movie_id", *erased_cols, *summary.columns[3:]
        )


def _build_movie_summary(
    movies: DataFrame, activity: dict[str, DataFrame]
) -> DataFrame:
    rating_stats = (
        activity["ratings"]
        .groupBy("movie_id")
        .agg(*ratings.totals(), *ratings.min_max_aggregates())
    )
    tag_counts = activity["tags"].groupBy("movie_id").count()
    return (
        movies.join(rating_stats, "movie_id", "left")
        .join(tag_counts, "movie_id", "left")
        .select(
            *movies.columns,
            F.coalesce("total_ratings", F.lit(0)).alias("rating_count"),
            F.coalesce("count", F.lit(0)).alias("tag_count"),
            ratings.mean().alias("avg_rating"),
            "min_rating",
            "max_rating",
        )
    )
