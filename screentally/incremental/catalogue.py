"""Stored movie and genre tables, updated incrementally from catalogue batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.cleaning.catalogue import explode_genres, parse_movies
from screentally.functions.genres import format_genres
from screentally.operators.ranking import top_per_group
from screentally.storage.keyed_table import KeyedTable
from screentally.storage.scratch import materialize, scratch_scope
from screentally.storage.versions import VersionedFolder


class CatalogueStore:
    """Versioned store that updates the ``movies`` and ``movie_genres`` tables atomically."""

    def __init__(self, folder: VersionedFolder):
        self.folder = folder
        self.movies = KeyedTable(folder, "movies", ["movie_id"])
        self.movie_genres = KeyedTable(folder, "movie_genres", ["movie_id"])

    def start(self, catalogue: DataFrame) -> None:
        """Run the initial load from the cleaned catalogue, unless the tables already exist."""
        if self.folder.latest() is None:
            original = F.struct(
                "title", "release_year", format_genres(F.col("genres")).alias("genres")
            )
            self._publish(
                catalogue.withColumns(
                    {
                        "updated_at": F.lit(None).cast("timestamp_ntz"),
                        "original": original,
                    }
                )
            )

    @scratch_scope()
    def upsert(self, updates: DataFrame) -> None:
        """Upsert movies by ``movie_id``, replacing all genres of each updated movie.

        The row with the latest ``delivered_at`` is used, with ties broken by the lowest ``line_no``. Rows that are no
        newer than the stored movie are ignored, so replaying a batch is a no-op.
        """
        valid_updates = updates.filter(F.col("movie_id").isNotNull())
        latest_updates = top_per_group(
            valid_updates, ["movie_id"], [F.desc("delivered_at"), "line_no"], 1
        )
        upserts = materialize(
            parse_movies(latest_updates)
            .join(
                self.movies.read().select("movie_id", "updated_at", "original"),
                "movie_id",
                "left",
            )
            .filter(
                F.col("updated_at").isNull()
                | (F.col("updated_at") < F.col("delivered_at"))
            )
            .withColumn("updated_at", F.col("delivered_at"))
        )
        if not upserts.isEmpty():
            self._publish(upserts)

    def read(self) -> DataFrame:
        """Return each movie with its pipe-delimited genres and its status.

        The status is 'new', 'changed' or 'same', relative to the initial load.
        """
        genres = (
            self.movie_genres.read()
            .groupBy("movie_id")
            .agg(format_genres(F.collect_list("genre_name")).alias("genres"))
        )
        original = F.col("original")
        status = (
            F.when(original.isNull(), "new")
            .when(original == F.struct("title", "release_year", "genres"), "same")
            .otherwise("changed")
        )
        return (
            self.movies.read()
            .join(genres, "movie_id", "left")
            .fillna({"genres": ""})
            .select(
                "movie_id",
                "title",
                "release_year",
                "genres",
                "updated_at",
                status.alias("status"),
            )
        )

    def _publish(self, upserts: DataFrame) -> None:
        with self.folder.draft() as draft:
            self.movies.upsert(
                draft,
                upserts.select(
                    "movie_id", "title", "release_year", "updated_at", "original"
                ),
            )
            self.movie_genres.upsert(draft, explode_genres(upserts), cleared=upserts)
