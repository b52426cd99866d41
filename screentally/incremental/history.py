"""Type 2 slowly changing dimension (SCD2) that tracks every version of each movie."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentally.cleaning.catalogue import parse_movies
from screentally.functions.genres import format_genres
from screentally.functions.times import timestamp_ntz_literal
from screentally.operators.dedup import deduplicate
from screentally.storage.keyed_table import KeyedTable
from screentally.storage.scratch import materialize, scratch_scope
from screentally.storage.versions import VersionedFolder

_TRACKED_COLUMNS = ("title", "release_year", "genres")


class CatalogueHistory:
    """SCD2 table of movie versions, each valid over ``[valid_from, valid_to)``.

    A null ``valid_from`` marks a version from the initial dump, and a null ``valid_to`` marks the current version.
    """

    def __init__(self, folder: VersionedFolder):
        self.folder = folder
        self._table = KeyedTable(folder, "movie_versions", ["movie_id", "version_no"])

    def start(self, entries: DataFrame) -> None:
        """Store the cleaned entries of the dump as first versions, unless the history already exists."""
        if self.folder.latest() is None:
            null_ts = F.lit(None).cast("timestamp_ntz")
            scd_columns = {
                "version_no": F.lit(1),
                "valid_from": null_ts,
                "valid_to": null_ts,
            }
            self._publish(
                entries.withColumns(
                    {"genres": format_genres(F.col("genres")), **scd_columns}
                )
            )

    @scratch_scope()
    def apply(self, deliveries: DataFrame) -> None:
        """Close superseded versions and insert their replacements, writing only the changed rows.

        Each delivery is deduplicated to the first line per movie. Records that are unchanged, or no newer than the
        current version, are ignored, so replaying a delivery is idempotent.
        """
        updates = materialize(
            parse_movies(
                deduplicate(
                    deliveries.filter(F.col("movie_id").isNotNull()),
                    ["movie_id", "delivered_at"],
                )
            )
            .withColumn("genres", format_genres(F.col("genres")))
            .select(
                "movie_id", *_TRACKED_COLUMNS, F.col("delivered_at").alias("valid_from")
            )
        )
        current = (
            self.read()
            .filter(F.col("valid_to").isNull())
            .join(updates, "movie_id", "semi")
        )
        # Each window partition holds one row per delivery, plus one for the movie's current version.
        by_movie = Window.partitionBy("movie_id")
        is_stored = F.col("version_no").isNotNull()
        by_time = by_movie.orderBy("valid_from")
        tracked_values = F.struct(*_TRACKED_COLUMNS)
        version_no = (
            F.coalesce(F.max("version_no").over(by_movie), F.lit(1))
            + F.row_number().over(by_time)
            - 1
        )
        changes = materialize(
            current.unionByName(updates, allowMissingColumns=True)
            .withColumn(
                "since", F.max(F.when(is_stored, F.col("valid_from"))).over(by_movie)
            )
            .filter(
                is_stored
                | F.col("since").isNull()
                | (F.col("valid_from") > F.col("since"))
            )
            .withColumn(
                "differs",
                ~tracked_values.eqNullSafe(F.lag(tracked_values).over(by_time)),
            )
            .filter("differs")
            .withColumns(
                {
                    "is_new": ~is_stored,
                    "version_no": version_no,
                    "valid_to": F.lead("valid_from").over(by_time),
                }
            )
            .filter(F.col("is_new") | F.col("valid_to").isNotNull())
        )
        if not changes.isEmpty():
            self._publish(changes)

    def read(self) -> DataFrame:
        """Return all versions of every movie."""
        return self._table.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the catalogue at ``timestamp``."""
        as_of_ts = timestamp_ntz_literal(timestamp)
        has_started = F.coalesce("valid_from", as_of_ts) <= as_of_ts
        has_ended = F.col("valid_to") <= as_of_ts
        return self.read().filter(has_started & ~F.coalesce(has_ended, F.lit(False)))

    def _publish(self, versions: DataFrame) -> None:
        with self.folder.draft() as draft:
            self._table.upsert(
                draft,
                versions.select(
                    "movie_id",
                    "version_no",
                    *_TRACKED_COLUMNS,
                    "valid_from",
                    "valid_to",
                ),
            )
