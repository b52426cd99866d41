"""The transform stage: build the eight cleaned tables from the six raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.cleaning import activity, catalogue, genome
from screentally.functions.genres import encode_genre_bitmask
from screentally.functions.times import to_epoch_seconds
from screentally.sources.raw_tables import RawTables
from screentally.storage.scratch import materialize
from screentally.tables import Tables


class CleanedTables(Tables):
    """Cleaned tables defined lazily over the raw tables, so a report computes only the ones it uses."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @cached_property
    def entries(self) -> DataFrame:
        """One row per movie, with its genres as an array."""
        return catalogue.build_movie_catalogue(self.raw["movies"])

    @cached_property
    def movie_ids(self) -> DataFrame:
        """Movie ids for semi joins. Cleaning keeps every id, so the raw ids are used to avoid a dedup shuffle."""
        return self.raw["movies"].select("movie_id")

    @cached_property
    def movies(self) -> DataFrame:
        return self.entries.select("movie_id", "line_no", "title", "release_year")

    @cached_property
    def genres(self) -> DataFrame:
        return catalogue.build_genres(self.entries)

    @cached_property
    def movie_genres(self) -> DataFrame:
        return catalogue.build_movie_genres(self.entries, self.genres)

    @cached_property
    def links(self) -> DataFrame:
        return catalogue.clean_links(self.raw["links"], self.movie_ids)

    @cached_property
    def genome_tags(self) -> DataFrame:
        return genome.clean_genome_tags(self.raw["genome_tags"])

    @cached_property
    def genome_scores(self) -> DataFrame:
        return genome.clean_genome_scores(
            self.raw["genome_scores"], self.movie_ids, self.genome_tags.select("tag_id")
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return activity.clean_ratings(self.raw["ratings"], self.movie_ids)

    @cached_property
    def tags(self) -> DataFrame:
        return activity.clean_tags(self.raw["tags"], self.movie_ids)

    @cached_property
    def valid_ratings(self) -> DataFrame:
        return activity.deduplicate_and_clean_ratings(self.raw["ratings"])

    @cached_property
    def genre_sets(self) -> DataFrame:
        return self.entries.select(
            "movie_id", encode_genre_bitmask(F.col("genres")).alias("genre_bits")
        )

    @cached_property
    def ratings_with_genres(self) -> DataFrame:
        return activity.clean_ratings(self.raw["ratings"], self.genre_sets)

    @cached_property
    def first_scores(self) -> DataFrame:
        return genome.first_scores(
            self.raw["genome_scores"], self.movie_ids, self.genome_tags.select("tag_id")
        )

    def ratings_since(self, start: Column) -> DataFrame:
        # The timestamp is part of the deduplication key, so it is safe to filter on it before deduplicating.
        recent_ratings = self.raw["ratings"].filter(
            F.col("epoch_s") >= to_epoch_seconds(start)
        )
        return activity.clean_ratings(recent_ratings, self.movie_ids).filter(
            F.col("rating_date") >= start
        )

    def with_saved_catalogue(self) -> CleanedTables:
        """Return a copy with the catalogue materialized, for jobs that use every table.

        Seven tables depend on the catalogue, so this avoids recomputing it for each one.
        """
        tables = CleanedTables(self.raw)
        tables.entries = materialize(self.entries)
        tables.genres = materialize(tables.genres)
        tables.movie_ids = tables.entries.select("movie_id")
        return tables


def load_cleaned_tables(spark: SparkSession, data_dir: str) -> CleanedTables:
    """Return the cleaned tables for a data directory."""
    return CleanedTables(RawTables(spark, data_dir))
