"""A container for the eight related tables, used as the input to audits, reports and models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.genres import genre_bit
from screentally.functions.ratings import min_max_aggregates, squares, totals
from screentally.model import TABLES
from screentally.operators.dedup import deduplicate
from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize_all


class Tables(Mapping[str, DataFrame]):
    """Exposes the tables by attribute or by name, along with derived views shared by several reports."""

    movies: DataFrame
    genres: DataFrame
    movie_genres: DataFrame
    links: DataFrame
    genome_tags: DataFrame
    genome_scores: DataFrame
    ratings: DataFrame
    tags: DataFrame

    # True once a load has verified that all keys are unique.
    keys_checked = False
    # True if a load has cleaned and validated the rows. Ratings are then also unique per user, movie and second.
    screened = False

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    @cached_property
    def valid_ratings(self) -> DataFrame:
        """The ratings, possibly including orphans that reference unknown movies.

        Reports that already join the movie catalogue start here to avoid an extra join on the largest table.
        """
        return self.ratings

    @cached_property
    def movie_totals(self) -> DataFrame:
        """The totals, sum of squares and min/max aggregates of ``valid_ratings`` per ``movie_id``."""
        return self.valid_ratings.groupBy("movie_id").agg(
            *totals(), squares(), *min_max_aggregates()
        )

    @cached_property
    def genre_sets(self) -> DataFrame:
        """``movie_id, genre_bits`` for every movie; see :mod:`screentally.functions.genres`."""
        genre_masks = self.genres.groupBy("genre_id").agg(
            F.bit_or(genre_bit(F.col("genre_name"))).alias("genre_bits")
        )
        return (
            join_lookup(self.movie_genres, genre_masks, ["genre_id"])
            .select("movie_id", "genre_bits")
            .unionByName(self.movies.select("movie_id", F.lit(0).alias("genre_bits")))
            .groupBy("movie_id")
            .agg(F.bit_or("genre_bits").alias("genre_bits"))
        )

    @cached_property
    def ratings_with_genres(self) -> DataFrame:
        """One row per rating, enriched with the movie's ``genre_bits``."""
        return join_lookup(self.ratings, self.genre_sets, ["movie_id"])

    @cached_property
    def first_links(self) -> DataFrame:
        """Links deduplicated by movie, keeping the first in file order."""
        return self._one_row_per_key("links")

    @cached_property
    def first_scores(self) -> DataFrame:
        """Relevance scores as doubles, deduplicated by movie and genome tag, keeping the first in file order."""
        return self._one_row_per_key("genome_scores").withColumn(
            "relevance", F.col("relevance").cast("double")
        )

    def ratings_since(self, start: Column) -> DataFrame:
        """Return the ratings at or after the wall-clock time ``start``, filtered at read time."""
        return self.ratings.filter(F.col("rating_date") >= start)

    def compute_once(self, *names: str) -> None:
        """Materialize the named tables or views so that subsequent reports do not recompute them."""
        frames = {name: getattr(self, name) for name in names}
        for name, df in materialize_all(
            self.movies.sparkSession, frames, compact=False
        ).items():
            setattr(self, name, df)

    def _one_row_per_key(self, name: str) -> DataFrame:
        return (
            self[name]
            if self.keys_checked
            else deduplicate(self[name], TABLES[name].key)
        )


class TableSet(Tables):
    """Wraps eight existing DataFrames, such as those read from a warehouse or a database."""

    def __init__(
        self,
        frames: Mapping[str, DataFrame],
        keys_checked: bool = False,
        screened: bool = False,
    ):
        for name in TABLES:
            setattr(self, name, frames[name])
        self.keys_checked = keys_checked
        self.screened = screened
