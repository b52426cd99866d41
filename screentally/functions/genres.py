"""Helpers for genre lists and genre bitmasks.

``genre_bits`` has one bit per known genre. Joining it to the ratings keeps one row per rating, whereas joining the
bridge table would fan out the rows. Reports aggregate by bitmask first and explode to genres afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.text import trimmed, unless_missing
from screentally.model import KNOWN_GENRES, NO_GENRE


def split_genres(raw_genres: Column) -> Column:
    """Split a pipe-delimited list into trimmed names, including unknown genres; null if the list is missing."""
    return F.transform(F.split(unless_missing(raw_genres), r"\|"), trimmed)


def known_genres(raw_genres: Column) -> Column:
    """Return the distinct known genres in list order. Only a missing list defaults to 'no genres listed'."""
    genre_names = F.coalesce(split_genres(raw_genres), F.lit([NO_GENRE]))
    return F.array_intersect(genre_names, F.lit(list(KNOWN_GENRES)))


def format_genres(genre_names: Column) -> Column:
    """Format an array of genres as a sorted, pipe-delimited string."""
    return F.concat_ws("|", F.sort_array(genre_names))


def genre_bit(genre_name: Column) -> Column:
    """Return the bitmask of a single genre, or 0 if the genre is unknown."""
    position = F.find_in_set(genre_name, F.lit(",".join(KNOWN_GENRES)))
    return F.when(
        position > 0, F.call_function("shiftleft", F.lit(1), position - 1)
    ).otherwise(0)


def encode_genre_bitmask(genre_names: Column) -> Column:
    """Encode a genre array as a bitmask. It is non-nullable so that Spark does not re-evaluate it for a null check."""
    return F.coalesce(
        F.aggregate(
            genre_names, F.lit(0), lambda acc, name: acc.bitwiseOR(genre_bit(name))
        ),
        F.lit(0),
    )


def decode_genre_bitmask(bitmask: Column) -> Column:
    """Decode a bitmask into an array of genre names."""
    return F.filter(
        F.lit(list(KNOWN_GENRES)), lambda _, index: F.getbit(bitmask, index) == 1
    )


def has_genre(genre_name: str) -> Column:
    """Return 1 if the genre's bit is set in ``genre_bits``, else 0."""
    return F.getbit("genre_bits", F.lit(KNOWN_GENRES.index(genre_name)))


def explode_genres(
    df: DataFrame, output_col: str = "genre_name", names: Sequence[str] = KNOWN_GENRES
) -> DataFrame:
    """Explode ``genre_bits`` into one row per genre, with the genre name in ``output_col``."""
    return (
        df.select("*", F.posexplode(F.lit(list(names))).alias("_place", output_col))
        .filter(F.getbit("genre_bits", "_place") == 1)
        .drop("_place")
    )
