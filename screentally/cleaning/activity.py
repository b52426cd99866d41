"""Clean user activity: ratings and free-text tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.numbers import round_half_up
from screentally.functions.text import lower_case, trimmed, unless_missing
from screentally.functions.times import EPOCH_RANGE, from_epoch
from screentally.model import RATING_KEY, RATING_RANGE, SOURCE_FILES, TAG_KEY
from screentally.operators.dedup import deduplicate, deduplicate_matching


def has_rating_key() -> Column:
    """Check that a raw rating has a user id, a movie id and an in-range timestamp. Never null."""
    epoch = F.col("epoch_s")
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & epoch.isNotNull()
        & epoch.between(*EPOCH_RANGE)
    )


def is_valid_rating() -> Column:
    """Check that a raw rating has all required fields and is within range before rounding. Never null."""
    rating = F.col("rating")
    return has_rating_key() & rating.isNotNull() & rating.between(*RATING_RANGE)


def convert_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Filter to valid ratings, round them to one decimal place and derive ``rating_date``."""
    return raw_ratings.filter(is_valid_rating()).select(
        "line_no",
        "user_id",
        "movie_id",
        round_half_up(F.col("rating"), 1).alias("rating"),
        from_epoch(F.col("epoch_s")).alias("rating_date"),
        *_get_passthrough_columns(raw_ratings, "ratings"),
    )


def deduplicate_and_clean_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep the first row per user, movie and timestamp, then drop invalid ratings.

    Deduplication runs first, so a key whose first row is invalid is dropped even if a later row is valid.
    """
    return convert_ratings(deduplicate(raw_ratings, RATING_KEY))


def clean_ratings(raw_ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Return the deduplicated, valid ratings of known movies.

    Any extra columns in ``movie_ids`` are joined on, in which case its ids must be unique.
    """
    return convert_ratings(
        deduplicate_matching(raw_ratings, RATING_KEY, movie_ids, "movie_id")
    )


def convert_tags(raw_tags: DataFrame) -> DataFrame:
    """Drop rows with no user or tag text, trim and lowercase the tags, and derive a nullable ``tag_date``."""
    text = trimmed(unless_missing(F.col("tag")))
    return raw_tags.filter(F.col("user_id").isNotNull() & (text != "")).select(
        "line_no",
        "user_id",
        "movie_id",
        lower_case(text).alias("tag"),
        from_epoch(F.col("epoch_s")).alias("tag_date"),
        *_get_passthrough_columns(raw_tags, "tags"),
    )


def clean_tags(raw_tags: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Return the normalised tags of known movies.

    Only exact duplicates are removed: 'Odd' and 'odd' with the same timestamp remain two rows.
    """
    return convert_tags(deduplicate_matching(raw_tags, TAG_KEY, movie_ids, "movie_id"))


def _get_passthrough_columns(df: DataFrame, source: str) -> list[str]:
    """Return the caller-added columns outside the raw schema, which cleaning passes through unchanged."""
    return [
        name
        for name in df.columns
        if name not in ("line_no", *SOURCE_FILES[source].columns)
    ]
