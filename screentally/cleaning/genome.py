"""Clean the descriptor lookup table and the movie-by-descriptor relevance matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.numbers import round_half_up
from screentally.functions.text import trimmed, unless_missing
from screentally.model import RELEVANCE_RANGE
from screentally.operators.aggregates import try_semi_join_without_shuffle
from screentally.operators.dedup import deduplicate, deduplicate_matching
from screentally.operators.joins import join_lookup


def clean_genome_tags(raw_genome_tags: DataFrame) -> DataFrame:
    """Keep the first row per descriptor and trim its name. Missing names become null."""
    return deduplicate(
        raw_genome_tags.filter(F.col("tag_id").isNotNull()), ["tag_id"]
    ).select("tag_id", "line_no", trimmed(unless_missing(F.col("tag"))).alias("tag"))


def clean_genome_scores(
    raw_scores: DataFrame, movie_ids: DataFrame, tag_ids: DataFrame
) -> DataFrame:
    """Return the distinct, in-range scores of known movies and descriptors.

    Conflicting scores for the same movie and descriptor are all kept.
    """
    return _deduplicate_and_clean_scores(
        raw_scores, movie_ids, tag_ids, ["movie_id", "tag_id", "relevance"]
    )


def first_scores(
    raw_scores: DataFrame, movie_ids: DataFrame, tag_ids: DataFrame
) -> DataFrame:
    """Return the first valid score per movie and descriptor, using a single shuffle."""
    return _deduplicate_and_clean_scores(
        raw_scores, movie_ids, tag_ids, ["movie_id", "tag_id"]
    )


def _deduplicate_and_clean_scores(
    raw_scores: DataFrame,
    movie_ids: DataFrame,
    tag_ids: DataFrame,
    dedup_key: list[str],
) -> DataFrame:
    scores = raw_scores.filter(F.col("relevance").between(*RELEVANCE_RANGE))
    matched_scores = try_semi_join_without_shuffle(
        scores, tag_ids.select("tag_id"), "tag_id"
    )
    scores = (
        join_lookup(scores, tag_ids, ["tag_id"], "semi")
        if matched_scores is None
        else matched_scores
    )
    return deduplicate_matching(scores, dedup_key, movie_ids, "movie_id").select(
        "line_no",
        "movie_id",
        "tag_id",
        round_half_up(F.col("relevance"), 8).alias("relevance"),
    )
