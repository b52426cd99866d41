"""Descriptor profiles: each movie's relevance scores for all descriptors as a sparse vector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.sparse import collect_sparse_vector
from screentally.operators.joins import join_lookup
from screentally.operators.ranking import number_rows
from screentally.storage.scratch import materialize


def build_descriptor_profiles(scores: DataFrame) -> tuple[DataFrame, int]:
    """Return ``movie_id, profile`` for every movie in ``scores``, and the profile dimension.

    Each scored descriptor gets a zero-based vector index. A profile stores only non-zero scores.
    """
    scores = materialize(scores.select("movie_id", "tag_id", "relevance"))
    descriptor_indices = materialize(
        number_rows(scores.select("tag_id").distinct(), "tag_id", "number")
    )
    profile = collect_sparse_vector(F.col("number") - 1, F.col("relevance")).alias(
        "profile"
    )
    return (
        join_lookup(scores, descriptor_indices, ["tag_id"])
        .groupBy("movie_id")
        .agg(profile),
        descriptor_indices.count(),
    )
