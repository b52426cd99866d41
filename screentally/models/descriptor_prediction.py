"""Predict descriptor scores from genres and user tags for the many movies that have no scores."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.sparse import collect_sparse_vector
from screentally.model import KNOWN_GENRES, RELEVANCE_RANGE
from screentally.operators import kernels
from screentally.operators.frames import create_small_df, union_all
from screentally.operators.joins import join_lookup
from screentally.operators.least_squares import fit_ridge
from screentally.operators.ranking import number_rows
from screentally.operators.tasks import repartition_by_size, bounded_partition_sizes
from screentally.storage.scratch import materialize, release
from screentally.tables import Tables

# The number of tag hash buckets and of descriptors fitted per block. Together they bound the model size.
NUM_TAG_FEATURES = 8_192
DESCRIPTORS_AT_ONCE = 256
# Tags that appear on fewer training movies than this are dropped as uninformative.
MIN_TAGGED_MOVIES = 3
# Combined weight of a movie's tags relative to its genres, damped for movies with few tags.
TAG_WEIGHT = 0.6
TAG_COUNT_DAMPING = 2


def predict_descriptor_scores(tables: Tables, hold_out_every: int = 5) -> DataFrame:
    """Return ``movie_id, tag_id, relevance, prediction, is_scored`` for unscored and held-out movies.

    A scored movie is held out, and keeps its true ``relevance`` for evaluation, if its line number is a multiple of
    ``hold_out_every``. The remaining scored movies train a ridge regression on each descriptor's mean-centred scores,
    with missing scores imputed as the mean.
    """
    with bounded_partition_sizes(tables.first_scores, tables.tags):
        return _predict_relevance(tables, hold_out_every)


def _predict_relevance(tables: Tables, hold_out_every: int) -> DataFrame:
    scores = materialize(tables.first_scores.select("movie_id", "tag_id", "relevance"))
    scored_movies = scores.select("movie_id", F.lit(True).alias("is_scored")).distinct()
    movies = materialize(
        tables.movies.join(scored_movies, "movie_id", "left")
        .fillna({"is_scored": False})
        .withColumn(
            "trains", F.col("is_scored") & (F.col("line_no") % hold_out_every != 0)
        )
        .select("movie_id", "is_scored", "trains")
    )
    train_movies = movies.filter("trains").select("movie_id")
    movies = materialize(movies.join(_build_features(tables, train_movies), "movie_id"))

    train_scores = repartition_by_size(scores, "movie_id").join(
        train_movies, "movie_id"
    )
    means = train_scores.groupBy("tag_id").agg(F.avg("relevance").alias("mean"))
    descriptors = materialize(number_rows(means, "tag_id", "number"))
    train_scores, num_descriptors = (
        join_lookup(train_scores, descriptors, ["tag_id"]),
        descriptors.count(),
    )
    block_predictions = (
        _predict_block(
            movies,
            train_scores,
            start,
            min(DESCRIPTORS_AT_ONCE, num_descriptors + 1 - start),
        )
        for start in range(1, num_descriptors + 1, DESCRIPTORS_AT_ONCE)
    )
    empty_df = create_small_df(
        scores.sparkSession,
        [],
        "movie_id bigint, is_scored boolean, number bigint, shift double",
    )
    min_relevance, max_relevance = map(F.lit, RELEVANCE_RANGE)
    prediction = F.greatest(
        min_relevance, F.least(max_relevance, F.col("mean") + F.col("shift"))
    ).alias("prediction")
    join_keys = ["movie_id", "tag_id"]
    deviations = join_lookup(
        union_all([empty_df, *block_predictions]), descriptors, ["number"]
    )
    predictions = deviations.select(*join_keys, prediction, "is_scored")
    # Most rows belong to unscored movies, which have no score to join and can skip the shuffle.
    return (
        repartition_by_size(predictions.filter("is_scored"), *join_keys)
        .join(scores, join_keys, "left")
        .unionByName(predictions.filter("NOT is_scored"), allowMissingColumns=True)
        .select(*join_keys, "relevance", "prediction", "is_scored")
    )


def _build_features(tables: Tables, train_movies: DataFrame) -> DataFrame:
    """Return ``movie_id, vector`` for every movie: genre features, then hashed tags weighted by user count."""
    genre_index = F.explode(F.lit(list(range(len(KNOWN_GENRES))))).alias("place")
    genre_weight = F.getbit("genre_bits", "place") / F.sqrt(
        F.greatest(F.bit_count("genre_bits"), F.lit(1))
    )
    genre_features = tables.genre_sets.select("*", genre_index).select(
        "movie_id", "place", genre_weight.alias("value")
    )
    # Always keep index 0 so that movies with neither genres nor tags are not dropped.
    genre_features = genre_features.filter("value != 0 OR place = 0")

    tag_counts = materialize(
        tables.tags.groupBy("movie_id", "tag").agg(
            F.count_distinct("user_id").alias("users")
        )
    )
    movies_per_tag = (
        join_lookup(tag_counts, train_movies, ["movie_id"], "semi")
        .groupBy("tag")
        .count()
    )
    movie_totals = tag_counts.groupBy("movie_id").agg(
        (F.sum("users") + TAG_COUNT_DAMPING).alias("total")
    )
    frequent_tags = join_lookup(
        tag_counts,
        movies_per_tag.filter(F.col("count") >= MIN_TAGGED_MOVIES),
        ["tag"],
        "semi",
    )
    tag_features = join_lookup(frequent_tags, movie_totals, ["movie_id"]).select(
        "movie_id",
        len(KNOWN_GENRES) + F.pmod(F.xxhash64("tag"), F.lit(NUM_TAG_FEATURES)),
        TAG_WEIGHT * F.sqrt(F.col("users") / F.col("total")),
    )
    features = (
        genre_features.union(tag_features)
        .groupBy("movie_id", "place")
        .agg(F.sum("value").alias("value"))
    )
    return features.groupBy("movie_id").agg(
        collect_sparse_vector(F.col("place"), F.col("value")).alias("vector")
    )


def _predict_block(
    movies: DataFrame, train_scores: DataFrame, start: int, block_size: int
) -> DataFrame:
    """Predict ``shift``, the deviation from the mean, for ``block_size`` descriptors beginning at index ``start``."""
    centred_scores = F.map_from_entries(
        F.collect_list(F.struct("number", F.col("relevance") - F.col("mean")))
    )
    descriptor_indices = F.sequence(F.lit(start), F.lit(start + block_size - 1))
    examples = materialize(
        train_scores.filter(F.col("number").between(start, start + block_size - 1))
        .groupBy("movie_id")
        .agg(centred_scores.alias("known"))
        .join(movies, "movie_id")
        .select(
            "vector",
            F.transform(
                descriptor_indices, lambda i: F.coalesce(F.col("known")[i], F.lit(0.0))
            ).alias("targets"),
        )
    )
    coefficients, _, feature_means, target_means = fit_ridge(
        examples, len(KNOWN_GENRES) + NUM_TAG_FEATURES, block_size, ridge=1.0
    )
    release(examples)

    def predict_deviations(vectors: pa.Array) -> pa.Array:
        return kernels.to_vectors(
            kernels.SparseRows.of(vectors).times(coefficients)
            + target_means
            - feature_means @ coefficients
        )

    deviations = F.posexplode(
        F.arrow_udf(predict_deviations, "array<double>")("vector")
    ).alias("number", "shift")
    predictions = movies.filter(~F.col("trains")).select(
        "movie_id", "is_scored", deviations
    )
    return materialize(predictions.withColumn("number", F.col("number") + start))
