"""Fits movie and user biases to separate movie quality from user rating tendencies.

Ratings are shuffled once, into blocks by user, and stay in those partitions. Movies are partitioned into blocks too.
The list of movies shared by each user block and movie block is computed once, so an iteration shuffles only one value
per listed movie in each direction, and no ratings, users or ids. Hot users are pre-aggregated to one row per movie.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions import ratings
from screentally.models import effect_steps as steps
from screentally.operators.aggregates import find_hot_key_hashes
from screentally.operators.frames import union_all
from screentally.operators.tasks import resident, bounded_partition_sizes
from screentally.storage.scratch import materialize, release, replace_materialized
from screentally.tables import Tables

# Approximate maximum number of user-movie pairs per task, and the minimum that justifies using another core.
PAIRS_PER_BLOCK = 3_000_000
MIN_PAIRS_PER_BLOCK = 100_000
# Using more partitions than blocks makes it less likely that several blocks hash to the same task.
PARTITIONS_PER_BLOCK = 3


def fit_effects(
    tables: Tables, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Return the raw mean and adjusted rating (global mean + effect) of every rated movie and every user with ratings.

    A rating is modelled as global mean + movie effect + user effect. The two effects are fitted alternately, movies
    first, and each is regularised by adding ``damping`` pseudo-ratings with zero effect.
    """
    if iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    rating_count = F.col("rating").isNotNull().cast("bigint").alias("total_ratings")
    tenths = F.coalesce(ratings.rating_in_tenths(), F.lit(0)).alias("tenths")
    ratings_df = materialize(
        tables.ratings.select("user_id", "movie_id", rating_count, tenths), compact=True
    )
    with bounded_partition_sizes(ratings_df):
        effects_df = _fit_pair_effects(
            _build_user_movie_pairs(ratings_df), iterations, damping
        )
    release(ratings_df)
    return effects_df


def _build_user_movie_pairs(ratings_df: DataFrame) -> DataFrame:
    """Pre-aggregate hot users' ratings per movie. For other users, the small reduction is not worth a shuffle."""
    hot_user_hashes = find_hot_key_hashes(ratings_df, ["user_id"])
    if not hot_user_hashes:
        return ratings_df
    is_hot_user = F.xxhash64("user_id").isin(hot_user_hashes)
    hot_pairs_df = (
        ratings_df.filter(is_hot_user)
        .groupBy("user_id", "movie_id")
        .agg(*ratings.rollup_aggregates())
    )
    return ratings_df.filter(~is_hot_user).unionByName(hot_pairs_df)


def _fit_pair_effects(
    pairs_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    global_mean = (
        pairs_df.agg(*ratings.rollup_aggregates()).select(ratings.mean()).first()[0]
        or 0.0
    )
    num_pairs = pairs_df.count()
    num_cores = pairs_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        min(num_cores, num_pairs // MIN_PAIRS_PER_BLOCK + 1),
        math.ceil(num_pairs / PAIRS_PER_BLOCK),
    )
    context = steps.FitContext(num_blocks, global_mean, damping)

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartition(PARTITIONS_PER_BLOCK * num_blocks, "block")

    def cogroup_apply(
        df: DataFrame,
        blocks_df: DataFrame,
        step: Callable,
        schema: str = steps.MESSAGE_SCHEMA,
    ) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(
            partition_by_block(df).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, messages: step(context, block, messages), schema
        )

    def group_apply(df: DataFrame, step: Callable, schema: str) -> DataFrame:
        return df.groupBy("block").applyInArrow(
            lambda block: step(context, block), schema
        )

    with (
        resident(
            partition_by_block(
                pairs_df.withColumn(
                    "block", F.pmod(F.xxhash64("user_id"), F.lit(num_blocks))
                )
            ),
            "block",
        ) as by_user,
        resident(
            partition_by_block(
                group_apply(by_user, steps.list_movies, steps.MOVIE_LISTS_SCHEMA)
            ),
            "block",
        ) as by_movie,
    ):
        effects_df = materialize(
            group_apply(by_movie, steps.fit_movies, steps.EFFECTS_SCHEMA)
        )
        for _ in range(iterations - 1):
            user_messages_df = cogroup_apply(
                cogroup_apply(effects_df, by_movie, steps.tell_effects),
                by_user,
                steps.answer_movies,
            )
            effects_df = replace_materialized(
                effects_df,
                cogroup_apply(
                    user_messages_df, by_movie, steps.fit_movies, steps.EFFECTS_SCHEMA
                ),
            )
        movies_df = materialize(
            cogroup_apply(
                effects_df, by_movie, steps.fitted_movies, steps.FITTED_SCHEMA
            )
        )
        movie_messages_df = cogroup_apply(effects_df, by_movie, steps.tell_effects)
        users_df = replace_materialized(
            effects_df,
            cogroup_apply(
                movie_messages_df, by_user, steps.fitted_users, steps.FITTED_SCHEMA
            ),
        )

    return union_all(
        fitted_df.select(
            F.lit(kind).alias("kind"),
            "entity_id",
            "total_ratings",
            ratings.mean().alias("avg_rating"),
            (global_mean + F.col("effect")).alias("adjusted_rating"),
        )
        for kind, fitted_df in (("movie", movies_df), ("user", users_df))
    )
