"""Predicts movie genres using only descriptor scores as features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.genres import has_genre
from screentally.model import KNOWN_GENRES, NO_GENRE
from screentally.models.descriptors import build_descriptor_profiles
from screentally.operators import kernels
from screentally.operators.least_squares import fit_ridge
from screentally.storage.scratch import materialize
from screentally.tables import Tables

TARGET_GENRES = tuple(name for name in KNOWN_GENRES if name != NO_GENRE)


@dataclass(frozen=True)
class GenreModel:
    """One linear discriminant per genre, with log odds ``profile @ weights + intercepts``.

    All discriminants are derived from one multi-target least-squares fit, so they share its passes over the data.
    """

    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, movies_df: DataFrame, num_features: int, ridge: float = 1.0
    ) -> GenreModel:
        """Fit to sparse ``profile`` vectors of size ``num_features`` and binary ``labels``, one per target genre."""
        num_movies = movies_df.count()
        num_genres = len(TARGET_GENRES)
        if num_movies < 2:
            return cls(
                np.zeros((num_features, num_genres)),
                np.full(num_genres, -np.log(num_genres - 1)),
            )
        training_df = movies_df.select("profile", "labels").toDF("vector", "targets")
        slopes, cross_scatter, feature_means, priors = fit_ridge(
            training_df, num_features, num_genres, ridge
        )
        # A label's least-squares coefficients have the same direction as its discriminant, so they only need to be
        # scaled by the residual variance and centred between the two classes.
        priors = np.clip(priors, 0.5 / num_movies, 1 - 0.5 / num_movies)
        variance = priors * (1 - priors)
        explained_ratio = (slopes * cross_scatter).sum(axis=0) / (num_movies * variance)
        residual_variance = variance * (1 - explained_ratio)
        midpoint = feature_means @ slopes + explained_ratio * (0.5 - priors)
        return cls(
            slopes / residual_variance,
            np.log(priors / (1 - priors)) - midpoint / residual_variance,
        )

    def predict(self, movies_df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column with one entry per target genre."""
        weights = self.weights
        intercepts = self.intercepts

        def predict_proba(profiles: pa.Array) -> pa.Array:
            scores = kernels.SparseRows.of(profiles).times(weights)
            return kernels.to_vectors(0.5 + 0.5 * np.tanh((scores + intercepts) / 2))

        return movies_df.withColumn(
            "probabilities", F.arrow_udf(predict_proba, "array<double>")("profile")
        )


def predict_genres(tables: Tables, hold_out_every: int = 5) -> DataFrame:
    """Predict genre probabilities for scored movies without genres, and for a holdout set used for evaluation.

    A labelled movie is held out if its line number is a multiple of ``hold_out_every``; the rest form the training set.
    """
    labels = F.array(*(has_genre(name).cast("double") for name in TARGET_GENRES))
    profiles_df, num_features = build_descriptor_profiles(tables.first_scores)
    movies_df = materialize(
        profiles_df.join(tables.genre_sets, "movie_id")
        .join(tables.movies, "movie_id")
        .select("movie_id", "line_no", "profile", labels.alias("labels"))
    )
    is_labelled = F.array_contains("labels", 1.0)
    is_training = is_labelled & (F.col("line_no") % hold_out_every != 0)
    genre_index = F.col("place")
    return (
        GenreModel.fit(movies_df.filter(is_training), num_features)
        .predict(movies_df.filter(~is_training))
        .select(
            "movie_id",
            "labels",
            F.posexplode("probabilities").alias("place", "probability"),
        )
        .select(
            "movie_id",
            F.get(F.lit(list(TARGET_GENRES)), genre_index).alias("genre_name"),
            F.when(is_labelled, F.get("labels", genre_index) == 1.0).alias("listed"),
            "probability",
        )
    )
