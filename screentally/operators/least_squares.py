"""Multi-target ridge regression on sparse vectors, without building the feature-by-feature Gram matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.operators.kernels import SparseRows, to_matrix, to_vectors

MAX_ITERATIONS = 100
TOLERANCE = 1e-4


class RidgeFit(NamedTuple):
    """A fitted ridge model that predicts ``target_means + (x - means) @ slopes``.

    ``scatter`` is the cross-product matrix of the centred features and targets.
    """

    slopes: np.ndarray
    scatter: np.ndarray
    means: np.ndarray
    target_means: np.ndarray


def fit_ridge(
    df: DataFrame, num_features: int, num_targets: int, ridge: float
) -> RidgeFit:
    """Fit a ridge regression of ``targets`` (length ``num_targets``) on ``vector`` (size ``num_features``).

    The block conjugate gradient method (D. O'Leary, 1980) needs only products with the scatter matrix. Each takes one
    pass over ``df``, which should be materialized and must not be empty. Nothing larger than the model itself is sent
    to tasks or collected.
    """
    num_rows, *target_averages = df.agg(
        F.count("*"), *(F.avg(F.col("targets")[i]) for i in range(num_targets))
    ).first()
    target_means = np.array(target_averages)

    def centre_targets(_: SparseRows, targets: np.ndarray) -> np.ndarray:
        return np.column_stack([targets - target_means, np.ones(len(targets))])

    sums = _transposed_product(df, centre_targets, (num_features, num_targets + 1))
    cross_scatter = sums[:, :-1]
    feature_means = sums[:, -1] / num_rows

    def multiply_by_scatter(directions: np.ndarray) -> np.ndarray:
        offset = feature_means @ directions
        product = _transposed_product(
            df, lambda vectors, _: vectors.times(directions) - offset, directions.shape
        )
        return product + ridge * directions

    slopes, residual, directions = (
        np.zeros_like(cross_scatter),
        cross_scatter,
        cross_scatter,
    )
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) <= TOLERANCE * np.linalg.norm(cross_scatter):
            break
        basis, singular_values, _ = np.linalg.svd(directions, full_matrices=False)
        directions = basis[:, singular_values > 1e-9 * singular_values[0]]
        scatter_products = multiply_by_scatter(directions)
        inverse = np.linalg.inv(directions.T @ scatter_products)
        step_sizes = inverse @ (directions.T @ residual)
        slopes = slopes + directions @ step_sizes
        residual = residual - scatter_products @ step_sizes
        directions = residual - directions @ (inverse @ (scatter_products.T @ residual))
    return RidgeFit(slopes, cross_scatter, feature_means, target_means)


def _transposed_product(
    df: DataFrame,
    factor_fn: Callable[[SparseRows, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute ``X.T @ M``, where X is the feature matrix and M is ``factor_fn(vectors, targets)`` for each batch."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = SparseRows.of(batch["vector"])
            feature_indices, sums = vectors.transposed_times(
                factor_fn(vectors, to_matrix(batch["targets"]))
            )
            yield pa.record_batch(
                {"place": feature_indices, "sums": to_vectors(sums.astype(float))}
            )

    partials_df = df.select("vector", "targets").mapInArrow(
        compute_partial_products, "place bigint, sums array<double>"
    )
    totals = (
        partials_df.groupBy("place")
        .agg(*(F.sum(F.col("sums")[i]) for i in range(shape[1])))
        .toArrow()
    )
    product = np.zeros(shape)
    product[totals["place"].to_numpy()] = np.column_stack(totals.columns[1:])
    return product
