"""Shared training utilities for the classifiers: size-bounded sampling and a small Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row hashes are counted in log-scale bands, each about 1% wider than the last, so there are at most 4,096 bands.
BANDS_PER_DOUBLING = 64


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum rows and bytes of text used to train a classifier. Inference still runs on all rows."""

    rows: int
    text_bytes: int

    def sample(self, df: DataFrame, row_hash: Column, row_bytes: Column) -> DataFrame:
        """Return all rows if they fit the limits, otherwise the rows with the lowest ``row_hash`` that fit."""
        band = F.floor(
            F.log2(F.shiftrightunsigned(row_hash, 1) + 1.0) * BANDS_PER_DOUBLING
        )
        selected_bands = []
        remaining_rows = self.rows
        remaining_bytes = self.text_bytes
        for band_id, num_rows, num_bytes in sorted(
            df.groupBy(band).agg(F.count("*"), F.sum(row_bytes)).collect()
        ):
            if num_rows <= remaining_rows and num_bytes <= remaining_bytes:
                selected_bands.append(band_id)
                remaining_rows = remaining_rows - num_rows
                remaining_bytes = remaining_bytes - num_bytes
        return df.filter(
            F.array_contains(
                F.expr(f"array({', '.join(map(str, [-1, *selected_bands]))})"), band
            )
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (D. Kingma and J. Ba, 2015) with linear learning rate decay and ``lowest`` as the lower bound."""
    params = initial_params.astype(float)
    first_moment = np.zeros(len(initial_params))
    second_moment = np.zeros(len(initial_params))
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / num_steps) * direction, lowest
        )
    return params
