"""Executor-side steps that :mod:`screentally.models.effects` runs on each user block or movie block during a fit.

A user block holds its user-movie ``pairs``. A movie block holds the movie ``lists`` received from the user blocks.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVIE_LISTS_SCHEMA = "block bigint, sender bigint, ids array<bigint>, total_ratings array<bigint>, tenths array<bigint>"
MESSAGE_SCHEMA = "block bigint, sender bigint, numbers array<double>"
EFFECTS_SCHEMA = "block bigint, numbers array<double>"
FITTED_SCHEMA = "entity_id bigint, total_ratings bigint, tenths bigint, effect double"

# Fibonacci hashing: multiplying by 2^64 divided by the golden ratio spreads ids evenly, even if they follow a pattern.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FitContext:
    """The fit parameters passed to every task."""

    blocks: int
    global_mean: float
    damping: float


class _RatingTotals:
    """Rating counts and sums per distinct id, sorted by id. ``place`` maps each input row to the index of its id."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, tenths: np.ndarray):
        self.ids, self.place = np.unique(ids, return_inverse=True)
        self.counts, self.tenths = (
            np.bincount(self.place, values).astype(np.int64)
            for values in (counts, tenths)
        )

    def effects(self, fit: FitContext, other_effects: np.ndarray) -> np.ndarray:
        """Compute each id's damped effect, given the other side's effects summed over each input row's ratings."""
        expected = self.counts * fit.global_mean + np.bincount(
            self.place, other_effects
        )
        return (self.tenths / 10 - expected) / (self.counts + fit.damping)

    def fitted(self, effects: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "entity_id": self.ids,
                "total_ratings": self.counts,
                "tenths": self.tenths,
                "effect": effects,
            }
        )


def list_movies(fit: FitContext, pairs: pa.Table) -> pa.Table:
    """Return the movies rated by a user block, with their rating totals, as ``MOVIE_LISTS_SCHEMA`` rows."""
    movies = _totals_from_pairs(pairs, "movie_id")
    return _route_to_movie_blocks(
        fit,
        pairs,
        movies,
        ids=movies.ids,
        total_ratings=movies.counts,
        tenths=movies.tenths,
    )


def fit_movies(
    fit: FitContext, lists: pa.Table, answers: pa.Table | None = None
) -> pa.Table:
    """Return a block's movie effects in id order as ``EFFECTS_SCHEMA``. Without ``answers``, user effects are zero."""
    movies = _totals_from_lists(lists)
    effects = movies.effects(
        fit,
        (
            np.zeros(len(movies.place))
            if answers is None
            else _concat_message_column(answers, "numbers")
        ),
    )
    return pa.table(
        {
            "block": lists["block"][:1],
            "numbers": _to_list_array(effects, [len(effects)]),
        }
    )


def tell_effects(fit: FitContext, lists: pa.Table, effects: pa.Table) -> pa.Table:
    """Build ``MESSAGE_SCHEMA`` rows that send each user block the effects of the movies it listed."""
    lists = lists.sort_by("sender")
    requested_effects = pc.list_flatten(effects["numbers"]).to_numpy()[
        _totals_from_lists(lists).place
    ]
    payloads = _to_list_array(
        requested_effects, pc.list_value_length(lists["ids"]).to_numpy()
    )
    return pa.table(
        {"block": lists["sender"], "sender": lists["block"], "numbers": payloads}
    )


def answer_movies(fit: FitContext, pairs: pa.Table, told: pa.Table) -> pa.Table:
    """Fit a block's user effects and return their sum per listed movie as ``MESSAGE_SCHEMA`` rows."""
    users, movies, effects = _fit_users(fit, pairs, told)
    effect_sums = np.bincount(
        movies.place, pairs["total_ratings"].to_numpy() * effects[users.place]
    )
    return _route_to_movie_blocks(fit, pairs, movies, numbers=effect_sums)


def fitted_movies(fit: FitContext, lists: pa.Table, effects: pa.Table) -> pa.Table:
    """Return a block's movies and their effects as ``FITTED_SCHEMA`` rows."""
    return _totals_from_lists(lists).fitted(
        pc.list_flatten(effects["numbers"]).to_numpy()
    )


def fitted_users(fit: FitContext, pairs: pa.Table, told: pa.Table) -> pa.Table:
    """Return a block's users and their effects as ``FITTED_SCHEMA`` rows."""
    users, _, effects = _fit_users(fit, pairs, told)
    return users.fitted(effects)


def _fit_users(
    fit: FitContext, pairs: pa.Table, told: pa.Table
) -> tuple[_RatingTotals, _RatingTotals, np.ndarray]:
    users = _totals_from_pairs(pairs, "user_id")
    movies = _totals_from_pairs(pairs, "movie_id")
    movie_effects = np.empty(len(movies.ids))
    movie_effects[np.argsort(_assign_movie_blocks(fit, movies), kind="stable")] = (
        _concat_message_column(told, "numbers")
    )
    return (
        users,
        movies,
        users.effects(
            fit, pairs["total_ratings"].to_numpy() * movie_effects[movies.place]
        ),
    )


def _totals_from_pairs(pairs: pa.Table, key: str) -> _RatingTotals:
    return _RatingTotals(
        *(pairs[name].to_numpy() for name in (key, "total_ratings", "tenths"))
    )


def _totals_from_lists(lists: pa.Table) -> _RatingTotals:
    return _RatingTotals(
        *(
            _concat_message_column(lists, name)
            for name in ("ids", "total_ratings", "tenths")
        )
    )


def _assign_movie_blocks(fit: FitContext, movies: _RatingTotals) -> np.ndarray:
    return ((movies.ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)).view(
        np.int64
    ) % fit.blocks


def _route_to_movie_blocks(
    fit: FitContext, pairs: pa.Table, movies: _RatingTotals, **columns: np.ndarray
) -> pa.Table:
    """Partition the per-movie ``columns`` by movie block and return one message row per destination block."""
    block_ids = _assign_movie_blocks(fit, movies)
    order, (destinations, lengths) = np.argsort(block_ids, kind="stable"), np.unique(
        block_ids, return_counts=True
    )
    routing_columns = {
        "block": destinations,
        "sender": pa.repeat(pairs["block"][0], len(destinations)),
    }
    return pa.table(
        routing_columns
        | {
            name: _to_list_array(values[order], lengths)
            for name, values in columns.items()
        }
    )


def _concat_message_column(messages: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(
        messages.select(["sender", name]).sort_by("sender")[name]
    ).to_numpy()


def _to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
