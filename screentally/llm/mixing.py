"""Mixing sources to target weights by weighted sampling without replacement. Only built-in functions are used.

Each source gives as many complete epochs as its target holds. The rest is drawn by exponential keys divided by the
documents' quality (P. Efraimidis and P. Spirakis, "Weighted random sampling with a reservoir", 2006): sorted by key
within the source, documents are taken until their running size reaches that rest. All this yields is one cut-off key
per source, so the texts themselves are never sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.columns import null_to_empty, word_count
from screentally.llm.prefix_sums import compute_prefix_sums
from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize, materialize_result

DEFAULT_WEIGHT_CYCLE = (5.0, 2.0, 1.0)
UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixturePlan:
    """A planned mix: ``quotas`` holds ``source_key, source_size, target, epochs, cutoff`` for each source."""

    quotas: DataFrame
    _draws: DataFrame
    _records: DataFrame

    def allocation(self) -> DataFrame:
        """``doc_id, source, size, source_size, target, copies, taken`` for every input row, taken or not."""
        return self._with_copies(self._draws).select(
            "doc_id",
            "source_key.source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """The mixed corpus: every input row, with all its columns, once for each time that it is taken."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return (
            self._with_copies(self._records)
            .select("record", repeats)
            .select("record.*")
        )

    def _with_copies(self, draws: DataFrame) -> DataFrame:
        drawn = F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
        return join_lookup(draws, self.quotas, ["source_key"]).withColumn(
            "copies", F.col("epochs") + drawn
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 42,
) -> MixturePlan:
    """Share ``budget``, by default the size of all ``docs``, among their ``source`` values by ``weights``.

    ``weights`` has the columns ``source, weight``. No target exceeds ``max_epochs`` times its source; the excess is
    shared again by weight. A source misses its target by at most half its largest document. ``size`` defaults to
    the number of words and ``quality`` to :func:`prose_share`. The result depends on the rows and the seed alone.

    Null is a source like any other. A source without a positive weight or without any size gives nothing, and the
    weights of a repeated source add up. Null and empty texts have size 0. Documents whose quality is not positive
    are drawn last. Rows equal in id and text tie, and are drawn together as one document. No rows give an empty
    mix. Other columns, whatever their names, pass through :meth:`Mixture.documents` unchanged.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    source_key = F.struct("source").alias("source_key")
    key = _exponential_key(prose_ratio() if quality is None else quality, seed).alias(
        "key"
    )
    size = (
        F.greatest(word_count() if size is None else size, F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    draws = materialize(docs.select("doc_id", source_key, key, size))
    weights = weights.groupBy(source_key).agg(
        F.sum(_positive_or_default(F.col("weight"), 0.0)).alias("weight")
    )
    quotas = materialize_result(
        docs.sparkSession, lambda: _compute_quotas(draws, weights, budget, max_epochs)
    )
    return MixturePlan(
        quotas, draws, docs.select(F.struct("*").alias("record"), source_key, key)
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = DEFAULT_WEIGHT_CYCLE
) -> DataFrame:
    """``source, weight``: the weights of ``cycle`` dealt in turn to the sources, by code point and with null last."""
    sources = compute_prefix_sums(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1)
    ).rows
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("index") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def prose_ratio(text: Column | str = "text") -> Column:
    """A cheap quality weight: the share of characters that are letters, their marks or white space."""
    text = null_to_empty(text)
    return 1 - F.try_divide(
        F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")), F.length(text)
    )


def _positive_or_default(value: Column, otherwise: float) -> Column:
    value = value.cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(otherwise)


def _exponential_key(quality: Column, seed: int) -> Column:
    # A hash instead of a random number, so that reruns and retried tasks agree.
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - UNIFORM_BITS
    )
    return -F.log((bits + 0.5) / 2.0**UNIFORM_BITS) / _positive_or_default(
        quality, 1e-200
    )


def _compute_quotas(
    draws: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    # One sort by source and key spreads a large source over as many partitions as it needs.
    tickets = draws.groupBy("source_key", "key").agg(F.sum("size").alias("size"))
    line = compute_prefix_sums(tickets, ["source_key", "key"], F.col("size"))
    sources = materialize(
        line.rows.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.min("before").alias("source_start"))
        .join(weights, "source_key", "left")
        .withColumns(
            {
                "weight": F.coalesce("weight", F.lit(0.0)),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
    )
    rate = _compute_size_per_weight(sources, line.total if budget is None else budget)
    target = F.least("cap", F.col("weight") * rate)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    sources = sources.withColumns(
        {
            "target": target,
            "epochs": epochs,
            "rest": target - epochs * F.col("source_size"),
        }
    )

    middle = F.col("before") - F.col("source_start") + F.col("size") / 2
    cutoffs = (
        join_lookup(line.rows, sources, ["source_key"])
        .filter(middle < F.col("rest"))
        .groupBy("source_key")
        .agg(F.max("key").alias("cutoff"))
    )
    return sources.join(cutoffs, "source_key", "left").select(
        "source_key", "source_size", "target", "epochs", "cutoff"
    )


def _compute_size_per_weight(sources: DataFrame, budget: float) -> float:
    """What a unit of weight gets, once the sources at their cap have passed their excess on to the others."""
    rate, were_full = 0.0, -1
    while True:
        is_full = F.col("cap") <= F.col("weight") * rate
        full, spent, open_weight = sources.agg(
            F.count_if(is_full),
            F.sum(F.when(is_full, F.col("cap"))),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        if full <= were_full or not open_weight:
            return rate
        rate = (budget - (spent or 0)) / open_weight
        were_full = full
