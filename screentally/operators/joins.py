"""Skew-resistant joins between a large table and a lookup table that may be too large to broadcast.

Spark's adaptive skew join optimisation does not apply when one side of the join is an aggregate or when the next step
reuses the join's partitioning, which is the usual case here. Hot keys are therefore salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from screentally.operators.frames import create_small_df
from screentally.operators.tasks import repartition_by_size, is_large, task_count
from screentally.session import shuffle_partitions
from screentally.storage.scratch import materialize

# Fraction of rows sampled to detect hot keys. It affects partition balance, never the join's result.
SKEW_SAMPLE_FRACTION = 0.02
# Hot keys are split into salt buckets, sized so that this many would fill an average shuffle partition.
SALTS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df`` (inner, left, semi or anti) without sending a hot key to a single task.

    Hot key detection scans the facts a second time. Set ``costly`` to materialize them instead of computing them twice.
    """
    if costly and not fits_broadcast(lookup_df):
        facts_df = materialize(facts_df)
    return LookupJoin(facts_df, key).join(lookup_df, how)


class LookupJoin:
    """Joins one fact table to lookup tables on a fixed join key.

    A lookup within the broadcast threshold is broadcast. For a larger one, the fact rows of each hot key are salted,
    and only that key's lookup rows are replicated, once per salt. The partition count scales with the fact table.
    """

    def __init__(self, facts_df: DataFrame, key: Sequence[str]):
        self._facts = facts_df
        self._key = list(key)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would return the repeated lookup rows")
        if fits_broadcast(lookup_df):
            # Without the hint, adaptive execution could still fall back to a shuffle, with the hot keys unsalted.
            return self._facts.join(F.broadcast(lookup_df), self._key, how)
        salted_key = [*self._key, "_piece"]
        # Set the partition count on the lookup side, since Spark would push a semi join below a shuffle of the facts.
        replicated_df = repartition_by_size(
            self._repeated(lookup_df), *salted_key, like=self._facts
        )
        return self._dealt_facts().join(replicated_df, salted_key, how).drop("_piece")

    def matches(self, lookup_df: DataFrame) -> DataFrame:
        """Return the fact rows whose key is in ``lookup_df``.

        Any non-key lookup columns are added to the result, in which case the lookup's keys must be unique.
        """
        return self.join(
            lookup_df, "semi" if lookup_df.columns == self._key else "inner"
        )

    def grouped_matches(
        self, lookup_df: DataFrame, group_cols: Sequence[str]
    ) -> GroupedData:
        """Group the :meth:`matches` by ``group_cols`` and ``_piece``, with one shuffle into partitions of bounded size.

        ``group_cols`` must include the join key and have no hot values. The salt is derived from these columns, so
        salting never splits a group.
        """
        num_partitions = max(task_count(self._facts), task_count(lookup_df))
        # Use an inner join, since Spark would push a semi join below the shuffle, where it would need another one.
        salted_key = [*self._key, "_piece"]
        replicated_df = self._repeated(lookup_df.distinct()).repartition(
            num_partitions, *salted_key
        )
        salted_df = self._dealt_by(self._facts, group_cols).repartition(
            num_partitions, *salted_key
        )
        return salted_df.join(replicated_df, salted_key).groupBy(*group_cols, "_piece")

    def deal(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Salt ``df`` and repartition it by the join key and ``_piece``, as :meth:`grouped_matches` does.

        ``df`` should have a key distribution similar to the fact table's.
        """
        return self._dealt_by(df, group_cols).repartition(
            task_count(self._facts), *self._key, "_piece"
        )

    def _repeated(self, lookup_df: DataFrame) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1))
        return (
            self._with_pieces(lookup_df).withColumn("_piece", all_salts).drop("_pieces")
        )

    def _dealt_facts(self) -> DataFrame:
        # The salt is a row hash rather than a random number, so a retried task partitions its rows the same way.
        hashable_cols = [
            name
            for name, dtype in self._facts.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return self._dealt_by(self._facts, hashable_cols)

    def _dealt_by(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        salt = F.pmod(F.xxhash64(*columns), F.col("_pieces"))
        return self._with_pieces(df).withColumn("_piece", salt).drop("_pieces")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hash", F.xxhash64(*self._key))
            .join(F.broadcast(self._hot_keys), "_hash", "left")
            .select(*df.columns, F.coalesce("_pieces", F.lit(1)).alias("_pieces"))
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """The hash and salt count of each key that needs more than one salt.

        Each holds more than 1 / ``num_buckets`` of the rows, so there are fewer than ``num_buckets``, a few per task.
        They are collected to the driver so that both sides of the join use the same list.
        """
        spark = self._facts.sparkSession
        num_buckets = SALTS_PER_PARTITION * max(
            shuffle_partitions(spark), task_count(self._facts)
        )
        sample_df = self._facts.select(F.xxhash64(*self._key).alias("_hash")).sample(
            SKEW_SAMPLE_FRACTION, seed=0
        )
        counts_df = sample_df.groupBy("_hash").count()
        num_salts = F.ceil(
            F.col("count") * num_buckets / counts_df.agg(F.sum("count")).scalar()
        )
        hot_keys_df = counts_df.select("_hash", num_salts.alias("_pieces")).filter(
            F.col("_pieces") > 1
        )
        return create_small_df(
            spark, hot_keys_df.collect(), "_hash bigint, _pieces bigint"
        )


class RepeatedLookupJoin(LookupJoin):
    """A :class:`LookupJoin` for iterative algorithms, used as a context manager.

    The fact table is shuffled at most once. It then stays cached, so later joins shuffle only the lookup
    table.
    """

    _cached: DataFrame | None = None

    def _dealt_facts(self) -> DataFrame:
        if self._cached is None:
            salted_key = [*self._key, "_piece"]
            salted_df = super()._dealt_facts()
            partitioned_df = (
                repartition_by_size(salted_df, *salted_key)
                if is_large(salted_df)
                else salted_df.repartition(*salted_key)
            )
            self._cached = partitioned_df.sortWithinPartitions(*salted_key).persist()
            # Until the cache is populated, Spark does not rely on its partitioning and would shuffle it again.
            self._cached.count()
        return self._cached

    def __enter__(self) -> RepeatedLookupJoin:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._cached is not None:
            self._cached.unpersist()
