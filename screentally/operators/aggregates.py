"""Aggregations over high-cardinality keys, where most keys have only a few rows.

Spark runs a partial aggregation before the shuffle. With such keys it barely reduces the data and holds each task's
whole input in a hash table. Large tables are therefore shuffled first, into partitions of bounded size, and only hot
keys are pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentally.operators.bitmaps import build_dense_bitmap, members
from screentally.operators.frames import union_all
from screentally.operators.joins import LookupJoin, fits_broadcast
from screentally.operators.tasks import is_large, task_count

# Approximate row count at which a key is hot, and how often such a key is expected to appear in the sample.
HOT_ROWS = 200_000
HOT_KEY_SAMPLE_HITS = 100


def aggregate_by(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Sequence[Column],
    like: DataFrame | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Compute ``rows.groupBy(*key).agg(*aggregates)`` with bounded memory per task.

    Hot key detection scans a large input a second time. If ``rows`` is expensive to compute, pass a materialized table
    with a similar key distribution as ``like``. If ``may_be_hot`` is false, the full key is assumed not to be skewed
    and only its first column is checked for hot values.
    """
    like = rows if like is None else like
    shuffle_dfs, preaggregate_dfs = _split_by_skew(rows, key, like, may_be_hot)
    groups = [
        *(
            repartition_by_key_prefix(df, key, like).groupBy(*key, "_piece")
            for df in shuffle_dfs
        ),
        *(df.groupBy(*key) for df in preaggregate_dfs),
    ]
    return union_all(grouped.agg(*aggregates).drop("_piece") for grouped in groups)


def aggregate_matching_rows(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Sequence[Column],
    lookup_df: DataFrame,
    join_key: str,
) -> DataFrame:
    """Apply :func:`aggregate_by` to the rows whose ``join_key`` is in ``lookup_df``.

    ``join_key`` must be part of ``key``. The join and the aggregation share one shuffle.
    """
    if (
        matched_df := try_semi_join_without_shuffle(rows, lookup_df, join_key)
    ) is not None:
        return aggregate_by(matched_df, key, aggregates, like=rows)
    shuffle_dfs, preaggregate_dfs = _split_by_skew(rows, key, rows)
    groups = [
        *(
            LookupJoin(df, [join_key]).grouped_matches(lookup_df, key)
            for df in shuffle_dfs
        ),
        *(
            LookupJoin(df, [join_key]).matches(lookup_df).groupBy(*key)
            for df in preaggregate_dfs
        ),
    ]
    return union_all(grouped.agg(*aggregates).drop("_piece") for grouped in groups)


def with_aggregate(
    rows: DataFrame, key: Sequence[str], output_col: str, aggregate: Column
) -> DataFrame:
    """Add the per-key ``aggregate`` to each row of a large table, using one shuffle that excludes hot keys."""
    shuffle_dfs, preaggregate_dfs = _split_by_skew(rows, key, rows)
    window_agg = aggregate.over(Window.partitionBy(*key, "_piece"))
    key_struct = F.struct(*key).alias("_key")
    result_dfs = [
        repartition_by_key_prefix(df, key, rows)
        .withColumn(output_col, window_agg)
        .drop("_piece")
        for df in shuffle_dfs
    ]
    for df in preaggregate_dfs:
        agg_df = (
            df.groupBy(*key)
            .agg(aggregate.alias(output_col))
            .select(key_struct, output_col)
        )
        result_dfs.append(
            df.select("*", key_struct)
            .join(F.broadcast(agg_df), "_key")
            .select(*rows.columns, output_col)
        )
    return union_all(result_dfs)


def repartition_by_key_prefix(
    rows: DataFrame, key: Sequence[str], like: DataFrame
) -> DataFrame:
    """Repartition a large table for a window or aggregation over ``key`` and the added salt column ``_piece``.

    The full key must have no hot values. Rows are partitioned by its first column, whose hot values are salted. This
    colocates similar rows, such as those of one user or movie. Hashing the full key would scatter them, and
    compression would worsen as the number of partitions grows.
    """
    if len(key) == 1:
        return rows.repartition(task_count(like), *key).withColumn("_piece", F.lit(0))
    return LookupJoin(like, key[:1]).deal(rows, key)


def try_semi_join_without_shuffle(
    rows: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame | None:
    """Return the rows whose ``join_key`` is in ``lookup_df``, or None if that would require a shuffle.

    A hash table of ids takes over ten times their stored size, so a large set of ids is converted to a bitmap even if
    Spark could broadcast it directly.
    """
    can_broadcast = fits_broadcast(lookup_df)
    is_small = can_broadcast and task_count(lookup_df) <= 1
    prefer_bitmap = (
        not is_small
        and task_count(rows) > 1
        and lookup_df.dtypes == rows.select(join_key).dtypes
    )
    if (
        prefer_bitmap
        and (bitmap_df := build_dense_bitmap(lookup_df, join_key)) is not None
    ):
        return members(rows, F.col(join_key), bitmap_df)
    return LookupJoin(rows, [join_key]).matches(lookup_df) if can_broadcast else None


def find_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key, detected by sampling."""
    sample_df = rows.select(F.xxhash64(*key).alias("hash")).sample(
        HOT_KEY_SAMPLE_HITS / HOT_ROWS, seed=0
    )
    return [
        row.hash
        for row in sample_df.groupBy("hash")
        .count()
        .filter(F.col("count") >= HOT_KEY_SAMPLE_HITS)
        .collect()
    ]


def _split_by_skew(
    rows: DataFrame, key: Sequence[str], like: DataFrame, may_be_hot: bool = True
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split into rows to shuffle directly and rows to pre-aggregate. Either list may be empty; no key is in both."""
    if not is_large(like):
        return [], [rows]
    key_hash = F.xxhash64(*key)
    hot_hashes = find_hot_key_hashes(like, key) if may_be_hot else []
    return (
        (
            [rows.filter(~key_hash.isin(hot_hashes))],
            [rows.filter(key_hash.isin(hot_hashes))],
        )
        if hot_hashes
        else ([rows], [])
    )
