"""Deduplication that keeps the first occurrence in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.operators.aggregates import (
    aggregate_by,
    aggregate_matching_rows,
    with_aggregate,
)
from screentally.operators.joins import join_lookup
from screentally.operators.tasks import is_large
from screentally.storage.scratch import materialize


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``line_no`` for each key, treating nulls as equal.

    ``dropDuplicates`` would keep an arbitrary row. This is an aggregation, so hot keys are reduced before the shuffle.
    """
    return aggregate_by(df, key, _first_row_aggregates(df.columns, key)).select(
        *df.columns
    )


def deduplicate_matching(
    df: DataFrame, key: Sequence[str], lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Apply :func:`deduplicate` to the rows whose ``join_key`` is in ``lookup_df``, adding the lookup's other columns.

    ``join_key`` must be part of ``key``.
    """
    columns = [*df.columns, *(name for name in lookup_df.columns if name != join_key)]
    return aggregate_matching_rows(
        df, key, _first_row_aggregates(columns, key), lookup_df, join_key
    ).select(*columns)


def deduplicate_unseen(
    df: DataFrame,
    seen_df: DataFrame,
    key: Sequence[str],
    lookup_df: DataFrame,
    join_key: str,
) -> DataFrame:
    """Apply :func:`deduplicate` to the rows whose ``join_key`` is in ``lookup_df`` and whose key is not in ``seen_df``.

    Both filters and the deduplication share one shuffle.
    """
    union_df = df.unionByName(
        seen_df.select(*key, F.lit(True).alias("_seen")), allowMissingColumns=True
    )
    aggregates = [
        *_first_row_aggregates(df.columns, key),
        F.count("_seen").alias("_seen"),
    ]
    return (
        aggregate_matching_rows(
            union_df, key, aggregates, lookup_df.select(join_key), join_key
        )
        .filter("_seen = 0")
        .select(*df.columns)
    )


def mark_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``first_line_no``: the key's lowest line number for duplicates, or null for the first occurrence.

    A large table is shuffled once and materialized with the new column. For a small table, only the duplicate keys
    are materialized and joined back, which usually avoids shuffling ``df``.
    """
    first_line_no = F.col("first_line_no")
    columns = [
        *df.columns,
        F.when(first_line_no < F.col("line_no"), first_line_no).alias("first_line_no"),
    ]
    if is_large(df):
        return materialize(
            with_aggregate(df, key, "first_line_no", F.min("line_no")).select(*columns),
            compact=True,
        )
    keyed_df = df.withColumn("_key", F.struct(*key))
    duplicate_keys_df = materialize(
        aggregate_by(
            df,
            key,
            [F.min("line_no").alias("first_line_no"), F.count("*").alias("copies")],
        )
        .filter(F.col("copies") > 1)
        .select(F.struct(*key).alias("_key"), "first_line_no")
    )
    return join_lookup(keyed_df, duplicate_keys_df, ["_key"], "left").select(*columns)


def _first_row_aggregates(columns: Sequence[str], key: Sequence[str]) -> list[Column]:
    value_aggregates = (
        F.min_by(name, "line_no").alias(name)
        for name in columns
        if name not in (*key, "line_no")
    )
    return [F.min("line_no").alias("line_no"), *value_aggregates]
