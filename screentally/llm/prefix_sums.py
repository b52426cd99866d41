"""Global row numbers and running totals, computed from the per-partition totals of a sorted DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentally.operators.frames import create_small_df
from screentally.storage.scratch import materialize


@dataclass(frozen=True)
class PrefixSums:
    """The result of :func:`compute_prefix_sums`.

    ``rows`` holds the input columns plus ``part`` (sorted partition ID), ``index`` (zero-based row number) and
    ``before`` (exclusive prefix sum). Only ``before`` requires a shuffle, which is limited to the columns selected with it.
    """

    rows: DataFrame
    count: int
    total: int


def compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> PrefixSums:
    """Sort ``df`` by ``order_by`` and compute row numbers and prefix sums of the integer ``size`` column.

    The sorted rows are materialized because recomputing the sort could produce different partition boundaries. Apart
    from that, only one row per partition is collected and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("part").agg(
        F.min("place"), F.count("*"), F.sum(size)
    )
    offsets, count, total = [], 0, 0
    for partition_id, first_row_id, partition_rows, partition_total in sorted(
        partition_stats.collect()
    ):
        offsets.append((partition_id, count - first_row_id, total))
        count = count + partition_rows
        total = total + partition_total

    offsets_df = create_small_df(
        df.sparkSession, offsets, "part int, index_shift bigint, part_before bigint"
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result_df = sorted_df.join(F.broadcast(offsets_df), "part").select(
        *df.columns,
        "part",
        (F.col("place") + F.col("index_shift")).alias("index"),
        (F.col("part_before") + F.sum(size).over(running_window) - size).alias(
            "before"
        ),
    )
    return PrefixSums(result_df, count, total)
