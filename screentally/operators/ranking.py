"""Distributed row numbering and ranking that never sort a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentally.operators import bitmaps
from screentally.operators.tasks import (
    repartition_by_size,
    sort_with_sized_partitions,
    task_count,
)
from screentally.storage.scratch import materialize

# A position's bits encode a path in a radix tree. Positions are unique, so a block holds at most 2^16 rows, each node
# on the two levels above has at most 2^20 children, and the top level has at most 256 nodes.
BLOCK_BITS = 16
GROUP_BITS = 20
LEVELS = 3
# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id above them.
ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def number_rows(
    df: DataFrame, position_col: str = "line_no", output_col: str = "row_id"
) -> DataFrame:
    """Assign consecutive row numbers from 1, ordered by a unique bigint ``position_col`` that may have gaps.

    Rows are numbered within blocks of adjacent positions, then offset by the row count of all preceding blocks.
    """
    with_block = df.withColumn("_block", F.shiftright(position_col, BLOCK_BITS))
    offsets = _offsets(with_block.groupBy("_block").count())
    row_in_block = F.row_number().over(
        Window.partitionBy("_block").orderBy(position_col)
    )
    # Number before joining, or the table would be reshuffled to match the partition count of the offsets.
    numbered = repartition_by_size(with_block, "_block").withColumn(
        "_place", row_in_block
    )
    return numbered.join(offsets, "_block").select(
        *df.columns, (F.col("_offset") + F.col("_place")).alias(output_col)
    )


def number_materialized_rows(
    df: DataFrame, position_col: str = "line_no", output_col: str = "row_id"
) -> DataFrame:
    """Number rows like :func:`number_rows`, for a DataFrame that is cheap to rescan.

    If the positions fit in a bitmap, row numbers are looked up there without shuffling the rows.
    """
    # Positions must be unique, since duplicates would get the same row number.
    bitmap = (
        bitmaps.build_dense_bitmap(df, position_col, unique=True)
        if task_count(df) > 1
        else None
    )
    if bitmap is None:
        return number_rows(df, position_col, output_col)
    block_counts = bitmap.select("_block", bitmaps.block_cardinality().alias("count"))
    with_block = df.withColumn("_block", bitmaps.block_index(F.col(position_col)))
    return with_block.join(
        F.broadcast(bitmap.join(_offsets(block_counts), "_block")), "_block"
    ).select(
        *df.columns,
        (F.col("_offset") + bitmaps.rank_in_block(F.col(position_col))).alias(
            output_col
        ),
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 by any total order.

    A distributed sort gives each row an increasing position. The result is materialized because recomputing the sort
    could choose different partition bounds. Adding each partition's offset then needs no further shuffle of the rows.
    """
    sorted_df = materialize(
        sort_with_sized_partitions(df, *order_by).withColumn(
            "_position", F.monotonically_increasing_id()
        )
    )
    with_block = sorted_df.withColumn("_block", F.shiftright("_position", ROW_BITS))
    offsets = F.broadcast(_offsets(with_block.groupBy("_block").count()))
    row_in_block = F.col("_position") % 2**ROW_BITS + 1
    return with_block.join(offsets, "_block").select(
        *df.columns, (F.col("_offset") + row_in_block).alias(rank_col)
    )


def _offsets(block_counts: DataFrame) -> DataFrame:
    """Return ``_block, _offset``, where the offset is the exclusive prefix sum of the block row counts.

    It is computed hierarchically, by summing the rows in the preceding siblings of a block and of its ancestors.
    """
    path = F.array(
        *(F.shiftright("_block", level * GROUP_BITS) for level in range(LEVELS))
    )
    paths = block_counts.select(
        "_block", "count", F.posexplode(path).alias("level", "node")
    )
    parent = F.when(F.col("level") < LEVELS - 1, F.shiftright("node", GROUP_BITS))
    running_total = F.sum("rows").over(
        Window.partitionBy("level", parent).orderBy("node")
    )
    node_offsets = (
        paths.groupBy("level", "node")
        .agg(F.sum("count").alias("rows"))
        .select("level", "node", (running_total - F.col("rows")).alias("before"))
    )
    return (
        paths.join(node_offsets, ["level", "node"])
        .groupBy("_block")
        .agg(F.sum("before").alias("_offset"))
    )
