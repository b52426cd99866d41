"""Shuffles whose partition count scales with the input size, keeping per-task memory bounded.

By default, Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. A sort or a hash
table then needs ten to thirty times that size in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame

from screentally.session import settings, shuffle_partitions

# Target bytes of stored input per task: about half a million ratings.
TASK_BYTES = 4 << 20
# A scan task may read this multiple of TASK_BYTES, so that partial aggregation before the shuffle stays effective.
SCAN_FACTOR = 8
# Approximate ratio of shuffled size to stored size.
SHUFFLE_FACTOR = 2

_UNKNOWN_SIZE = 2**63 - 1


def task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed for ``rows`` from the sizes of its plan's leaf relations."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return math.ceil(sum(size for size in sizes if size < _UNKNOWN_SIZE) / TASK_BYTES)


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` needs more than one task per core."""
    return task_count(rows) > rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_size(
    rows: DataFrame, *key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a large DataFrame for a join, window or aggregation on ``key``, which must have no hot values.

    For the smaller side of a join, pass the larger side as ``like``. Spark then co-partitions that side to match.
    """
    like = rows if like is None else like
    if not is_large(like):
        return rows
    # With fewer partitions than the session's shuffle partitions, a join would shuffle the rows again.
    return rows.repartition(
        max(task_count(like), shuffle_partitions(rows.sparkSession)), *key
    )


def sort_with_sized_partitions(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows globally, scaling the number of range partitions with the size of large inputs."""
    if is_large(rows):
        return rows.repartitionByRange(
            task_count(rows), *order_by
        ).sortWithinPartitions(*order_by)
    return rows.orderBy(*order_by)


def bounded_partition_sizes(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds partition sizes for every scan, join, aggregation and sort of ``tables``.

    Intended for multi-step jobs that run entirely within the context. Smaller sizes set on the session are preserved.
    """
    spark = tables[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_sizes = {
        "spark.sql.files.maxPartitionBytes": SCAN_FACTOR * TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_FACTOR * TASK_BYTES,
    }
    size_conf = {
        key: str(min(size, parse_bytes(spark.conf.get(key))))
        for key, size in max_sizes.items()
    }
    num_partitions = max(shuffle_partitions(spark), *map(task_count, tables))
    return settings(
        spark, {**size_conf, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


@contextmanager
def resident(dealt: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Cache a DataFrame already partitioned by ``key``, sorted within partitions, and unpersist it on exit.

    Caching is eager because Spark only relies on a cache's partitioning once it is populated.
    """
    cached = dealt.sortWithinPartitions(*key).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
