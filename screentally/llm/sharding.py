"""Contiguous shards of near-equal size, cut from global prefix sums. Only built-in functions are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screentally.llm.columns import null_to_empty
from screentally.llm.prefix_sums import compute_prefix_sums

# What a record takes in a shard besides its text.
RECORD_HEADER_BYTES = 8


def record_size(text: Column | str = "text") -> Column:
    """The UTF-8 bytes of the text, none if it is null, plus the record's header."""
    return F.octet_length(null_to_empty(text)).cast("bigint") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """``shard, slot, size, record``: each row, whole in the struct ``record``, with its place from 0 in its shard.

    Rows are laid end to end in ``order`` and the line is cut into ``shards`` equal lengths. A row goes where its
    middle lies, so a shard misses its target by at most the largest row, and a very long text can leave shards
    empty. The rows are shuffled once, by the sort.

    By default rows are measured by :func:`record_size` and ordered by id, nulls first, then by a hash of the text.
    Rows that tie get neighbouring slots, and repeats all stay. A null or negative size counts as 0. No rows give
    no rows. Input columns may have any name, as they stay inside ``record``.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    measured = docs.select(
        F.struct("*").alias("record"),
        F.greatest(record_size() if size is None else size, F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.struct(*(order or ["doc_id", F.xxhash64("text")])).alias("key"),
    )
    keys = [F.col("key")[name] for name in measured.schema["key"].dataType.names]
    line = compute_prefix_sums(measured, keys, F.col("size"))

    # Decimals, because bytes times shards can pass 64 bits.
    middle = (2 * F.col("before") + F.col("size")).cast("decimal(20,0)")
    shard = F.least(
        F.call_function("div", middle * shards, F.lit(max(2 * line.total, 1))),
        F.lit(shards - 1),
    )
    # Partitions and shards are both contiguous, so there are fewer pieces than the two together.
    pieces = (
        line.rows.groupBy("part", shard.cast("int").alias("shard"))
        .agg(F.min("index").alias("first"), F.max("index").alias("last"))
        .withColumn("shard_start", F.min("first").over(Window.partitionBy("shard")))
    )
    return (
        line.rows.join(F.broadcast(pieces), "part")
        .filter(F.col("index").between(F.col("first"), F.col("last")))
        .select(
            "shard",
            (F.col("index") - F.col("shard_start")).alias("slot"),
            "size",
            "record",
        )
    )


def write_shards(assigned: DataFrame, folder: str) -> DataFrame:
    """Write what :func:`assign_shards` returned as ``shard=N`` below a new folder; return ``shard, records, size``.

    Nothing is shuffled again, so a large shard has several files, each in the order of its ``slot`` column.
    """
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    written = assigned.sparkSession.read.schema(assigned.schema).parquet(folder)
    return written.groupBy("shard").agg(
        F.count("*").alias("records"), F.sum("size").alias("size")
    )
