"""Backfill a streaming job by replaying historical data in chunks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.storage.files import COMPACT_PARQUET_OPTIONS
from screentally.streaming.job import StreamJob


def backfill(
    job: StreamJob,
    sources: Mapping[str, DataFrame],
    order_col: str,
    num_chunks: int = 3,
) -> DataFrame:
    """Replay each source DataFrame into its input folder in ``order_col`` order and return the job's result.

    The job stops after each chunk and resumes from its checkpoint for the next, as it does between deliveries.
    """
    chunks = {
        input_dir: _split_into_ranges(df, order_col, num_chunks)
        for input_dir, df in sources.items()
    }
    for chunk_index in range(num_chunks):
        for input_dir in sources:
            chunks[input_dir][chunk_index].write.options(
                **COMPACT_PARQUET_OPTIONS
            ).mode("append").parquet(input_dir)
        job.catch_up()
    return job.result()


def _split_into_ranges(df: DataFrame, order_col: str, parts: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ``order_col`` ranges of roughly equal size. Equal values stay in one range."""
    quantiles = F.percentile_approx(
        order_col, [part / parts for part in range(1, parts + 1)], 100
    )
    # Collect the bounds as strings, since a collected timestamp would become a literal in the local time zone.
    bounds = df.agg(quantiles.cast("array<string>")).first()[0]
    if bounds is None:
        return [df] * parts
    chunks = []
    for bound in bounds[:-1]:
        in_range = F.col(order_col) <= F.lit(bound).cast(df.schema[order_col].dataType)
        chunks.append(df.filter(in_range))
        df = df.filter(~in_range)
    return [*chunks, df]
