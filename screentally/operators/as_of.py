"""An as-of join that avoids skew when one key has a very long history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize

# A time bucket is 2^20 seconds, about twelve days. Ten thousand years are about 300,000 buckets.
TIME_BUCKET_BITS = 20


def join_as_of(
    events_df: DataFrame,
    history_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each event the ``value_col`` of its key's latest history row at or before its ``time_col``, or null.

    ``time_col`` is in whole seconds. ``history_df`` must have at most one row per key and second, and no null values.
    One window runs within a time bucket and another over one row per bucket, so both are bounded by the time range
    regardless of key skew. Both inputs are read more than once.
    """
    event_times_df = events_df.select(*key, time_col).dropna().distinct()
    matched_history_df = join_lookup(
        history_df.select(*key, time_col, value_col),
        event_times_df.select(*key).distinct(),
        key,
        "semi",
    )
    timeline_df = materialize(
        matched_history_df.unionByName(
            event_times_df, allowMissingColumns=True
        ).withColumn("_span", F.shiftright(time_col, TIME_BUCKET_BITS))
    )
    is_event = F.col(value_col).isNull()

    prior_buckets_window = (
        Window.partitionBy(*key)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values_df = (
        timeline_df.groupBy(*key, "_span")
        .agg(F.max_by(value_col, F.when(~is_event, F.col(time_col))).alias("_closing"))
        .select(
            *key,
            "_span",
            F.last("_closing", ignorenulls=True)
            .over(prior_buckets_window)
            .alias("_opening"),
        )
    )
    within_bucket_window = (
        Window.partitionBy(*key, "_span")
        .orderBy(time_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values_df = materialize(
        timeline_df.withColumn(
            "_latest", F.last(value_col, ignorenulls=True).over(within_bucket_window)
        )
        .filter(is_event)
        .join(opening_values_df, [*key, "_span"])
        .select(*key, time_col, F.coalesce("_latest", "_opening").alias(value_col))
    )
    return join_lookup(events_df, as_of_values_df, [*key, time_col], "left")
