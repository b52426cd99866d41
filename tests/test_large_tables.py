"""Tests for the large-table code paths, triggered by lowering the target input size per task."""

import pytest
from pyspark.sql import functions as F

from screentally.cleaning import queries as cleaning
from screentally.definitions import load_definition
from screentally.operators import aggregates, tasks
from screentally.operators.dedup import mark_duplicates
from screentally.operators.joins import join_lookup
from screentally.operators.ranking import number_rows
from screentally.storage.scratch import materialize
from tests.support import assert_matches_sql, capture_shuffle_rows, collect_sorted

ROWS = 6_000


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(tasks, "TASK_BYTES", 2_048)


@pytest.fixture(scope="module")
def lines(spark):
    """Return a DataFrame in which a third of the rows have a null key and each non-null key appears twice."""
    key = F.when(F.col("id") % 3 > 0, F.col("id") % (ROWS // 2))
    return materialize(
        spark.range(ROWS).select(
            (F.col("id") * 5_000).alias("line_no"), key.alias("key")
        )
    )


def partition_sizes(df):
    return [len(partition) for partition in df.rdd.glom().collect()]


def test_number_rows_shuffles_once_and_scales_partitions(spark, lines):
    with capture_shuffle_rows(spark) as shuffle_counts:
        numbered_df = number_rows(lines)
        assert all(
            row.row_id == row.line_no // 5_000 + 1 for row in numbered_df.collect()
        )
    assert shuffle_counts.count(ROWS) == 1
    assert numbered_df.rdd.getNumPartitions() >= tasks.task_count(lines)


def test_aggregate_by_preaggregates_hot_key_and_scales_partitions(
    spark, lines, monkeypatch
):
    monkeypatch.setattr(aggregates, "HOT_ROWS", 500)
    with capture_shuffle_rows(spark) as shuffle_counts:
        counts_df = aggregates.aggregate_by(
            lines, ["key"], [F.count("*").alias("count")]
        )
        actual = collect_sorted(counts_df)
    assert actual == collect_sorted(lines.groupBy("key").count())
    assert max(
        shuffle_counts
    ) == ROWS * 2 // 3 and counts_df.rdd.getNumPartitions() >= tasks.task_count(lines)


def test_mark_duplicates_shuffles_once_excluding_hot_key(spark, lines, monkeypatch):
    monkeypatch.setattr(aggregates, "HOT_ROWS", 500)
    with capture_shuffle_rows(spark) as shuffle_counts:
        marked = mark_duplicates(lines, ["key"]).collect()
    first_lines = dict(lines.groupBy("key").min("line_no").collect())
    assert len(marked) == ROWS
    assert all(
        duplicate_of == (first_lines[key] if first_lines[key] < line else None)
        for line, key, duplicate_of in marked
    )
    assert [count for count in shuffle_counts if count > ROWS // 2] == [ROWS * 2 // 3]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_shuffles_facts_once_and_scales_partitions(spark, lines, how):
    lookup_df = spark.range(0, ROWS // 2, 2).toDF("key")
    with capture_shuffle_rows(spark) as shuffle_counts:
        joined_df = join_lookup(lines, lookup_df, ["key"], how)
        actual = collect_sorted(joined_df)
    assert actual == collect_sorted(lines.join(lookup_df, "key", how))
    assert len([count for count in shuffle_counts if count > ROWS // 2]) == 1
    assert joined_df.rdd.getNumPartitions() >= tasks.task_count(lines)


def test_clean_ratings_scales_partitions_with_input_size(spark, awkward_data):
    cleaned_df = cleaning.clean_ratings(spark, awkward_data)
    assert_matches_sql(cleaned_df, awkward_data, load_definition("clean_ratings"))
    sizes = partition_sizes(cleaned_df)
    assert len(sizes) > 8 and max(sizes) < 0.2 * sum(sizes)
