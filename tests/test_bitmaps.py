"""Test bitmap-based filtering and row numbering, which avoid shuffling large tables when their IDs are dense."""

import pytest
from pyspark.sql import functions as F

from screentally.operators import bitmaps, tasks
from screentally.operators.dedup import deduplicate_matching
from screentally.operators.frames import create_small_df
from screentally.operators.ranking import number_rows, number_materialized_rows
from screentally.session import settings
from screentally.storage.scratch import materialize
from tests.support import executed_plan, capture_input_rows, collect_sorted

IDS = [-(2**63), *(value for value in range(-3_000, 3_000) if value % 7), 2**63 - 1]


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(tasks, "TASK_BYTES", 2_048)


def materialize_ids(spark, ids, column_name):
    return materialize(
        create_small_df(
            spark, [(value,) for value in ids], f"{column_name} bigint"
        ).repartition(3)
    )


def test_duplicate_line_numbers_get_unique_row_ids(spark):
    ids = sorted([*IDS, 1, 1])
    numbered_df = number_materialized_rows(materialize_ids(spark, ids, "line_no"))
    assert collect_sorted(numbered_df.select("row_id", "line_no")) == list(
        enumerate(ids, start=1)
    )


def test_row_numbering_avoids_extra_scan_for_row_count(spark):
    lines_df = materialize_ids(spark, IDS, "line_no")
    with capture_input_rows(spark) as input_row_counts:
        assert collect_sorted(
            number_materialized_rows(lines_df).select("row_id", "line_no")
        ) == list(enumerate(IDS, start=1))
    assert input_row_counts.count(len(IDS)) == 3


@pytest.mark.parametrize(
    "kept", ["line_no IS NULL OR line_no <> 0", "line_no IS NULL", "line_no = 0"]
)
def test_null_line_numbers_and_empty_input_match_non_bitmap_numbering(spark, kept):
    lines_df = materialize_ids(spark, [None, *IDS], "line_no").filter(kept)
    assert collect_sorted(number_materialized_rows(lines_df)) == collect_sorted(
        number_rows(lines_df)
    )


def test_bitmap_is_not_built_for_sparse_ids_or_too_many_blocks(spark, monkeypatch):
    assert bitmaps.build_dense_bitmap(spark.range(0, 10**6, 1_000), "id") is None
    monkeypatch.setattr(bitmaps, "MAX_BLOCKS", 5)
    assert bitmaps.build_dense_bitmap(spark.range(10_000), "id") is None


@pytest.mark.parametrize("has_bitmap", [True, False])
def test_deduplication_keeps_first_matching_rows_with_or_without_bitmap(
    spark, monkeypatch, has_bitmap
):
    if not has_bitmap:
        monkeypatch.setattr(bitmaps, "MAX_BLOCKS", 0)
    movie_ids = [None, IDS[0], IDS[-1], 2**40, *range(-1_500, 1_500)]
    known_ids = set(IDS)
    rows = [
        (line_no, line_no % len(movie_ids) // 3, movie_id)
        for line_no, movie_id in enumerate(movie_ids * 2)
    ]
    df = materialize(
        create_small_df(spark, rows, "line_no bigint, user_id bigint, movie_id bigint")
    )
    deduped_df = deduplicate_matching(
        df,
        ["user_id", "movie_id"],
        materialize_ids(spark, [None, 1, *IDS], "movie_id"),
        "movie_id",
    )
    actual = collect_sorted(deduped_df.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in actual] == [
        row for row in rows[: len(movie_ids)] if row[2] in known_ids
    ]
    if has_bitmap:
        assert len(
            {(user_id, partition_id) for _, user_id, _, partition_id in actual}
        ) < 1.2 * len({user_id for _, user_id, _, _ in actual})


@pytest.mark.parametrize("step, has_bitmap", [(2, True), (2_000, False)])
def test_large_id_set_under_broadcast_threshold_uses_bitmap_when_dense(
    spark, step, has_bitmap
):
    known_ids = range(-3_000 * step, 3_000 * step, step)
    rows = list(enumerate([None, *range(-1_000 * step, 1_000 * step, step // 2)]))
    df = materialize(create_small_df(spark, rows, "line_no bigint, movie_id bigint"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        deduped_df = deduplicate_matching(
            df,
            ["movie_id"],
            materialize_ids(spark, [None, 0, *known_ids], "movie_id"),
            "movie_id",
        )
        plan = executed_plan(deduped_df)
        assert collect_sorted(deduped_df) == [
            row for row in rows if row[1] in known_ids
        ]
    assert ("_words" in plan) == has_bitmap and "SortMergeJoin" not in plan
