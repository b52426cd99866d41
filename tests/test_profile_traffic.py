"""Test that duplicate detection on a large table co-locates similar rows while still spreading out hot keys."""

from screentally.cleaning.genome import clean_genome_scores
from screentally.operators import tasks
from screentally.operators.aggregates import aggregate_by
from screentally.storage.scratch import materialize
from tests.support import capture_shuffle_rows


def test_scores_are_shuffled_once_without_auto_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(tasks, "TASK_BYTES", 2_048)
    scores = spark.range(6_000).selectExpr(
        "id line_no", "id DIV 50 movie_id", "id % 50 tag_id", "0.5D relevance"
    )
    raw = materialize(scores)
    movies = spark.range(100).toDF("movie_id")
    descriptors = spark.range(40).toDF("tag_id")
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        valid_line_nos = sorted(
            row.line_no
            for row in clean_genome_scores(raw, movies, descriptors).collect()
        )
    assert valid_line_nos == [line_no for line_no in range(5_000) if line_no % 50 < 40]
    assert [row_count for row_count in shuffle_row_counts if row_count > 1_000] == [
        4_000
    ]
