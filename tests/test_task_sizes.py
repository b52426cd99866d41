"""Test that multi-stage jobs use more partitions than the session default when their input tables are large."""

from datetime import datetime

import pytest

from screentally.cleaning.transform import load_cleaned_tables
from screentally.incremental.ratings import RatingStore, read_known_movies
from screentally.model import TABLES
from screentally.models.descriptor_prediction import predict_descriptor_scores
from screentally.operators import tasks
from screentally.plans.report_batch import export_reports
from screentally.session import settings
from screentally.sources.raw_tables import read_deliveries
from screentally.storage.versions import output_folder
from screentally.tables import TableSet
from tests.datasets import numbered, write_data_folder
from tests.support import capture_rows_per_task

ROWS = 3_000


@pytest.fixture(autouse=True)
def tiny_tasks(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(tasks, "TASK_BYTES", 12_000)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, single_partition_conf):
        yield


def spread_line_numbers(*rows):
    """Space out line numbers to mimic a large file, since adjacent lines are assigned row IDs in the same task."""
    return [(line_no * 1_001, *row) for line_no, *row in numbered(*rows)]


@pytest.fixture(scope="module")
def flat_data(tmp_path_factory):
    """Write a dataset with one rating, tag and score per movie, so that aggregation does not reduce the row count."""
    ids = [i * 2_654_435_761 % 2**40 for i in range(ROWS)]
    return write_data_folder(
        tmp_path_factory.mktemp("flat"),
        raw_movies=spread_line_numbers(
            *((key, f"F{key % 50} (2000)", "Drama") for key in ids)
        ),
        raw_ratings=spread_line_numbers(*((key, key, 4.0, key % 10**9) for key in ids)),
        raw_tags=spread_line_numbers(
            *((key, key, f"tag {key % 7}", key % 10**9) for key in ids)
        ),
        raw_genome_tags=spread_line_numbers((1, "quiet")),
        raw_genome_scores=spread_line_numbers(*((key, 1, 0.5) for key in ids)),
        weekly_ratings=spread_line_numbers(
            *((key, key, 3.0, 10**9 + key % 10**6, datetime(2024, 1, 7)) for key in ids)
        ),
    )


@pytest.fixture(scope="module")
def tables(spark, flat_data):
    cleaned_tables = load_cleaned_tables(spark, flat_data)
    cleaned_tables.compute_once(*TABLES, "first_scores")
    return cleaned_tables


def test_bounded_partition_sizes_keeps_smaller_limits_and_restores_conf(spark, tables):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        original_conf = spark.conf.getAll
        with tasks.bounded_partition_sizes(tables.ratings):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(
                tasks.task_count(tables.ratings)
            )
        assert spark.conf.getAll == original_conf


def test_descriptor_prediction_splits_tables_across_tasks(spark, tables):
    with capture_rows_per_task(spark) as rows_per_task:
        predictions = predict_descriptor_scores(tables)
    assert [row.prediction for row in predictions.collect()] == [0.5] * (ROWS // 5)
    assert 0 < max(rows_per_task) < ROWS


def test_report_batch_splits_tables_across_tasks(spark, tables):
    with capture_rows_per_task(spark) as rows_per_task:
        index = export_reports(TableSet(tables), output_folder(spark))
    assert {row.report: row.row_count for row in index.collect()}[
        "rolling_movie_rating"
    ] == ROWS
    assert 0 < max(rows_per_task) < ROWS


def test_merge_splits_delivery_across_tasks(spark, flat_data, tables):
    store = RatingStore(output_folder(spark))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        store.start(tables.ratings)
    with capture_rows_per_task(spark) as rows_per_task:
        report = store.merge(
            read_deliveries(spark, flat_data, "ratings"),
            read_known_movies(spark, flat_data),
        )
    assert [(row.inserted, row.table_rows) for row in report.collect()] == [
        (ROWS, 2 * ROWS)
    ]
    assert 0 < max(rows_per_task) < ROWS
