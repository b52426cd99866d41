"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from screentally.analyses import ANALYSES
from screentally.cleaning.transform import load_cleaned_tables
from screentally.plans.report_batch import standard_reports
from tests.support import executed_plan, physical_plan


def find_scans(plan, column):
    """Return the column list of each Parquet scan that reads ``column``."""
    scans = [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    return [columns for columns in scans if column in columns]


@pytest.mark.parametrize("name", [*standard_reports()])
def test_reports_scan_ratings_at_most_once_without_python_udfs_or_cross_joins(
    spark, small_data, name
):
    plan = executed_plan(ANALYSES[name](load_cleaned_tables(spark, small_data)))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert len(find_scans(plan, "rating")) <= 1


def test_movie_report_shuffles_raw_ratings_once_and_joins_only_aggregates(
    spark, small_data, no_broadcast
):
    plan = physical_plan(
        ANALYSES["top_rated_movies"](load_cleaned_tables(spark, small_data))
    )
    assert plan.count("Join") == 1 and plan.count("hashpartitioning(user_id") == 1


def test_score_matrix_is_shuffled_once(spark, small_data):
    assert (
        physical_plan(load_cleaned_tables(spark, small_data).first_scores).count(
            "hashpartitioning(movie_id"
        )
        == 1
    )
