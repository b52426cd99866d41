"""Tests that each query with a SQL definition returns the same result as that definition."""

import pytest

from screentally import analyses
from screentally.definitions import load_definition, find_definition_files
from tests.support import assert_matches_sql

DEFINITION_FILES = find_definition_files()
QUERIES = {
    name: query for name, query in analyses.QUERIES.items() if name in DEFINITION_FILES
}
# These jobs read and write many tables. Here they run on the edge-case data; they also have dedicated test modules.
JOB_PACKAGES = ("incremental", "streaming", "plans")
NON_JOB_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] not in JOB_PACKAGES
]


def check(spark, data_dir, name):
    is_ordered = any(
        line.startswith("ORDER BY")
        for line in DEFINITION_FILES[name].read_text(encoding="utf-8").splitlines()
    )
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, load_definition(name), is_ordered
    )


@pytest.mark.parametrize("name", NON_JOB_QUERIES)
def test_matches_sql_on_sample_data(spark, medium_data, name):
    check(spark, medium_data, name)


@pytest.mark.parametrize(
    "name",
    [
        "clean_genome_scores",
        "merge_weekly_ratings",
        "stream_tag_rating_matches",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, awkward_data, no_broadcast, name):
    check(spark, awkward_data, name)


@pytest.mark.parametrize(
    "name",
    [
        "audit_keys",
        "audit_references",
        "audit_domains",
        "weighted_movie_ranking",
        "merge_weekly_ratings",
        "duplicate_movie_groups",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    check(spark, empty_data, name)
