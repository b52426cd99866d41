"""Tests for the data written and scanned when extracting a source file. The records are synthetic; some are malformed."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from screentally.model import SOURCE_FILES
from screentally.session import settings
from screentally.sources.csv_files import CsvSource
from tests.support import physical_plan, capture_input_rows, collect_sorted

ROWS = 50_000


def test_line_numbers_add_negligible_storage_to_materialized_rows(spark, tmp_path):
    source = SOURCE_FILES["genome_scores"]
    records = (f"{i // 100},{i % 100},0.5\n" for i in range(ROWS))
    (tmp_path / source.file_name).write_text(
        "movieId,tagId,relevance\n" + "".join(records)
    )
    df = CsvSource(spark, str(tmp_path), source).rows()
    row_groups = [
        pq.read_metadata(urlparse(uri).path).row_group(0).to_dict()
        for uri in df.inputFiles()
    ]
    assert df.count() == ROWS
    assert (
        sum(
            column["total_compressed_size"]
            for group in row_groups
            for column in group["columns"]
        )
        < ROWS
    )


def test_materialized_lines_are_numbered_and_validated_in_one_scan(spark, tmp_path):
    (tmp_path / "genome-scores.csv").write_text(
        "movieId,tagId,relevance\n" + "1,2,0.5\n" * ROWS
    )
    with capture_input_rows(spark) as input_counts:
        assert (
            CsvSource(spark, str(tmp_path), SOURCE_FILES["genome_scores"])
            .check()
            .row_count
            == ROWS
        )
    # One scan of the raw text and one of the materialized rows.
    assert input_counts.count(ROWS + 1) == 2


@pytest.mark.parametrize(
    "name, records, lines, fault",
    [
        ("genome_scores", [], [], None),
        (
            "genome_scores",
            ["", "NA,NA,NA", ",,", "\r", "1,2,0.5", "1,2,0.5"],
            [3, 4, 6, 7],
            None,
        ),
        (
            "genome_scores",
            ["", "movieId,tagId,relevance", "1,2"],
            [3, 4],
            "2 of 2 records, first bad_number on line 3",
        ),
        (
            "links",
            ["movieId,imdbId,tmdbId", "", "movieId,imdbId,tmdbId", "1,,"],
            [2, 4, 5],
            None,
        ),
    ],
)
def test_validation_covers_exactly_the_returned_rows(
    spark, tmp_path, name, records, lines, fault
):
    source = SOURCE_FILES[name]
    (tmp_path / source.file_name).write_text(
        "\n".join([",".join(source.header), *records])
    )
    csv_source = CsvSource(spark, str(tmp_path), source)
    assert (csv_source.check().row_count, csv_source.check().detail) == (
        None if fault else len(lines),
        fault,
    )
    assert sorted(row.line_no for row in csv_source.rows().collect()) == lines


def test_part_files_in_one_task_are_numbered_without_reading_path_column(
    spark, tmp_path
):
    (parts_dir := tmp_path / "genome-scores.csv").mkdir()
    for part_index, records in enumerate(
        ["1,1,0\n", "", "2,1,0\n\nNA,1,0\n", "3,1,0\n3,1,0\n"]
    ):
        (parts_dir / f"{part_index}.csv").write_text(
            f"movieId,tagId,relevance\n{records}"
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        df = CsvSource(spark, str(tmp_path), SOURCE_FILES["genome_scores"]).rows()
    assert collect_sorted(df.select("line_no", "movie_id")) == [
        (2, 1),
        (3, 2),
        (6, 3),
        (7, 3),
        (5, None),
    ]
    assert "part#" not in physical_plan(df)
