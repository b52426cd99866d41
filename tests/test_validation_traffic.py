"""Test which data file validation materializes. The records are synthetic, and some are deliberately malformed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from screentally.model import SOURCE_FILES
from screentally.session import settings
from screentally.sources import csv_lines
from screentally.sources.csv_files import CsvSource
from screentally.storage.scratch import materialize


def test_well_formed_file_is_validated_without_materializing_records(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df, **options):
        materialized_dfs.append(materialize(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_lines, "materialize", spy_materialize)
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n" + "1,2,3.5,4\n" * 100
    )
    assert (
        CsvSource(spark, str(tmp_path), SOURCE_FILES["ratings"]).inspect().row_count
        == 100
    )
    assert [df.count() for df in materialized_dfs] == [1]


@pytest.fixture
def saved_tables(spark, monkeypatch):
    """Capture the path, columns and row count of every Parquet table written during the test."""
    tables = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        df = spark.read.parquet(path)
        tables.append((Path(urlparse(path).path), df.columns, df.count()))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return tables


@pytest.mark.parametrize(
    "place, record, reason",
    [
        (0, "movieId,tagId,relevance", "bad_number"),
        (250, "1,2", "field_count"),
        (299, "1,x7,0.5", "bad_number"),
    ],
)
def test_malformed_record_is_located_without_materializing_records(
    spark, tmp_path, saved_tables, place, record, reason
):
    header = "movieId,tagId,relevance"
    valid_lines = ["1,2,0.5"] * 300
    (parts_dir := tmp_path / "genome-scores.csv").mkdir()
    (parts_dir / "part-2.csv").write_text("\n".join([header, "", *valid_lines]))
    (parts_dir / "part-10.csv").write_text(
        "\n".join(
            [header, *valid_lines[:place], record, *valid_lines[place:], '1,"2', header]
        )
    )
    source = CsvSource(spark, str(tmp_path), SOURCE_FILES["genome_scores"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = source.inspect()
    assert result.detail == f"3 of 603 records, first {reason} on line {303 + place}"
    assert [row_count for _, _, row_count in saved_tables] == [6]
    assert result == source.check()


def test_multiline_validation_does_not_materialize_records_or_leave_files(
    spark, tmp_path, saved_tables
):
    (tmp_path / "genome-tags.csv").write_text(
        "tagId,tag\n" + '1,"two\nlines"\n' * 50 + "x7,a\n2,b\n"
    )
    result = CsvSource(spark, str(tmp_path), SOURCE_FILES["genome_tags"]).inspect()
    assert result.detail == "1 of 52 records, first bad_number on line 102"
    assert saved_tables and not any(
        folder.exists() or "tag" in columns for folder, columns, _ in saved_tables
    )
