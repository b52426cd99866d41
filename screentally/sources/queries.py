"""Entry points that parse and validate the CSV records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.functions.numbers import parse_double, parse_integer_part
from screentally.model import SOURCE_FILES
from screentally.sources.csv_records import find_malformed_records, parse_valid_records
from screentally.sources.raw_tables import RawTables, read_csv_records
from screentally.storage.versions import output_folder


def scan_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid movie records as typed rows, with quoted titles preserved exactly."""
    return _scan_valid_records(spark, data_dir, "movies")


def scan_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rating records as typed rows, before deduplication and range checks."""
    return _scan_valid_records(spark, data_dir, "ratings")


def scan_tag_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid tag records as typed rows, preserving case and whitespace."""
    return _scan_valid_records(spark, data_dir, "tags")


def scan_link_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid link records, with external ids kept as their original strings.

    The movie id is parsed both as a double (``movie_key``) and as an exact integer (``movie_id``). Each is null if
    parsing fails.
    """
    movie_key = parse_double(F.col("movie_id")).alias("movie_key")
    movie_id = parse_integer_part(F.col("movie_id")).alias("movie_id")
    return _scan_valid_records(spark, data_dir, "links").select(
        "line_no", movie_key, movie_id, "imdb_id", "tmdb_id"
    )


def scan_genome_tag_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid genome tag (descriptor) records as typed rows."""
    return _scan_valid_records(spark, data_dir, "genome_tags")


def scan_genome_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid genome relevance score records as typed rows."""
    return _scan_valid_records(spark, data_dir, "genome_scores")


def quarantine_malformed_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table in ``target`` with every malformed record and its reason, and return it."""
    return output_folder(spark, target).replace(
        "quarantine", find_malformed_records(read_csv_records(spark, data_dir))
    )


def _scan_valid_records(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    return parse_valid_records(
        read_csv_records(spark, data_dir), SOURCE_FILES[source_name]
    )
