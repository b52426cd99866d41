"""Readers for a data directory: the initial dump and incremental deliveries as typed, uncleaned Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from screentally.model import SOURCE_FILES


class RawTables(Mapping[str, DataFrame]):
    """Lazy mapping of the six ``raw_<name>.parquet`` tables in a data directory, keyed by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return _read(
            self._spark, self._data_dir, f"raw_{name}", SOURCE_FILES[name].schema
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_FILES)

    def __len__(self) -> int:
        return len(SOURCE_FILES)


def delivery_schema(source_name: str) -> str:
    """Return the schema of 'ratings' or 'movies' deliveries. Rows with the same ``delivered_at`` form one delivery."""
    return f"{SOURCE_FILES[source_name].schema}, delivered_at timestamp_ntz"


def read_deliveries(spark: SparkSession, data_dir: str, source_name: str) -> DataFrame:
    """Read all 'ratings' or 'movies' rows delivered after the initial dump."""
    return _read(spark, data_dir, f"weekly_{source_name}", delivery_schema(source_name))


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV records, each with its source file name."""
    return _read(
        spark,
        data_dir,
        "csv_records",
        "line_no bigint, file_name string, csv_text string",
    )


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
