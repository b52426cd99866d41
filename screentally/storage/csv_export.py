"""CSV export that round-trips without changing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentally.storage.files import Location, OwnedFolder

_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}


def write_csv(rows: DataFrame, path: str, *folders: str, **options: str) -> None:
    """Write UTF-8 CSV to a new folder, encoding null as an empty field and the empty string as two quotes.

    Each partition becomes a part file with a header, and sorting the files by name preserves row order. ``folders``
    names the partition columns, which are written as subfolders. ``options``, such as ``compression``, are passed
    to Spark's CSV writer.
    """
    rows.write.options(
        **_DIALECT,
        **options,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
    ).save(path, "csv", partitionBy=list(folders) or None)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a single CSV file in the format of :func:`write_csv`. Runs in one task, so use only for bounded results."""
    staging_dir = OwnedFolder(Location(rows.sparkSession, f"{path}.parts"))
    write_csv(rows.coalesce(1), (staging_dir / "rows").uri)
    (part_file,) = (
        name for name in (staging_dir / "rows").names() if name.endswith(".csv")
    )
    staging_dir.hand_over(f"rows/{part_file}", Location(rows.sparkSession, path))
    staging_dir.remove()


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_csv` or :func:`write_csv_file`, with every column as a string."""
    return spark.read.options(**_DIALECT, multiLine=True).csv(path)
