"""Extract stage: validate and read the six CSV files in a source folder."""

from __future__ import annotations

import csv
import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.functions.numbers import parse_double
from screentally.model import SOURCE_FILES, SourceFile
from screentally.operators.frames import create_small_df
from screentally.operators.sampling import Sample, sample_exact
from screentally.session import run_concurrently
from screentally.sources.csv_lines import (
    MixedHeadersError,
    ParseResult,
    ParseStats,
    has_open_quotes,
    read_header_line,
    read_parsed_lines,
    read_records,
    scan_parse_stats,
    compute_parse_stats,
)
from screentally.sources.csv_records import parse_records
from screentally.storage.files import Location
from screentally.storage.scratch import materialize_result, scratch_scope

log = logging.getLogger(__name__)

SAMPLED_SOURCES = ("ratings", "genome_scores")


@dataclass(frozen=True)
class FileCheck:
    """Validation result for one file. ``status`` is 'ok', 'missing_file', 'missing_column' or 'malformed'."""

    file_name: str
    status: str
    row_count: int | None = None
    detail: str | None = None

    @property
    def ok(self) -> bool:
        return self.status == "ok"


class SourceError(Exception):
    """Raised when a source folder cannot be loaded. ``faults`` lists the failed file checks."""

    def __init__(self, faults: list[FileCheck]):
        super().__init__(
            "; ".join(
                f"{check.file_name}: {check.status} ({check.detail})"
                for check in faults
            )
        )
        self.faults = faults


class CsvSource:
    """Validates and reads one CSV source file. Columns are matched by header name, and extra columns are ignored."""

    def __init__(self, spark: SparkSession, folder: str, source: SourceFile):
        self._spark = spark
        self._source = source
        self._location = Location(spark, folder) / source.file_name

    def check_header(self) -> FileCheck:
        """Check that the file exists and has the required columns, without parsing its records."""
        if not self._location.exists():
            return self._fault("missing_file", self._location.uri)
        missing_columns = [
            name for name in self._source.header if name not in self._header
        ]
        if missing_columns:
            return self._fault("missing_column", ", ".join(missing_columns))
        return FileCheck(self._source.file_name, "ok")

    def check(self) -> FileCheck:
        """Validate the header and every record."""
        return self._verdict(lambda: self._parsed.tally)

    def inspect(self) -> FileCheck:
        """Validate like :meth:`check`, but only count the parsed rows instead of materializing them."""
        return self._verdict(self._tally_in_passing)

    def rows(self) -> DataFrame:
        """Return the typed rows. The file must have passed :meth:`check`."""
        return self._parsed.rows.drop("reason")

    def _verdict(self, get_stats: Callable[[], ParseStats]) -> FileCheck:
        header_check = self.check_header()
        if not header_check.ok:
            return header_check
        try:
            record_count, error_count, line_no, reason = get_stats()
        except MixedHeadersError as error:
            return self._fault("malformed", str(error))
        if error_count:
            return self._fault(
                "malformed",
                f"{error_count} of {record_count} records, first {reason} on line {line_no}",
            )
        return FileCheck(self._source.file_name, "ok", record_count)

    def _tally_in_passing(self) -> ParseStats:
        if self._has_record_per_line:
            return scan_parse_stats(*self._file, self._parse)
        with scratch_scope():
            return compute_parse_stats(self._parse(read_records(*self._file)))

    def _fault(self, status: str, detail: str) -> FileCheck:
        return FileCheck(self._source.file_name, status, detail=detail)

    @cached_property
    def _header_line(self) -> str:
        return read_header_line(self._spark, self._location.uri)

    @cached_property
    def _header(self) -> list[str]:
        return next(csv.reader([self._header_line]), [])

    @property
    def _file(self) -> tuple[SparkSession, str, str]:
        return self._spark, self._location.uri, self._header_line

    @cached_property
    def _has_record_per_line(self) -> bool:
        """Whether every record is a single line. Only quoted string fields can contain line breaks."""
        numeric_columns = {
            field.header for field in self._source.fields if field.type != "string"
        }
        return numeric_columns.issuperset(self._header) or not has_open_quotes(
            self._spark, self._location.uri
        )

    def _parse(self, records_df: DataFrame) -> DataFrame:
        return parse_records(records_df, source=self._source, header=self._header)

    @cached_property
    def _parsed(self) -> ParseResult:
        """The parsed records, materialized so that the text is parsed only once."""
        if self._has_record_per_line:
            return read_parsed_lines(*self._file, self._parse)
        parsed_df = materialize_result(
            self._spark, lambda: self._parse(read_records(*self._file)), compact=True
        )
        return ParseResult(parsed_df, compute_parse_stats(parsed_df))


class ExtractResult(NamedTuple):
    """The six raw tables and their row counts, keyed by table name."""

    tables: dict[str, DataFrame]
    row_counts: dict[str, int]

    def sampled(self, sample: Sample | None) -> ExtractResult:
        """Return a copy with the two large tables downsampled to ``sample``, or unchanged if it is None."""
        to_sample = [
            name
            for name in SAMPLED_SOURCES
            if sample and self.row_counts[name] > sample.size
        ]
        for name in to_sample:
            total = self.row_counts[name]
            log.warning(
                "The sample leaves out %d of the %d rows of %s.",
                total - sample.size,
                total,
                name,
            )
        spark = self.tables["ratings"].sparkSession
        samples = run_concurrently(
            spark,
            lambda name: sample_exact(self.tables[name], sample, self.row_counts[name]),
            to_sample,
        )
        return ExtractResult(
            self.tables | samples,
            self.row_counts | {name: sample.size for name in to_sample},
        )


def extract(spark: SparkSession, folder: str) -> ExtractResult:
    """Validate and read the six raw tables from a source folder.

    Raises :class:`SourceError` before parsing any records if a file or column is missing, and after parsing if any
    record is malformed. The links table gains a ``movie_key`` column, which is ``movie_id`` parsed as a double, or
    null. The original string is also kept, because a double cannot represent every 64-bit id.
    """
    sources = _build_sources(spark, folder)
    for check in (CsvSource.check_header, CsvSource.check):
        results = run_concurrently(spark, check, sources.values())
        if failures := [result for result in results.values() if not result.ok]:
            raise SourceError(failures)
    raw_tables = {name: source.rows() for name, source in sources.items()}
    raw_tables["links"] = raw_tables["links"].withColumn(
        "movie_key", parse_double(F.col("movie_id"))
    )
    return ExtractResult(
        raw_tables,
        {name: results[source].row_count for name, source in sources.items()},
    )


def validate(spark: SparkSession, folder: str) -> list[FileCheck]:
    """Return validation results for all six files in a source folder, without stopping at the first failure."""
    return list(
        run_concurrently(
            spark, CsvSource.inspect, _build_sources(spark, folder).values()
        ).values()
    )


def build_validation_report(
    spark: SparkSession, checks: Iterable[FileCheck]
) -> DataFrame:
    """Return the validation results as a DataFrame. ``usable`` is true only if every file passed."""
    checks = list(checks)
    usable = all(check.ok for check in checks)
    schema = "file_name string, status string, row_count bigint, detail string, usable boolean"
    return create_small_df(
        spark, [(*astuple(check), usable) for check in checks], schema
    )


def _build_sources(spark: SparkSession, folder: str) -> dict[str, CsvSource]:
    return {
        name: CsvSource(spark, folder, source) for name, source in SOURCE_FILES.items()
    }
