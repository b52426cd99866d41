"""Strict parsing of CSV records into typed rows.

Fields are comma-delimited. A field that starts with a double quote must have its closing quote immediately before a
comma or the end of the record. Inside a quoted field, commas and line breaks are literal, and a quote is escaped by
doubling it. All other quotes and all backslashes are literal. Spark's CSV parser is not used because it silently
repairs malformed quoting, which a load must report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.numbers import parse_double, parse_integer
from screentally.functions.text import unless_missing
from screentally.model import SOURCE_FILES, SourceFile

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_FIELD = r'(?!")[^,]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_FIELD})'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_OPEN_RECORD = rf'\A(?:{_FIELD}[^,]*+,)*+"{_QUOTED_TEXT}\z'

_PARSERS = {"bigint": parse_integer, "double": parse_double, "string": unless_missing}


def ends_inside_quotes(text: Column) -> Column:
    """Return whether ``text``, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & text.rlike(_OPEN_RECORD)


def parse_records(
    records_df: DataFrame, source: SourceFile, header: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``csv_text`` with the source file's typed columns and a ``reason`` column.

    ``reason`` says why a record is malformed and is null for valid records. ``header`` gives the field order if it
    differs from the declared schema. Missing-value markers become null.
    """
    header = list(header or source.header)
    field_indexes = {field: header.index(field.header) for field in source.fields}
    typed_df = _with_fields(records_df).withColumns(
        {
            field.column: _PARSERS[field.type](_unquoted_field(index))
            for field, index in field_indexes.items()
        }
    )
    numeric_values = {
        index: F.col(field.column)
        for field, index in field_indexes.items()
        if field.type != "string"
    }
    passthrough_columns = (name for name in records_df.columns if name != "csv_text")
    return typed_df.select(
        *passthrough_columns,
        *source.columns,
        _fault(len(header), numeric_values).alias("reason"),
    )


def parse_valid_records(records_df: DataFrame, source: SourceFile) -> DataFrame:
    """Parse the records whose ``file_name`` matches ``source`` and return the valid ones as typed rows."""
    parsed_df = parse_records(
        records_df.filter(F.col("file_name") == source.file_name), source
    )
    return parsed_df.filter(F.col("reason").isNull()).drop("file_name", "reason")


def find_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records of all source files, each with its ``reason``, in a single pass."""
    file_name = F.col("file_name")
    reason = F.when(
        ~file_name.isin([source.file_name for source in SOURCE_FILES.values()]),
        "unknown_file",
    )
    for source in SOURCE_FILES.values():
        numeric_values = {
            index: _PARSERS[field.type](_unquoted_field(index))
            for index, field in enumerate(source.fields)
            if field.type != "string"
        }
        reason = reason.when(
            file_name == source.file_name, _fault(len(source.fields), numeric_values)
        )
    validated_df = _with_fields(records_df).select(
        *records_df.columns, _evaluate_once(reason).alias("reason")
    )
    return validated_df.filter(F.col("reason").isNotNull())


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that predicate pushdown does not copy it into every filter that uses it."""
    return F.explode(F.array(expr))


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Add ``_fields``, an array of raw fields with their quotes intact; null if the record's quoting is malformed."""
    text = F.col("csv_text")
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), 1
    )
    fields = F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_WHOLE_RECORD), regex_fields
    )
    return records_df.withColumn("_fields", _evaluate_once(fields))


def _unquoted_field(index: int) -> Column:
    field = F.get("_fields", index)
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _fault(field_count: int, numeric_values: Mapping[int, Column]) -> Column:
    """Return a record's first validation error, or null if it is valid.

    ``numeric_values`` maps the index of each numeric field to its parsed value.
    """
    parse_failures = (
        value.isNull() & unless_missing(_unquoted_field(index)).isNotNull()
        for index, value in numeric_values.items()
    )
    return (
        F.when(F.col("csv_text").isNull() | (F.col("csv_text") == ""), "empty")
        .when(F.col("_fields").isNull(), "quoting")
        .when(F.size("_fields") != field_count, "field_count")
        .when(reduce(or_, parse_failures, F.lit(False)), "bad_number")
    )
