"""Parallel CSV reader that assigns line numbers to records and supports line breaks in quoted fields.

Spark's ``multiLine`` option reads a whole file in one task. This module reads each input split independently and
computes its record boundaries for both possible start states: outside and inside a quoted field. One summary row
per split is then used to resolve the actual start state and the number of preceding lines.

A path is either a file or a folder of part files that each have a header. Part files are treated as one file,
concatenated in natural sort order of their paths.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from screentally.operators.ranking import ROW_BITS
from screentally.session import shuffle_partitions
from screentally.sources.csv_records import ends_inside_quotes
from screentally.storage import scratch

_SPLIT_KEY = ["part", "offset"]
_START_STATES = {"outside": 0, "inside": 1}
_PATH_DIGITS = 40

# Everything materialized in this module is either a copy of a source file or has one row per split.
materialize = partial(scratch.materialize, compact=True)


class MixedHeadersError(ValueError):
    """Raised when the part files of a source have different headers."""


class ParseStats(NamedTuple):
    """Total and malformed record counts for a file, with the line number and reason of the first error."""

    records: int
    faults: int
    line_no: int | None
    reason: str | None


class ParseResult(NamedTuple):
    """The parsed records of a file and their :class:`ParseStats`."""

    rows: DataFrame
    tally: ParseStats


def read_header_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a file, or of any one part file in a folder; '' if there are no lines."""
    first_row = (
        _read_lines(spark, path)
        .filter(F.col("offset") == 0)
        .select(_strip_carriage_return(F.col("text")))
        .first()
    )
    return first_row[0] if first_row else ""


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Return whether any line, parsed on its own, ends inside a quoted field. If none does, every line is a record."""
    return (
        not _read_lines(spark, path).filter(ends_inside_quotes(F.col("text"))).isEmpty()
    )


def read_parsed_lines(
    spark: SparkSession,
    path: str,
    header_line: str,
    parse: Callable[[DataFrame], DataFrame],
) -> ParseResult:
    """Read a file with one record per line, applying ``parse`` to ``csv_text`` and adding ``line_no``.

    Lines are parsed during the scan, so the raw text is neither stored nor shuffled. Headers and empty lines are
    dropped.
    """
    lines_df = _read_single_line_records(spark, path, header_line)
    parsed_df = materialize(parse(lines_df))
    splits_df, stats = _summarize_splits_with_stats(parsed_df)
    return ParseResult(
        _number_lines(parsed_df, splits_df)
        .filter(~F.col("is_empty"))
        .drop(*lines_df.columns, *splits_df.columns),
        stats,
    )


def scan_parse_stats(
    spark: SparkSession,
    path: str,
    header_line: str,
    parse: Callable[[DataFrame], DataFrame],
) -> ParseStats:
    """Compute the same :class:`ParseStats` as :func:`read_parsed_lines` in one scan, without materializing lines."""
    _, stats = _summarize_splits_with_stats(
        parse(_read_single_line_records(spark, path, header_line))
    )
    return stats


def compute_parse_stats(
    parsed_df: DataFrame, records_per_row: Column | int = 1
) -> ParseStats:
    """Compute :class:`ParseStats` from rows with ``line_no`` and ``reason``, weighted by ``records_per_row``."""
    reason_counts = parsed_df.groupBy("reason").agg(
        F.sum(F.lit(records_per_row)).alias("records"),
        F.min("line_no").alias("line_no"),
    )
    reason_counts = reason_counts.collect()
    errors = [row for row in reason_counts if row.reason is not None]
    first_error = min(
        ((row.line_no, row.reason) for row in errors), default=(None, None)
    )
    return ParseStats(
        sum(row.records for row in reason_counts),
        sum(row.records for row in errors),
        *first_error,
    )


def read_records(spark: SparkSession, path: str, header_line: str) -> DataFrame:
    """Return the starting ``line_no`` and the ``csv_text`` of each record, skipping headers and empty lines.

    A record may span any number of lines. If a part file ends inside a quoted field, its last record is truncated
    to its first line. That line is also malformed, so the error is reported without collecting the rest of the file.
    """
    lines_df = materialize(
        _mark_record_ends(_read_lines_with_ids(spark, path, header_line))
    )
    last_end_aggs = (
        F.max(F.when(F.col(f"ends_{state}"), F.col("id"))).alias(f"last_end_{state}")
        for state in _START_STATES
    )
    records_df = _merge_multiline_records(
        _number_lines(
            lines_df, _resolve_start_states(_summarize_splits(lines_df, *last_end_aggs))
        )
    )
    return records_df.filter(~F.col("text").isin("", "\r")).select(
        "line_no", _strip_carriage_return(F.col("text")).alias("csv_text")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("text"),
    )


def _read_lines_with_ids(spark: SparkSession, path: str, header_line: str) -> DataFrame:
    """Read lines with ``id`` and ``is_header`` columns.

    Ids depend on the input splits, which can differ between scans, so materialize the result before reusing them.
    """
    is_header = F.col("text").isin(header_line, header_line + "\r")
    return _read_lines(spark, path).withColumns(
        {"id": F.monotonically_increasing_id(), "is_header": is_header}
    )


def _read_single_line_records(
    spark: SparkSession, path: str, header_line: str
) -> DataFrame:
    text = _strip_carriage_return(F.col("text"))
    lines_df = _read_lines_with_ids(spark, path, header_line)
    return lines_df.withColumns({"csv_text": text, "is_empty": text == ""}).drop("text")


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _through_current_row(rows: WindowSpec) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(rows: WindowSpec) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, -1)


def _track_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``ends_outside`` and ``ends_inside``: whether a row ends a record, for each start state of the window.

    Each row (a line or a split) is a state transition. ``opens`` means it ends inside quotes if it starts outside,
    and ``stays_open`` means it ends inside quotes if it starts inside. A row therefore preserves the state, toggles
    it, or sets it unconditionally. The state after a row is the last value set plus the toggles since, modulo 2.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    last_set = F.last(
        F.when(opens == stays_open, opens.cast("int") - F.col("flips")),
        ignorenulls=True,
    )
    end_flags = {
        f"ends_{state}": F.pmod(
            F.coalesce("last_set", F.lit(initial_value)) + F.col("flips"), F.lit(2)
        )
        == 0
        for state, initial_value in _START_STATES.items()
    }
    return (
        transitions_df.withColumn(
            "flips", F.count_if(opens & ~stays_open).over(_through_current_row(window))
        )
        .withColumn("last_set", last_set.over(_through_current_row(window)))
        .withColumns(end_flags)
        .drop("opens", "stays_open", "flips", "last_set")
    )


def _mark_record_ends(lines_df: DataFrame) -> DataFrame:
    """For each start state of the split, flag lines that end a record and add the id of the previous such line."""
    text = F.col("text")
    split_window = Window.partitionBy("task", *_SPLIT_KEY).orderBy("id")
    # Assign scan tasks to partitions round-robin; hashing a few large splits would cause collisions and skew.
    transitions_df = (
        lines_df.withColumn("task", F.spark_partition_id())
        .repartitionById(shuffle_partitions(lines_df.sparkSession), "task")
        .withColumn("opens", ends_inside_quotes(text))
        .withColumn(
            "stays_open",
            ~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text)),
        )
    )
    previous_end_ids = {
        f"after_{state}": F.max(F.when(F.col(f"ends_{state}"), F.col("id"))).over(
            _before_current_row(split_window)
        )
        for state in _START_STATES
    }
    return (
        _track_quote_state(transitions_df, split_window)
        .withColumns(previous_end_ids)
        .drop("task")
    )


def _summarize_splits(
    lines_df: DataFrame, *extra_aggs: Column, last_id: str = "id"
) -> DataFrame:
    """Aggregate to one row per input split, with the ``shift`` to add to its ids to get line numbers.

    The result has about one row per scan task. If an input row represents several lines, ``id`` is the id of the
    first line, and ``last_id`` names the column holding the id of the last.
    """
    path_tokens = F.regexp_extract_all(
        "part", F.lit(r"%[0-9A-F]{2}|[0-9]+|[^0-9%]+"), 0
    )
    natural_sort_key = F.transform(
        path_tokens,
        lambda x: F.when(x.rlike("^[0-9]"), F.lpad(x, _PATH_DIGITS, "0")).otherwise(x),
    )
    # Count only the first header, so line numbers and samples do not depend on how the data is split into part files.
    line_count = (
        F.col("last_id") - F.col("first_id") + (F.col("offset") > 0).cast("int")
    )
    last_line_no = 1 + F.sum(line_count).over(
        _through_current_row(Window.orderBy(natural_sort_key, *_SPLIT_KEY))
    )
    splits_df = materialize(
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(
            F.min("id").alias("first_id"),
            F.max(last_id).alias("last_id"),
            F.min_by("is_header", "id").alias("headed"),
            *extra_aggs,
        )
        .withColumn("shift", last_line_no - F.col("last_id"))
    )
    if mismatched_split := splits_df.filter("offset = 0 AND NOT headed").first():
        raise MixedHeadersError(
            f"{mismatched_split.part} has another header than the other parts"
        )
    return splits_df


def _summarize_splits_with_stats(parsed_df: DataFrame) -> tuple[DataFrame, ParseStats]:
    """Compute :func:`_summarize_splits` and :class:`ParseStats` for parsed lines in a single scan."""
    # Lines that match the header each get their own group, since only the first line of a part file is a real header.
    grouped = parsed_df.groupBy(
        *_SPLIT_KEY,
        "is_empty",
        "reason",
        "is_header",
        F.when(F.col("is_header"), F.col("id")),
    )
    groups_df = grouped.agg(
        F.min("id").alias("id"),
        F.max("id").alias("last"),
        F.count("*").alias("records"),
    )
    reason_counts = F.collect_list(
        F.when(~F.col("is_empty"), F.struct("id", "reason", "records"))
    ).alias("verdicts")
    splits_df = _summarize_splits(groups_df, reason_counts, last_id="last")
    stats = compute_parse_stats(
        _with_line_numbers(splits_df.select("*", F.inline("verdicts"))),
        F.col("records"),
    )
    return splits_df.select(*_SPLIT_KEY, "first_id", "last_id", "shift"), stats


def _resolve_start_states(splits_df: DataFrame) -> DataFrame:
    """Determine whether each split starts ``inside`` a quoted field.

    Also adds ``first_record``, the starting line of the split's first record, and ``unclosed``, the line after the
    part file's last complete record, where an unterminated record would start.
    """
    part_window = Window.partitionBy("part").orderBy("offset")
    open_quote_flags = (
        ~F.col(f"last_end_{state}").eqNullSafe(F.col("last_id"))
        for state in _START_STATES
    )
    next_record_start = _select_by_start_state("last_end") + F.col("shift") + 1
    first_line_no = F.first(F.col("first_id") + F.col("shift")).over(part_window)
    return (
        _track_quote_state(
            splits_df.withColumns(
                dict(zip(("opens", "stays_open"), open_quote_flags, strict=True))
            ),
            part_window,
        )
        .withColumn("inside", ~F.lag("ends_outside", default=True).over(part_window))
        .select(
            *_SPLIT_KEY,
            "first_id",
            "last_id",
            "shift",
            "inside",
            F.coalesce(
                F.max(next_record_start).over(_before_current_row(part_window)),
                first_line_no,
            ).alias("first_record"),
            F.coalesce(
                F.max(next_record_start).over(Window.partitionBy("part")),
                first_line_no + 1,
            ).alias("unclosed"),
        )
    )


def _select_by_start_state(prefix: str) -> Column:
    return F.when(F.col("inside"), F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )


def _number_lines(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join each line to its split summary, drop headers and add ``line_no`` as the first column.

    The join is recomputed on every read, so it uses ids rather than file paths as the join key. Each split covers a
    contiguous range of one task's ids.
    """
    same_task = F.shiftright("id", ROW_BITS) == F.shiftright("first_id", ROW_BITS)
    join_condition = same_task & F.col("id").between(
        F.col("first_id"), F.col("last_id")
    )
    return _with_line_numbers(
        lines_df.drop(*_SPLIT_KEY).join(splits_df, join_condition)
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    is_data_line = (F.col("offset") > 0) | (F.col("id") > F.col("first_id"))
    return lines_df.filter(is_data_line).select(
        (F.col("id") + F.col("shift")).alias("line_no"), "*"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. Only the lines of multiline records are shuffled."""
    lines_df = lines_df.filter(F.col("line_no") <= F.col("unclosed"))
    record_start = F.coalesce(
        _select_by_start_state("after") + F.col("shift") + 1, "first_record"
    )
    is_single_line = (record_start == F.col("line_no")) & _select_by_start_state("ends")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    multiline_df = (
        lines_df.filter(~is_single_line)
        .groupBy(record_start)
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return lines_df.filter(is_single_line).select("line_no", "text").union(multiline_df)
