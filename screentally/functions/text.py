"""String helpers for missing values, whitespace, case and movie titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screentally.model import RELEASE_YEAR_RANGE

# Strings that spreadsheets and DataFrame libraries write for a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace: the separator category, plus the control characters that act as separators.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_TRIM_PATTERN = rf"(?s)\A[{_WHITESPACE_CHARS}]*+(.*[^{_WHITESPACE_CHARS}])?"
_TRAILING_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def unless_missing(text: Column) -> Column:
    """Return the text, or null if it exactly matches a missing-value marker."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only ASCII spaces."""
    return F.regexp_extract(text, _TRIM_PATTERN, 1)


def trim_or_empty(text: Column) -> Column:
    """Return the trimmed text, or an empty string if it is missing."""
    return F.coalesce(trimmed(unless_missing(text)), F.lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase Unicode text. The collation pins the root locale, so the result is independent of the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def strip_title_year(raw_title: Column) -> Column:
    """Trim the title and remove one trailing ``(YYYY)`` suffix, even if the year is out of range."""
    return trimmed(
        F.regexp_replace(trim_or_empty(raw_title), _TRAILING_YEAR_PATTERN, "")
    )


def release_year(raw_title: Column) -> Column:
    """Extract the year from a title's trailing ``(YYYY)`` suffix; null if absent or out of range."""
    year = F.regexp_extract(trimmed(raw_title), _TRAILING_YEAR_PATTERN, 1).try_cast(
        "int"
    )
    return F.when(year.between(*RELEASE_YEAR_RANGE), year)
