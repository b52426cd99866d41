"""Strict numeric parsing, and rounding that is robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_EXACT_DECIMAL_TYPE = "decimal(38,19)"


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; null on invalid input or 64-bit overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double; null on invalid input, including '1f' and 'inf', which a cast accepts."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_exact(text: Column) -> Column:
    """Parse a decimal string as ``decimal(38,19)``, which fits any 64-bit id; null on invalid input or overflow."""
    magnitude = F.abs(parse_double(text))
    # Check the magnitude first so that the decimal cast never expands extreme exponents such as 1e-999999999.
    bounded_text = F.when(magnitude < 1e-20, F.lit("0")).when(magnitude < 1e19, text)
    return F.coalesce(
        parse_integer(text).cast(_EXACT_DECIMAL_TYPE),
        bounded_text.try_cast(_EXACT_DECIMAL_TYPE),
    )


def parse_integer_part(text: Column) -> Column:
    """Parse a decimal string and truncate it to a bigint; null on invalid input or 64-bit overflow."""
    # An id has at most 19 digits. Drop any excess fractional digits so that the cast cannot round it up.
    return parse_exact(
        F.regexp_replace(text, r"(\.0*+[0-9]{19})[0-9]++", "$1")
    ).try_cast("bigint")


def round_half_up(value: Column, places: int) -> Column:
    """Round a small non-negative double half up based on its decimal representation, so 1.15 becomes 1.2.

    Equivalent to Spark's ``round``, but avoids the per-row conversion to a string and a BigDecimal.
    """
    scale = float(10**places)
    scaled_floor = F.floor(value * scale)
    return (scaled_floor + (value >= (scaled_floor + 0.5) / scale).cast("int")) / scale


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that the product of two totals cannot overflow."""
    return value.cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers exactly and round half away from zero; null if the denominator is 0."""
    scale = 10**places
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    scaled_quotient = F.call_function(
        "div", numerator * (2 * scale) + rounding_offset, denominator * 2
    )
    return F.when(denominator > 0, scaled_quotient / float(scale))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, 2)
