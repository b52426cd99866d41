"""Tests that compare the column functions with plain Python equivalents."""

import math
import random
import statistics
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from screentally.functions import genres, numbers, ratings, text, times
from screentally.model import KNOWN_GENRES
from screentally.operators.frames import create_small_df
from tests.datasets import FIRST_SECOND, INT64_MAX, LAST_SECOND


def apply(spark, function, values, data_type="string"):
    df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_trim_removes_exactly_unicode_whitespace(spark):
    values = [
        f"{chr(code)}a{chr(code)}b{chr(code)}"
        for code in (*range(0x3010), 0xFEFF, 0x1F37F)
    ]
    values += ["", " \t", " a" + " " * 200_000 + "b "]
    assert apply(spark, text.trimmed, values) == [value.strip() for value in values]


def test_missing_value_markers_require_exact_match(spark):
    assert_maps(
        spark,
        text.unless_missing,
        {"NA": None, "": None, None: None, "na": "na", " NA": " NA"},
    )


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        values = ["TITLE É", "İSTANBUL", "ΟΔΟΣ"]
        assert apply(spark, text.lower_case, values) == [
            value.lower() for value in values
        ]
    finally:
        locale.setDefault(original_locale)


def test_parses_title_and_release_year(spark):
    cases = {
        "  Kite, The (1888) ": ("Kite, The", 1888),
        "Too Early (1887)": ("Too Early", None),
        "Edge(2030)\n": ("Edge", 2030),
        "Too Late (2031)": ("Too Late", None),
        "Serial (2007-2013)": ("Serial (2007-2013)", None),
        "Twice (1984) (1956)": ("Twice (1984)", 1956),
        "Other Digits (١٩٩٩)": ("Other Digits (١٩٩٩)", None),
        "(1999)": ("", 1999),
        "null": ("", None),
        None: ("", None),
    }
    assert_maps(
        spark,
        lambda title: F.struct(text.strip_title_year(title), text.release_year(title)),
        cases,
    )


def test_parses_genre_lists(spark):
    cases = {
        "War| Drama\u3000||War|comedy": ["War", "Drama"],
        "N/A": ["(no genres listed)"],
        None: ["(no genres listed)"],
        " ": [],
        "Noir": [],
    }
    assert_maps(spark, genres.known_genres, cases)


def test_genre_bitmask_round_trip(spark):
    sets = [[], list(KNOWN_GENRES), *([name] for name in KNOWN_GENRES)]
    assert (
        apply(
            spark,
            lambda names: genres.decode_genre_bitmask(
                genres.encode_genre_bitmask(names)
            ),
            sets,
            "array<string>",
        )
        == sets
    )


def test_parse_integer_is_strict(spark):
    invalid_cases = dict.fromkeys(
        ["1.0", "1e3", "1 2", "\t1", "1\n", "١", "+", str(INT64_MAX + 1)]
    )
    assert_maps(
        spark,
        numbers.parse_integer,
        {" +007 ": 7, str(-INT64_MAX - 1): -INT64_MAX - 1, **invalid_cases},
    )


def test_parse_double_is_strict(spark):
    invalid_cases = dict.fromkeys([".", "1f", "1d", "0x1p3", "inf", "NaN", "1e", "1,5"])
    assert_maps(
        spark,
        numbers.parse_double,
        {".5": 0.5, "5.": 5.0, " -4.5E+1 ": -45.0, **invalid_cases},
    )


def test_parse_exact_preserves_precision_and_handles_extreme_exponents(spark):
    cases = {
        f"{INT64_MAX}.5": Decimal(f"{INT64_MAX}.5"),
        " 1.2e1 ": 12,
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
    }
    assert_maps(spark, numbers.parse_exact, cases)


@pytest.mark.parametrize("places", [1, 3, 8])
def test_round_half_up_uses_decimal_representation(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(5 * 10**places) + offset) / 10**places
        for offset in (0, 0.5)
        for _ in range(500)
    ]
    values = [
        value
        for tie in ties
        for value in (math.nextafter(tie, 0), tie, math.nextafter(tie, 9))
    ]
    expected = [
        float(Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))
        for value in values
    ]
    assert (
        apply(
            spark, lambda value: numbers.round_half_up(value, places), values, "double"
        )
        == expected
    )


def test_ratios_round_half_away_from_zero(spark):
    cases = {
        (323, 80): 4.038,
        (-323, 80): -4.038,
        (1, 3): 0.333,
        (-1, 3000): 0.0,
        (1, 0): None,
    }
    assert_maps(
        spark,
        lambda pair: numbers.rounded_ratio(pair[0], pair[1], 3),
        cases,
        "array<bigint>",
    )


def test_statistics_do_not_overflow_for_trillions_of_ratings(spark):
    n = 10**13
    totals_df = create_small_df(
        spark,
        [(2 * n, 60 * n, 2600 * n), (n, 45 * n, 2025 * n)],
        "total_ratings bigint, tenths bigint, squares bigint",
    )
    stats_df = ratings.with_global_totals(totals_df).select(
        ratings.rounded_mean(), ratings.sample_stddev(), ratings.rounded_bias()
    )
    assert sorted(stats_df.collect()) == [
        (3.0, pytest.approx(statistics.pstdev([1, 5])), -0.5),
        (4.5, 0.0, 1.0),
    ]


def test_epoch_seconds_round_trip_in_any_timezone(spark):
    seconds = [
        FIRST_SECOND,
        -1,
        0,
        LAST_SECOND,
        *range(1_696_000_000, 1_696_200_000, 900),
    ]
    expected = [datetime(1970, 1, 1) + timedelta(seconds=second) for second in seconds]
    assert apply(spark, times.from_epoch, seconds, "bigint") == expected
    assert (
        apply(
            spark,
            lambda second: times.to_epoch_seconds(times.from_epoch(second)),
            seconds,
            "bigint",
        )
        == seconds
    )
    assert (
        apply(
            spark,
            times.from_epoch,
            [FIRST_SECOND - 1, LAST_SECOND + 1, INT64_MAX],
            "bigint",
        )
        == [None] * 3
    )


def test_timezone_aware_datetimes_are_converted_to_utc(spark):
    noon_utc_plus_4 = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=4)))
    assert spark.range(1).select(times.timestamp_ntz_literal(noon_utc_plus_4)).first()[
        0
    ] == datetime(2024, 1, 1, 8)
