"""Rating statistics computed from integer totals.

A cleaned rating has one decimal place, so a group of ratings is summarised by its count, ``total_ratings``, and its
sum in tenths of a star, ``tenths``. Integer addition is exact and order-independent, so totals can be rolled up from
movies to genres or across incremental batches, and a mean never depends on how the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.numbers import rounded_ratio, to_wide_decimal

MEAN_DECIMAL_PLACES = 3


def rating_in_tenths() -> Column:
    """Convert the ``rating`` column (double or decimal) to an integer number of tenths."""
    return F.floor(F.col("rating").cast("double") * 10 + 0.5)


def totals() -> list[Column]:
    """Return aggregate expressions for the rating count and the rating sum in tenths."""
    return [
        F.count("rating").alias("total_ratings"),
        F.sum(rating_in_tenths()).alias("tenths"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up precomputed totals."""
    return [
        F.sum("total_ratings").alias("total_ratings"),
        F.sum("tenths").alias("tenths"),
    ]


def min_max_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum rating."""
    return [
        F.min("rating").cast("double").alias("min_rating"),
        F.max("rating").cast("double").alias("max_rating"),
    ]


def squares() -> Column:
    """Return the sum-of-squares aggregate that :func:`sample_stddev` needs in addition to the totals."""
    return F.sum(rating_in_tenths() * rating_in_tenths()).alias("squares")


def mean() -> Column:
    """Compute the unrounded mean rating from a row's totals."""
    return F.try_divide(F.col("tenths"), F.col("total_ratings") * 10)


def rounded_mean() -> Column:
    """Compute the exact mean rating from a row's totals and round it half up."""
    return rounded_ratio(
        F.col("tenths"), F.col("total_ratings") * 10, MEAN_DECIMAL_PLACES
    )


def sample_stddev() -> Column:
    """Compute the sample standard deviation from a row's totals and sum of squares; null for a single rating."""
    count = to_wide_decimal(F.col("total_ratings"))
    tenths = to_wide_decimal(F.col("tenths"))
    variance_numerator = count * F.col("squares") - tenths * tenths
    return F.sqrt(
        F.try_divide(
            variance_numerator.cast("double"),
            (count * (count - 1) * 100).cast("double"),
        )
    )


def with_global_totals(group_totals: DataFrame) -> DataFrame:
    """Add the grand totals ``global_ratings`` and ``global_tenths`` to every row, using a scalar subquery."""
    global_totals = group_totals.agg(
        F.struct(
            to_wide_decimal(F.sum("total_ratings")).alias("global_ratings"),
            to_wide_decimal(F.sum("tenths")).alias("global_tenths"),
        )
    )
    return group_totals.withColumn("overall", global_totals.scalar()).select(
        *group_totals.columns, "overall.*"
    )


def bias_fraction() -> tuple[Column, Column]:
    """Return a row's mean minus the global mean as an exact numerator and denominator."""
    count = F.col("total_ratings")
    global_count = F.col("global_ratings")
    return (
        F.col("tenths") * global_count - F.col("global_tenths") * count,
        count * global_count * 10,
    )


def rounded_bias() -> Column:
    """Return a row's mean minus the global mean, rounded half away from zero."""
    return rounded_ratio(*bias_fraction(), MEAN_DECIMAL_PLACES)
