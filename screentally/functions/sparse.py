"""Sparse vectors stored as arrays of ``(place, value)`` structs, sorted by index (``place``) with zeros omitted."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def collect_sparse_vector(index: Column, value: Column) -> Column:
    """Aggregate rows with distinct indices into a sparse vector."""
    entry = F.struct(index.cast("bigint").alias("place"), value.alias("value"))
    return F.sort_array(F.collect_list(F.when(value != 0, entry)))


def l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit L2 norm. The norm stays outside the lambda to avoid recomputing it for each entry."""
    norm = F.sqrt(
        F.aggregate(vector["value"], F.lit(0.0), lambda acc, value: acc + value * value)
    )
    repeated_norm = F.array_repeat(norm, F.size(vector))
    return F.zip_with(
        vector,
        repeated_norm,
        lambda entry, divisor: entry.withField("value", entry["value"] / divisor),
    )


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert to an MLlib sparse vector. A JSON round trip is the only way to build one without a Python worker."""
    udt_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        vector["place"].alias("indices"),
        vector["value"].alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(udt_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
