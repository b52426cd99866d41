"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text, splitting on ASCII whitespace."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Build a composite key of id and text hash that distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``num_folds`` deterministic folds. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(False),
    )
