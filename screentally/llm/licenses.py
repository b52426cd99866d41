"""License text detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each document's word k-grams are joined to the template k-grams on their hash. All hits from an exact copy of a
template fall on one diagonal (document position minus template position). Inserting or deleting a word shifts the
later hits to an adjacent diagonal, so nearby diagonals are merged before a span is verified.

Only the hits are shuffled. The templates are passed as an argument, so the broadcast size is independent of the corpus.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentally.llm.columns import document_key, null_to_empty
from screentally.llm.license_templates import (
    BASE_PHRASES,
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from screentally.operators.frames import create_small_df
from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_DRIFT = 8


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id, label, first_word, last_word, score`` for each template match. Word positions are zero-based.

    Matching ignores ASCII case and punctuation. The score is the number of words matched in order, divided by the
    template length or the span length, whichever is greater. Diagonals at most ``max_drift`` words apart are merged.
    Among overlapping fuzzy matches, only those with the best score are kept. Null and empty texts have no matches, and
    matches in duplicate documents are reported once. A null ID is treated as a regular ID.
    """
    spans = _find_matching_spans(docs, templates, k, max_drift)
    return spans.select("document.doc_id", "label", "first_word", "last_word", "score")


def scan_licenses(
    docs: DataFrame,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
    other_templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    k: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Aggregate the matches from :func:`find_licenses` into one summary row per input row.

    ``n_base, first_word, last_word, base_labels`` hold the count, the first and last start positions, and the labels
    of the ``base_templates`` matches. ``labels`` and the maximum ``score`` cover all templates. A document with no
    matches, such as a null or empty text, gets null positions, empty labels and a score of 0. Duplicate rows and null
    IDs are scanned normally, and long texts are not truncated. Empty input produces empty output. Columns other than
    ``doc_id, text`` are ignored.
    """
    is_base = F.col("template") < len(base_templates)
    base_start = F.when(is_base, F.col("first_word"))
    match_summary = materialize(
        _find_matching_spans(docs, [*base_templates, *other_templates], k, max_drift)
        .groupBy("document")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct_labels(F.when(is_base, F.col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    n_words = F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_lengths = materialize(
        docs.select(document_key().alias("document"), n_words.alias("n_words"))
    )
    return (
        join_lookup(doc_lengths, match_summary, ["document"], "left")
        .select("document.doc_id", "n_words", *match_summary.columns[1:])
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _concat_distinct_labels(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def _find_matching_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], k: int, max_drift: int
) -> DataFrame:
    hits = (
        _build_document_ngrams(docs, k)
        .join(
            F.broadcast(
                _build_template_ngrams(docs.sparkSession, templates, k, max_drift)
            ),
            "hash",
        )
        .withColumns(
            {
                "diagonal": F.col("position") - F.col("offset"),
                "literal": F.col("gram") == F.col("wanted"),
            }
        )
        .drop("hash", "gram", "wanted")
        .distinct()
        .repartition("document")
    )
    return _resolve_overlapping_spans(
        _score_bands(_merge_diagonals(_select_best_diagonal(hits)), k)
    )


def _build_document_ngrams(docs: DataFrame, k: int) -> DataFrame:
    lowercased = F.translate(
        null_to_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = docs.select(
        document_key().alias("document"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    num_ngrams = F.greatest(F.size("words") - (k - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice("words", i + 1, num_ngrams).alias(f"word{i}") for i in range(k))
    )
    exploded = words.select("document", F.posexplode(ngrams).alias("position", "gram"))
    return exploded.withColumn("hash", F.xxhash64("gram"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int, max_drift: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if len(words) < k:
            raise ValueError(f"a template needs at least {k} words: {template.text!r}")
        drift = min(max_drift, int(len(words) * (1 - template.min_score)))
        for offset in range(len(words) - k + 1):
            ngram = tuple(words[offset : offset + k])
            rows.append(
                (
                    template_id,
                    template.label,
                    len(words),
                    template.min_score,
                    drift,
                    offset,
                    ngram,
                )
            )
    ngram_fields = ", ".join(f"word{i}: string" for i in range(k))
    schema = "template int, label string, length int, min_score double, drift int, offset int"
    return create_small_df(
        spark, rows, f"{schema}, wanted struct<{ngram_fields}>"
    ).withColumn("hash", F.xxhash64("wanted"))


def _select_best_diagonal(hits: DataFrame) -> DataFrame:
    """Keep each hit on its highest-voted diagonal, since an n-gram repeated in a template hits several diagonals."""
    votes = F.count("*").over(Window.partitionBy("document", "template", "diagonal"))
    max_votes = F.max("votes").over(
        Window.partitionBy("document", "template", "position")
    )
    return (
        hits.withColumn("votes", votes)
        .withColumn("most", max_votes)
        .filter(F.col("votes") == F.col("most"))
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Group nearby diagonals into bands and assign each band an ID."""
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_band_start = F.when(
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= F.col("drift"), 0
    ).otherwise(1)
    return hits.withColumn("opens_band", is_band_start).withColumn(
        "band", F.sum("opens_band").over(diagonal_window)
    )


def _score_bands(hits: DataFrame, k: int) -> DataFrame:
    """Score each band by the words that match the template exactly and appear in the same order in both texts."""
    band_keys = ["document", "template", "band"]
    preceding_rows = (
        Window.partitionBy(*band_keys)
        .orderBy("position", "offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    advance = F.least(
        F.lit(k),
        *(
            F.col(name) - F.max(name).over(preceding_rows)
            for name in ("position", "offset")
        ),
    )
    span_length = F.col("last_word") - F.col("first_word") + 1
    return (
        hits.filter("literal")
        .withColumn("new_words", F.greatest(advance, F.lit(0)))
        .groupBy(*band_keys, "label", "length", "min_score")
        .agg(
            F.min("position").cast("bigint").alias("first_word"),
            (F.max("position").cast("bigint") + (k - 1)).alias("last_word"),
            F.sum("new_words").alias("matched"),
        )
        .withColumn("score", F.col("matched") / F.greatest("length", span_length))
        .filter(F.col("score") >= F.col("min_score"))
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact-phrase matches and the best-scoring fuzzy matches in each group of overlapping spans.

    Related licenses have nearly identical notices, so several templates can match the same text.
    """
    spans = spans.withColumn("exact", F.col("min_score") == 1)
    span_window = Window.partitionBy("document", "exact").orderBy(
        "first_word", "template", "band"
    )
    prev_max_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_place", F.when(F.col("first_word") <= prev_max_end, 0).otherwise(1)
        )
        .withColumn("place", F.sum("opens_place").over(span_window))
        .withColumn(
            "best",
            F.max("score").over(Window.partitionBy("document", "exact", "place")),
        )
        .filter(F.col("exact") | (F.col("score") == F.col("best")))
    )
