"""Test license match positions against a naive search, and edited notices against hand-computed spans."""

import random
import re

import pytest

from screentally.llm import queries
from screentally.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from screentally.llm.licenses import find_licenses, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, executed_plan, collect_sorted

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
TWENTY_WORDS = [f"w{i}" for i in range(20)]


def reference_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_base_columns(scan_df):
    return [tuple(row)[:6] for row in scan_df.collect()]


def test_base_positions_match_naive_search(spark, no_broadcast):
    rng = random.Random(3)
    fragments = "under the,MIT license,CC,by,NC,cc by nc,Apache License,version,2,2.0,20,lİcense,é".split(
        ","
    )
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -_\n") for _ in range(40))
        for _ in range(150)
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, "cc by nc CC-BY-NC")] * 2,
        (999, f"{LONG_TEXT} CC BY-NC"),
    ]
    assert_same_rows(
        collect_base_columns(scan_licenses(documents(spark, rows))),
        [reference_license_scan(*row[:2]) for row in rows],
    )


def test_query_preserves_base_labels_and_adds_template_labels(spark, medium_data):
    scan_df = queries.license_scan(spark, medium_data)
    input_rows = (
        queries.read_table(spark, medium_data).select("doc_id", "text").collect()
    )
    assert_same_rows(
        collect_base_columns(scan_df),
        [reference_license_scan(*row) for row in input_rows],
    )
    rows = scan_df.collect()
    assert all(
        row.base_labels in row.labels and (row.score > 0) == bool(row.labels)
        for row in rows
    )
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in rows}


def test_nearby_alignment_diagonals_merge_into_one_span(spark):
    words = TWENTY_WORDS
    texts = [
        ["x", *words],
        [*words[:10], "x", "y", *words[10:]],
        [*words[:6], *words[7:13], "x", *words[14:]],
        [*words, *words],
        [*words[:10], *["x"] * 30, *words[10:]],
        [*words[10:], *words[:10]],
        words[:13],
    ]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    matches_df = find_licenses(
        docs, [LicenseTemplate("own", " ".join(words), 0.7)]
    ).drop("label")
    assert collect_sorted(matches_df) == [
        (0, 1, 20, 1.0),
        (1, 0, 21, 20 / 22),
        (2, 0, 18, 0.9),
        (3, 0, 19, 1.0),
        (3, 20, 39, 1.0),
    ]


def test_each_notice_matches_only_its_own_template(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"Some code. {notice.text}.")
            for doc_id, notice in enumerate(NOTICE_TEMPLATES)
        ],
    )
    matches_df = find_licenses(docs, NOTICE_TEMPLATES).select(
        "doc_id", "label", "first_word", "score"
    )
    assert collect_sorted(matches_df) == [
        (doc_id, notice.label, 2, 1.0) for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    ]


def test_plan_shuffles_only_matches_and_has_no_python_udfs(spark, small_data):
    plan = executed_plan(find_licenses(queries.read_table(spark, small_data)))
    assert (
        plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
        and "Python" not in plan
    )
    assert plan.count("regexp_extract_all") == 1


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
