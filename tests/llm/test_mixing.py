"""Test per-source targets against hand-computed cases, and weighted sampling against its definition."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screentally.llm import queries
from screentally.llm.mixing import assign_cyclic_weights, plan_mix
from screentally.operators.frames import create_small_df
from screentally.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose
from tests.support import executed_plan, collect_sorted


def weights(spark, *rows):
    return create_small_df(spark, rows, "source string, weight double")


def ten_word_documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )


def totals_by_source(allocation_df):
    totals_df = allocation_df.groupBy("source", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    return {source: tuple(metrics) for source, *metrics in totals_df.collect()}


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # With a 2,000-word budget, source a is capped immediately. Source b exceeds its cap only after redistribution.
    docs = ten_word_documents(spark, a=2, b=20, c=78, d=100)
    mixture = plan_mix(
        docs, weights(spark, ("a", 6.0), ("b", 2.0), ("c", 1.5), ("d", 0.5))
    )
    assert totals_by_source(mixture.allocation()) == {
        "a": (60.0, 60, 3, 3),
        "b": (600.0, 600, 3, 3),
        "c": (1_005.0, 1_000, 1, 2),
        "d": (335.0, 330, 0, 1),
    }


def test_oversized_budget_is_capped_and_unweighted_sources_are_excluded(spark):
    docs = ten_word_documents(spark, a=3, b=3, c=3, d=3)
    weights_df = weights(
        spark, ("a", 1.0), ("b", float("nan")), ("c", None), ("elsewhere", 9.0)
    )
    totals = totals_by_source(
        plan_mix(docs, weights_df, budget=10**6, max_epochs=2).allocation()
    )
    assert totals == {"a": (60.0, 60, 2, 2), **dict.fromkeys("bcd", (0.0, 0, 0, 0))}


def test_sampling_probability_is_weighted_by_quality(spark):
    docs = ten_word_documents(spark, a=6_000)
    is_high_quality = F.col("doc_id") % 2 == 0
    mixture = plan_mix(
        docs,
        weights(spark, ("a", 1.0)),
        budget=12_000,
        quality=F.when(is_high_quality, 3).otherwise(1),
    )
    sample_rates = dict(
        mixture.allocation().groupBy(is_high_quality).agg(F.avg("copies")).collect()
    )
    # With exponential keys, excluding a weight-3 document is as likely as excluding all of three weight-1 documents.
    assert 1 - sample_rates[True] == pytest.approx(
        (1 - sample_rates[False]) ** 3, abs=0.04
    )
    assert sample_rates[True] + sample_rates[False] == pytest.approx(0.4)


def test_allocation_depends_on_seed_but_not_partitioning(spark, no_broadcast):
    rng = random.Random(2)
    docs = documents(
        spark,
        [(doc_id, make_prose(rng, 2), rng.choice("aaabcd")) for doc_id in range(300)],
    )
    baseline = collect_sorted(plan_mix(docs, assign_cyclic_weights(docs)).allocation())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_mixture = plan_mix(
            docs.repartition(7), assign_cyclic_weights(docs)
        )
    assert collect_sorted(repartitioned_mixture.allocation()) == baseline
    assert repartitioned_mixture.documents().count() == sum(row[5] for row in baseline)
    assert (
        collect_sorted(plan_mix(docs, assign_cyclic_weights(docs), seed=1).allocation())
        != baseline
    )


def test_edge_case_rows_are_preserved_and_replicated_per_allocation(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, None, "only empty")])
    weights_df = assign_cyclic_weights(docs)
    assert dict(weights_df.collect()) == {
        "B": 5,
        "a": 2,
        "only empty": 1,
        "é": 5,
        None: 2,
    }
    mixture = plan_mix(docs, weights_df)
    allocation = mixture.allocation().collect()
    mixed_df = mixture.documents()
    assert len(allocation) == len(EDGE_CASE_ROWS) + 1 and mixed_df.dtypes == docs.dtypes
    expected = Counter(
        (row.doc_id, row.source, row.size)
        for row in allocation
        for _ in range(row.copies)
    )
    actual = Counter(
        (row.doc_id, row.source, len((row.text or "").encode().split()))
        for row in mixed_df.collect()
    )
    assert actual == expected
    assert (
        "hashpartitioning" not in (plan := executed_plan(mixed_df))
        and "Python" not in plan
    )


def test_query_meets_every_source_target(spark, medium_data):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium_data).collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(row.source_size for row in first_rows)
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    mixture = plan_mix(docs, assign_cyclic_weights(docs))
    assert mixture.allocation().isEmpty() and mixture.documents().isEmpty()
