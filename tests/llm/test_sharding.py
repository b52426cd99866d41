"""Test shard assignment against a sequential reference implementation."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from screentally.llm import queries
from screentally.llm.sharding import assign_shards, write_shards
from screentally.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose
from tests.support import executed_plan, collect_sorted


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_query_matches_sequential_reference(spark, small_data):
    rows = sorted(
        queries.read_table(spark, small_data)
        .select("doc_id", F.col("text").cast("binary"))
        .collect()
    )
    total_size = sum(len(text) + 8 for _, text in rows)
    offset = 0
    next_slot = Counter()
    expected = []
    for doc_id, text in rows:
        size = len(text) + 8
        shard = (2 * offset + size) * 24 // (2 * total_size)
        expected.append(
            (doc_id, size, zlib.crc32(text), "bytes", shard, next_slot[shard], None)
        )
        offset += size
        next_slot[shard] += 1
    assert collect_sorted(queries.balanced_shards(spark, small_data)) == expected


def test_edge_case_rows_are_assigned_slots_and_preserve_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assignments = assign_shards(docs, 40).orderBy("shard", "slot").collect()
    assert sorted(map(str, (row.record for row in assignments))) == sorted(
        map(str, docs.collect())
    )
    assert [row.size for row in assignments] == [
        len((row.record.text or "").encode()) + 8 for row in assignments
    ]
    assert [row.record.doc_id for row in assignments[:3]] == [None] * 3
    for shard, count in Counter(row.shard for row in assignments).items():
        assert 0 <= shard < 40 and [
            row.slot for row in assignments if row.shard == shard
        ] == list(range(count))


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs = documents(spark, [(1, "same")] * 600)
    assert collect_sorted(assign_shards(docs, 6).groupBy("shard").count()) == [
        (shard, 100) for shard in range(6)
    ]


def test_total_size_times_shard_count_can_exceed_int64(spark):
    sharded_df = assign_shards(spark.range(100), 100, F.lit(10**16), ["id"])
    assert collect_sorted(sharded_df.select("record.id", "shard", "slot")) == [
        (i, i, 0) for i in range(100)
    ]


def test_written_shards_are_balanced_and_read_back_in_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [(doc_id, make_prose(rng, rng.randint(1, 9))) for doc_id in range(400)]
    manifest = write_shards(
        assign_shards(documents(spark, rows), 5), str(tmp_path / "shards")
    ).collect()
    target_size = sum(shard.size for shard in manifest) / 5
    assert all(
        abs(shard.size - target_size) <= max(len(text) for _, text in rows) + 8
        for shard in manifest
    )
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        assert (slots := pq.read_table(file)["slot"].to_pylist()) == sorted(slots)
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    records = [
        row["record"]
        for row in sorted(written_rows, key=lambda row: (row["shard"], row["slot"]))
    ]
    assert [(record["doc_id"], record["text"]) for record in records] == rows


def test_plan_after_sort_has_no_text_shuffle_or_python_udfs(spark):
    plan = executed_plan(assign_shards(documents(spark, EDGE_CASE_ROWS), 3))
    assert plan.count("FileScan parquet [record") == 1 and "Python" not in plan
    assert "record" not in plan[plan.index("Exchange hashpartitioning") :]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
