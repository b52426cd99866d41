"""Tests that reading a large LatestRowTable colocates each user's rows."""

from pyspark.sql import functions as F

from screentally.operators import tasks
from screentally.storage.keyed_table import LatestRowTable
from screentally.storage.versions import VersionedFolder
from tests.support import collect_sorted


def test_read_returns_latest_rows_colocated_by_user(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(tasks, "TASK_BYTES", 1_024)
    folder = VersionedFolder(spark, str(tmp_path))
    table = LatestRowTable(folder, "ratings", ["user_id", "movie_id"], "time")
    for batch_id, time_expr in enumerate(["1L", "id % 3"]):
        df = spark.range(3_000).selectExpr(
            "id DIV 5 user_id",
            "id movie_id",
            f"{time_expr} AS time",
            f"{batch_id} AS batch",
        )
        with folder.draft() as draft:
            table.upsert(draft, df)
    actual = collect_sorted(
        table.read().select("movie_id", "batch", "user_id", F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [
        (movie_id, int(movie_id % 3 == 2)) for movie_id in range(3_000)
    ]
    assert len({row[2:] for row in actual}) < 1.3 * 600
