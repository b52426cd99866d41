"""Tests that a history table's bucket count scales with its initial load, keeping each write task bounded in size."""

from pyspark.sql import functions as F

from screentally.operators import tasks
from screentally.session import settings
from screentally.storage.history_table import HistoryTable
from screentally.storage.scratch import materialize
from screentally.storage.versions import VersionedFolder
from tests.support import collect_sorted


def test_bucket_size_stays_bounded_as_initial_load_grows(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(tasks, "TASK_BYTES", 2_048)

    def measure_max_bucket_size(num_rows):
        folder = VersionedFolder(spark, str(tmp_path / str(num_rows)))
        table = HistoryTable(folder, "numbers", ["id"], F.lit(0))
        with folder.draft() as draft:
            stored_df = table.append(draft, materialize(spark.range(num_rows)))
        assert collect_sorted(table.find(spark.range(num_rows - 2, num_rows + 2))) == [
            (num_rows - 2,),
            (num_rows - 1,),
        ]
        return (
            stored_df.groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert measure_max_bucket_size(40_000) < 1.5 * measure_max_bucket_size(10_000)
