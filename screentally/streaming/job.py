"""Shared streaming logic: stateful deduplication and exactly-once publishing of micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screentally.session import fixed_partition_count, settings
from screentally.storage.scratch import materialize_result, scratch_scope
from screentally.storage.versions import DraftVersion, VersionedFolder

# Duplicates can arrive years late, so keys are never evicted. RocksDB keeps this large state on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subfolders."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit the first row per key, ordered by ``order_cols``, exactly once. Requires update output mode.

    ``dropDuplicates`` would pick an arbitrary row within a micro-batch. An aggregation picks the first, but re-emits
    the key whenever a duplicate arrives. The batch timestamp, which is stable on replay, filters out those updates.
    """
    value_cols = [name for name in stream_df.columns if name not in (*key, *order_cols)]
    return (
        stream_df.withColumn("seen", F.current_timestamp())
        .groupBy(*key)
        .agg(
            F.min(F.struct(*order_cols, *value_cols)).alias("first"),
            (F.min("seen") == F.max("seen")).alias("is_new"),
        )
        .filter("is_new")
        .select(*key, "first.*")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint in a versioned folder.

    A micro-batch's tables are published atomically with its batch ID. If the job stops before publishing, the batch
    is reprocessed; if it stops afterwards, the replayed batch is detected and skipped.
    """

    def __init__(self, folder: VersionedFolder):
        self.spark = folder.spark
        self.folder = folder

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        """Process one micro-batch from :meth:`arrivals` and write the changes to ``draft``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last published batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 hour'). If None, process available files and stop."""
        checkpoint = self.folder.root / "checkpoint"
        if self._last_published() >= 0 and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint.uri} is gone, so rows already taken in could not be told from new"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with settings(self.spark, self._query_settings()):
            return (
                self.arrivals()
                .writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint.uri)
                .foreachBatch(self._publish)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    @scratch_scope()
    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the streaming plan runs exactly once, however many times the job reads it.
        materialized_df = materialize_result(self.spark, lambda: batch_df, compact=True)
        if batch_id > self._last_published():
            with self.folder.draft() as draft:
                draft.notes["batch_id"] = batch_id
                self.apply(materialized_df, draft)

    def _query_settings(self) -> dict[str, str]:
        """Return the configs the query captures at startup. The session's state store configs take precedence."""
        session_conf = self.spark.conf.getAll
        state_conf = {
            key: session_conf.get(key, default)
            for key, default in STATE_SETTINGS.items()
        }
        return {
            **state_conf,
            "spark.sql.shuffle.partitions": str(fixed_partition_count(self.spark)),
        }

    def _last_published(self) -> int:
        latest = self.folder.latest()
        return latest.notes.get("batch_id", -1) if latest else -1
