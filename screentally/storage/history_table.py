"""An append-only table whose lookup cost scales with the size of the delivery rather than the full history."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.operators.bitmaps import prefilter_by_key
from screentally.operators.frames import create_small_df
from screentally.operators.joins import fits_broadcast
from screentally.operators.tasks import task_count
from screentally.session import fixed_partition_count
from screentally.storage.files import COMPACT_PARQUET_OPTIONS, Location
from screentally.storage.scratch import materialize
from screentally.storage.versions import DraftVersion, VersionedFolder

# Just over two years. Timestamps fall within years 1 to 9999, so there are fewer than 5,000 periods.
PERIOD_SECONDS = 1 << 26
# Each bucket is sorted and written by one task. On the first append it gets at most about this many tasks' input.
TASKS_PER_BUCKET = 8


class HistoryTable:
    """An append-only table in a versioned folder, partitioned by time period and bucketed by ``key``.

    Joining a delivery against years of history reads only the periods that the delivery covers, and bucketing means
    only the delivery is shuffled. ``epoch_seconds`` is a row's timestamp and must be derived from the key alone.
    The size of the first append fixes the number of buckets. Each append records the full layout in its manifest,
    so the latest one describes the whole table.
    """

    def __init__(
        self,
        folder: VersionedFolder,
        name: str,
        key: Sequence[str],
        epoch_seconds: Column,
    ):
        self._folder = folder
        self._name = name
        self._key = list(key)
        self._period = F.floor(epoch_seconds / PERIOD_SECONDS).alias("period")

    def read(self) -> DataFrame | None:
        """Return all published rows, or None before the first append."""
        layout = self._layout()
        return self._read(layout, layout["parts"]) if layout else None

    def size(self) -> int:
        """Return the number of published rows, as counted from the written files at each append."""
        return layout["rows"] if (layout := self._layout()) else 0

    def append(self, draft: DraftVersion, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them read back from the written files."""
        spark = self._folder.spark
        location = draft.location / self._name
        schema = rows.schema.toNullable().toDDL()
        num_buckets = max(
            fixed_partition_count(spark), task_count(rows) // TASKS_PER_BUCKET
        )
        layout = self._layout() or {
            "buckets": num_buckets,
            "schema": schema,
            "rows": 0,
            "parts": [],
        }
        repartitioned_df = rows.select("*", self._period).repartition(
            layout["buckets"], *self._key
        )
        writer = repartitioned_df.write.partitionBy("period").bucketBy(
            layout["buckets"], *self._key
        )
        with _temporary_table_name(spark) as table:
            writer.saveAsTable(
                table,
                format="parquet",
                path=location.qualified(),
                **COMPACT_PARQUET_OPTIONS,
            )

        periods = (
            int(name.removeprefix("period="))
            for name in location.names()
            if name.startswith("period=")
        )
        parts = [[draft.number, period] for period in periods]
        new_df = self._read(layout, parts)
        draft.notes[self._name] = {
            **layout,
            "rows": layout["rows"] + new_df.count(),
            "parts": layout["parts"] + parts,
        }
        draft.declare(self._name, rows.schema)
        return new_df

    def find(self, keys_df: DataFrame, sift: bool = False) -> DataFrame:
        """Return the published rows whose key is in ``keys_df``, which must be distinct and is evaluated twice.

        Set ``sift`` when the keys far outnumber the stored rows. Most unmatched keys are then filtered out before
        the shuffle, and duplicate keys are allowed.
        """
        layout, keys_df = self._layout(), keys_df.select(*self._key)
        key_periods = {
            period for (period,) in keys_df.select(self._period).distinct().collect()
        }
        parts = [part for part in layout["parts"] if part[1] in key_periods]
        if sift:
            keys_df = prefilter_by_key(
                keys_df, self._read(layout, parts), self._key
            ).distinct()
        if not parts or fits_broadcast(keys_df):
            return materialize(
                self._read(layout, parts).join(keys_df, self._key, "semi")
            )
        with self._as_bucketed_table(layout, parts) as bucketed_df:
            return materialize(bucketed_df.join(keys_df, self._key, "semi"))

    def _layout(self) -> dict | None:
        version = self._folder.latest_with(self._name)
        return version.notes[self._name] if version else None

    def _location(self, version: int, period: int) -> Location:
        return self._folder.location_of(version) / f"{self._name}/period={period}"

    def _read(self, layout: dict, parts: list[list[int]]) -> DataFrame:
        spark = self._folder.spark
        if not parts:
            return create_small_df(spark, [], layout["schema"])
        return spark.read.schema(layout["schema"]).parquet(
            *(self._location(*part).uri for part in parts)
        )

    @contextmanager
    def _as_bucketed_table(
        self, layout: dict, parts: list[list[int]]
    ) -> Iterator[DataFrame]:
        """Register ``parts`` as partitions of a temporary catalog table, since bucketing requires a catalog table."""
        spark = self._folder.spark
        partition_specs = (
            f"PARTITION (_part = {index}) LOCATION {_to_sql_literal(self._location(*part))}"
            for index, part in enumerate(parts)
        )
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({layout['schema']}, _part INT) USING parquet PARTITIONED BY (_part)"
                f" CLUSTERED BY ({', '.join(self._key)}) INTO {layout['buckets']} BUCKETS"
                f" LOCATION {_to_sql_literal(self._folder.root / table)}"
            )
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield spark.table(table).drop("_part")


def _to_sql_literal(location: Location) -> str:
    """Format a location as an escaped SQL string literal."""
    return "'" + location.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table = f"screentally_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
