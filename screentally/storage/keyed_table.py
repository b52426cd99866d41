"""Merge-on-read upserts into a Parquet table, avoiding a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screentally.operators.aggregates import repartition_by_key_prefix
from screentally.operators.frames import union_all
from screentally.operators.joins import fits_broadcast
from screentally.operators.ranking import top_per_group
from screentally.operators.tasks import is_large
from screentally.storage.versions import DraftVersion, VersionedFolder

# After this many change sets the table is compacted into a new base snapshot, which keeps reads cheap.
MAX_CHANGE_SETS = 16


class KeyedTable:
    """A table in a versioned folder, stored as a base snapshot plus subsequent change sets.

    An upsert writes only the changed keys, so its cost scales with the delivery rather than the table.
    """

    def __init__(self, folder: VersionedFolder, name: str, key: Sequence[str]):
        self._folder = folder
        self._name = name
        self._changes_name = f"{name}_changes"
        self._key = list(key)

    def read(self) -> DataFrame | None:
        """Return the current rows, or None before the first upsert."""
        base_df, change_sets = self._parts()
        return self._apply(base_df, change_sets) if change_sets else base_df

    def upsert(
        self, draft: DraftVersion, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys. Keys found only in ``cleared`` are deleted."""
        base_df, change_sets = self._parts()
        if base_df is None:
            draft.write(self._name, rows)
            return
        changes_df = rows.withColumn("_present", F.lit(True))
        if cleared is not None:
            tombstones_df = cleared.select(*self._key, F.lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(draft.number))
        if len(change_sets) < MAX_CHANGE_SETS:
            draft.write(self._changes_name, changes_df)
        else:
            draft.write(self._name, self._apply(base_df, [*change_sets, changes_df]))

    def _parts(self) -> tuple[DataFrame | None, list[DataFrame]]:
        change_sets = []
        for version in self._folder.history():
            if self._name in version.schemas:
                return version.read(self._name), change_sets
            if self._changes_name in version.schemas:
                change_sets.append(version.read(self._changes_name))
        return None, []

    def _apply(self, base_df: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        changes_df = union_all(change_sets)
        unchanged_df = base_df.join(changes_df.select(*self._key), self._key, "anti")
        return union_all(
            df.select(*base_df.columns)
            for df in (unchanged_df, self._winners(base_df, changes_df))
        )

    def _winners(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``changes_df``."""
        latest_version = F.max("_version").over(Window.partitionBy(*self._key))
        return changes_df.withColumn("_newest", latest_version).filter(
            "_version = _newest AND _present"
        )


class LatestRowTable(KeyedTable):
    """A table with one row per key, replaced only by an upserted row with a strictly later ``time_col``.

    Conflicts are resolved on read or during compaction, so an upsert never has to look up existing rows.
    """

    def __init__(
        self, folder: VersionedFolder, name: str, key: Sequence[str], time_col: str
    ):
        super().__init__(folder, name, key)
        self._time = time_col

    def _apply(self, base_df: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        changes_df = union_all(change_sets)
        if fits_broadcast(changes_df.select(*self._key)):
            return super()._apply(base_df, change_sets)
        # Splitting changed from unchanged keys would shuffle the table twice. Ranking all rows shuffles it once.
        return self._latest(base_df, changes_df).select(*base_df.columns)

    def _winners(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._latest(
            base_df.join(changes_df.select(*self._key), self._key, "semi"), changes_df
        )

    def _latest(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        union_df = base_df.withColumn("_version", F.lit(0)).unionByName(
            changes_df.drop("_present")
        )
        group_cols = self._key
        if is_large(union_df):
            union_df = repartition_by_key_prefix(union_df, self._key, union_df)
            group_cols = [*self._key, "_piece"]
        return top_per_group(union_df, group_cols, [F.desc(self._time), "_version"], 1)
