"""Versioned output folders with atomic commits.

Parquet has no transactions, and an overwrite deletes the old table before the new one is complete. Every write
therefore goes to a new numbered folder, which becomes visible only once its manifest is written::

    <root>/v000007/<table>/part-*.parquet
    <root>/v000007/_PUBLISHED.json

If a run fails midway, the previous version remains current. This module never deletes published versions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screentally.storage.files import COMPACT_PARQUET_OPTIONS, Location, OwnedFolder
from screentally.storage.scratch import create_scratch_folder

MANIFEST = "_PUBLISHED.json"


@dataclass(frozen=True)
class Version:
    """A published version, with its table schemas and the writer's metadata (``notes``).

    ``holders`` maps each table to the versions containing it, up to and including this one, so a single manifest
    describes the full history.
    """

    number: int
    location: Location
    schemas: dict[str, dict]
    notes: dict[str, Any]
    holders: dict[str, list[int]]

    def read(self, table: str, *other_locations: Location) -> DataFrame:
        """Read a table from this version, unioned with the same table from the versions at ``other_locations``."""
        reader = self.location.spark.read.schema(
            StructType.fromJson(self.schemas[table])
        )
        return reader.parquet(
            *(
                f"{location.uri}/{table}"
                for location in (self.location, *other_locations)
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in self.schemas}


class DraftVersion:
    """An uncommitted version. As a context manager, it is published on success and discarded on failure."""

    def __init__(
        self, location: OwnedFolder, number: int, holders: dict[str, list[int]]
    ):
        self.location = location
        self.number = number
        self.notes: dict[str, Any] = {}
        self._schemas: dict[str, dict] = {}
        self._holders = holders

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table to this draft and return it read back from the written files."""
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet((self.location / table).uri)
        self.declare(table, df.schema)
        return self.location.spark.read.schema(df.schema).parquet(
            (self.location / table).uri
        )

    def read(self, table: str) -> DataFrame:
        """Read a table previously added to this draft."""
        reader = self.location.spark.read.schema(
            StructType.fromJson(self._schemas[table])
        )
        return reader.parquet((self.location / table).uri)

    def declare(self, table: str, schema: StructType) -> None:
        """Register a table whose Parquet files have already been written."""
        self._schemas[table] = schema.jsonValue()

    def __enter__(self) -> DraftVersion:
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        if exc_type is None:
            holders = self._holders | {
                table: [*self._holders.get(table, []), self.number]
                for table in self._schemas
            }
            manifest = {
                "notes": self.notes,
                "schemas": self._schemas,
                "holders": holders,
            }
            (self.location / MANIFEST).create_atomically(json.dumps(manifest))
        else:
            self.location.remove()


class VersionedFolder:
    """A folder of numbered versions that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def draft(self) -> DraftVersion:
        number = max(self._numbers(), default=0) + 1
        latest = self.latest()
        return DraftVersion(
            OwnedFolder(self.location_of(number)),
            number,
            latest.holders if latest else {},
        )

    def history(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return filter(None, map(self._version, sorted(self._numbers(), reverse=True)))

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def latest_with(self, table: str) -> Version | None:
        """Return the latest version containing ``table``, or None if there is none."""
        latest = self.latest()
        if latest is None or table in latest.schemas:
            return latest
        return (
            self._version(latest.holders[table][-1])
            if table in latest.holders
            else None
        )

    def current(self) -> Version:
        """Return the latest version, raising ``FileNotFoundError`` if none has been published."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root.uri}")
        return version

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Publish a version containing only this table and return the stored table."""
        with self.draft() as draft:
            return draft.write(table, df)

    def read_appended(self, table: str) -> DataFrame | None:
        """Read an append-only table as the union of all its versions, or return None if no version contains it."""
        latest = self.latest_with(table)
        return (
            latest.read(table, *map(self.location_of, latest.holders[table][:-1]))
            if latest
            else None
        )

    def location_of(self, number: int) -> Location:
        return self.root / f"v{number:06d}"

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.root.names()
            if re.fullmatch(r"v[0-9]{6,}", name)
        ]

    def _version(self, number: int) -> Version | None:
        location = self.location_of(number)
        manifest = location / MANIFEST
        return (
            Version(number, location, **json.loads(manifest.read_text()))
            if manifest.exists()
            else None
        )


def output_folder(spark: SparkSession, target: str | None = None) -> VersionedFolder:
    """Return the versioned folder at ``target``, defaulting to a scratch folder deleted on application exit."""
    return VersionedFolder(spark, target or create_scratch_folder(spark).uri)
