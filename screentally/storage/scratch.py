"""Materialize intermediate tables in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from screentally.session import run_concurrently, settings
from screentally.storage.files import COMPACT_PARQUET_OPTIONS, Location, OwnedFolder

_scratch_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the warehouse folder, which executors also share."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a temporary folder that is deleted when the application exits."""
    folder = OwnedFolder(
        Location(spark, get_scratch_root(spark)) / f"screentally-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside this block or decorated function when it exits."""
    folders: list[OwnedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when each query ends, without waiting for GC."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving the optimizer their actual size.

    Use ``compact`` for copies of source tables. Avoid it for lookup tables, where the smaller files would make
    Spark underestimate the size and broadcast too eagerly.
    """
    return materialize_result(rows.sparkSession, lambda: rows, compact)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], compact: bool = False
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete any intermediate tables it materialized."""
    folder = create_scratch_folder(spark)
    if (folders := _scratch_scope.get()) is not None:
        folders.append(folder)
    path = (folder / "rows").uri
    with scratch_scope():
        df = build_df()
        df.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], compact: bool = True
) -> dict[str, DataFrame]:
    """:func:`materialize` several tables concurrently."""
    return run_concurrently(
        spark, lambda name: materialize(tables[name], compact), tables
    )


def release(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`materialize`. No-op for any other DataFrame."""
    if folder := _materialized_folders.pop(df, None):
        folder.remove()


def replace_materialized(previous_df: DataFrame | None, rows: DataFrame) -> DataFrame:
    """:func:`materialize` ``rows``, then :func:`release` the previous loop iteration's result, if any."""
    materialized_df = materialize(rows)
    if previous_df is not None:
        release(previous_df)
    return materialized_df
