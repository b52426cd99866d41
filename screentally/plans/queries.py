"""Entry points for batch jobs that read the raw tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.cleaning.transform import load_cleaned_tables
from screentally.plans import report_batch
from screentally.reports.queries import SNAPSHOT_TIME
from screentally.storage.database import Database, embedded_database
from screentally.storage.scratch import materialize, materialize_all, scratch_scope
from screentally.storage.versions import output_folder
from screentally.tables import TableSet


def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the cleaned tables, write the 22 standard reports as CSV to ``output_dir``, and return a manifest."""
    with scratch_scope():
        tables = TableSet(materialize_all(spark, load_cleaned_tables(spark, data_dir)))
        return report_batch.export_reports(
            tables, output_folder(spark, output_dir), SNAPSHOT_TIME
        )
