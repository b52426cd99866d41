"""Entry points for running profiles and audits on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screentally.cleaning.transform import load_cleaned_tables
from screentally.model import TABLES_UNIQUE_AFTER_CLEANING
from screentally.quality import audits
from screentally.sources.raw_tables import RawTables
from screentally.storage.versions import output_folder


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the cleaned tables."""
    return audits.audit_keys(load_cleaned_tables(spark, data_dir))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys in the raw tables."""
    return audits.audit_raw_references(RawTables(spark, data_dir))


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows that violate a not-null, length or range constraint."""
    return audits.audit_domains(load_cleaned_tables(spark, data_dir))
