"""Query entry points that run the cleaning steps on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.cleaning import catalogue
from screentally.cleaning.transform import load_cleaned_tables
from screentally.model import TABLES
from screentally.operators.frames import union_all
from screentally.operators.ranking import number_rows


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie, with the release year extracted from its title."""
    return load_cleaned_tables(spark, data_dir).movies


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and known genre."""
    return catalogue.explode_genres(load_cleaned_tables(spark, data_dir).entries)


def build_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre lookup table, with ids assigned in order of first appearance."""
    return load_cleaned_tables(spark, data_dir).genres


def build_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between movie ids and genre ids."""
    return load_cleaned_tables(spark, data_dir).movie_genres


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid ratings of known movies."""
    return load_cleaned_tables(spark, data_dir).ratings


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated tags of known movies, trimmed and lowercased."""
    return load_cleaned_tables(spark, data_dir).tags


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external catalogue links of known movies."""
    return load_cleaned_tables(spark, data_dir).links


def clean_genome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per descriptor, with its name trimmed."""
    return load_cleaned_tables(spark, data_dir).genome_tags


def clean_genome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid relevance scores of known movies and descriptors."""
    return load_cleaned_tables(spark, data_dir).genome_scores


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row ids, in file order, to the cleaned ratings and tags."""
    tables = load_cleaned_tables(spark, data_dir)
    return union_all(
        number_rows(tables[name].select(F.lit(name).alias("tbl"), "line_no"))
        for name, spec in TABLES.items()
        if spec.numbered
    )
