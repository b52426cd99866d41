"""Row-level diffs between two sets of tables, showing what a reload would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.model import TABLES
from screentally.operators.aggregates import aggregate_by
from screentally.operators.frames import union_all
from screentally.operators.joins import join_lookup
from screentally.quality.profile import row_counts
from screentally.session import run_concurrently
from screentally.storage.versions import VersionedFolder
from screentally.tables import Tables

# Natural keys for matching rows across loads. Row ids and genre ids are excluded because every load regenerates them.
MATCH_KEYS = {
    "movies": ["movie_id"],
    "genres": ["genre_name"],
    "movie_genres": ["movie_id", "genre_name"],
    "links": ["movie_id"],
    "genome_tags": ["tag_id"],
    "genome_scores": ["movie_id", "tag_id"],
    "ratings": ["user_id", "movie_id", "rating_date"],
    "tags": ["user_id", "movie_id", "tag", "tag_date"],
}
CHANGES = ("added", "removed", "changed")


def compare_tables(old: Tables, new: Tables, output: VersionedFolder) -> DataFrame:
    """Write each table's diff to ``output`` and return the row counts ``tbl, added, removed, changed, unchanged``."""
    with output.draft() as draft:
        diffs = run_concurrently(
            output.spark,
            lambda name: draft.write(name, diff_rows(name, old, new)),
            TABLES,
        )
    change_counts = union_all(
        diff_df.agg(
            F.lit(name).alias("tbl"),
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in CHANGES
            ),
        )
        for name, diff_df in diffs.items()
    )
    unchanged = (F.col("row_count") - F.col("removed") - F.col("changed")).alias(
        "unchanged"
    )
    return change_counts.join(row_counts(old), "tbl").select("tbl", *CHANGES, unchanged)


def diff_rows(table_name: str, old: Tables, new: Tables) -> DataFrame:
    """Return a table's differing rows as ``change``, the key, and ``old_`` and ``new_`` versions of the other columns.

    Both sides are unioned and aggregated by key once, so any number of duplicate tags is reconciled by count.
    """
    key = MATCH_KEYS[table_name]
    value_columns = [
        column
        for column in TABLES[table_name].data_columns
        if column not in (*key, "genre_id")
    ]
    combined = union_all(
        _with_genre_names(table_name, tables).select(
            *key, *value_columns, F.lit(side == "new").alias("is_new")
        )
        for side, tables in (("old", old), ("new", new))
    )
    side_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    value_aggs = {
        f"{side}_{column}": F.max(F.when(side_filters[side], F.col(column)))
        for column in value_columns
        for side in side_filters
    }
    count_delta = F.col("surplus")
    values_match = F.struct(*(f"old_{column}" for column in value_columns)) == F.struct(
        *(f"new_{column}" for column in value_columns)
    )
    change_type = (
        F.when(count_delta > 0, "added")
        .when(count_delta < 0, "removed")
        .when(~values_match, "changed")
    )
    count_delta_agg = F.sum(F.when(side_filters["new"], 1).otherwise(-1)).alias(
        "surplus"
    )
    aggregations = [
        count_delta_agg,
        *(agg.alias(column) for column, agg in value_aggs.items()),
    ]
    # Keys are unique in screened tables, except for tags, which may contain duplicates.
    may_be_hot = table_name == "tags" or not (old.screened and new.screened)
    return (
        aggregate_by(combined, key, aggregations, may_be_hot=may_be_hot)
        .withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.greatest(F.abs(count_delta), F.lit(1)))),
        )
        .select("change", *key, *value_aggs)
    )


def _with_genre_names(table_name: str, tables: Tables) -> DataFrame:
    return (
        join_lookup(tables[table_name], tables.genres, ["genre_id"])
        if table_name == "movie_genres"
        else tables[table_name]
    )
