"""Count violations of the key, foreign key and domain constraints defined in :mod:`screentally.model`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.functions.genres import split_genres
from screentally.functions.numbers import parse_double, parse_exact
from screentally.model import KNOWN_GENRES, TABLES
from screentally.operators.aggregates import aggregate_by
from screentally.operators.frames import create_small_df, union_all
from screentally.operators.tasks import repartition_by_size
from screentally.storage.warehouse import with_row_ids


class DomainRule(NamedTuple):
    """A constraint on one column, with a predicate that is true for rows that violate it."""

    column: str
    rule: str
    broken: Column


def domain_rules(table_name: str) -> Iterator[DomainRule]:
    """Yield the table's 'required', 'length' and 'range' rules. Nulls violate only 'required' rules."""
    for column in TABLES[table_name].columns:
        value = F.col(column.name)
        if column.required:
            yield DomainRule(column.name, "required", value.isNull())
        if column.max_length:
            yield DomainRule(column.name, "length", F.length(value) > column.max_length)
        if column.bounds:
            yield DomainRule(column.name, "range", ~value.between(*column.bounds))


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``tbl, rule, violations`` for every primary key and unique name, counting duplicates after the first."""
    return union_all(
        audit
        for table_name in TABLES
        for audit in _audit_keys(table_name, tables[table_name])
    )


def audit_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``tbl, column_name, rule, violations`` for every domain rule, scanning each table once."""
    return union_all(
        _audit_domain_rules(table_name, tables[table_name]) for table_name in TABLES
    )


def audit_table(tables: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Return ``tbl, column_name, rule, violations`` for all constraints on one table, including foreign keys."""
    df = tables[table_name]
    key_audits = [
        audit.withColumn("column_name", F.lit(None).cast("string"))
        for audit in _audit_keys(table_name, df)
    ]
    reference_audits = [
        count_unmatched(
            df.select(column.name), tables[column.parent], column.name
        ).select(
            *_label_columns(tbl=table_name, column_name=column.name, rule="reference"),
            "violations",
        )
        for column in TABLES[table_name].references
    ]
    return union_all(
        [_audit_domain_rules(table_name, df), *key_audits, *reference_audits]
    )


def audit_raw_references(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count foreign keys in the raw tables that match no movie, genome tag or known genre."""
    movies = raw_tables["movies"]
    known_genres = create_small_df(
        movies.sparkSession, [(name,) for name in KNOWN_GENRES], "genre_name string"
    )
    genres = movies.select(
        F.explode(F.array_remove(split_genres(F.col("genres")), "")).alias("genre_name")
    )
    audits = {
        ("ratings", "movies"): count_unmatched(
            raw_tables["ratings"].select("movie_id"), movies, "movie_id"
        ),
        ("tags", "movies"): count_unmatched(
            raw_tables["tags"].select("movie_id"), movies, "movie_id"
        ),
        ("links", "movies"): count_unmatched(
            _link_references(raw_tables["links"]), movies, "movie_id"
        ),
        ("genome_scores", "movies"): count_unmatched(
            raw_tables["genome_scores"].select("movie_id"), movies, "movie_id"
        ),
        ("genome_scores", "genome_tags"): count_unmatched(
            raw_tables["genome_scores"].select("tag_id"),
            raw_tables["genome_tags"],
            "tag_id",
        ),
        ("movies", "genres"): count_unmatched(genres, known_genres, "genre_name"),
    }
    return union_all(
        audit.select(*_label_columns(tbl=f"raw_{child}", parent=parent), "*")
        for (child, parent), audit in audits.items()
    )


def count_unmatched(
    references: DataFrame, parent: DataFrame, join_key: str
) -> DataFrame:
    """Return one row counting the non-null references, the orphaned references and the distinct orphaned keys.

    References are aggregated by value before the join, so a hot key contributes only one row.
    """
    reference_counts = references.dropna("all").groupBy(*references.columns).count()
    parent_keys = parent.select(join_key).distinct().withColumn("known", F.lit(True))
    is_orphan = F.col("known").isNull()
    return (
        reference_counts.join(parent_keys, join_key, "left")
        .agg(
            F.sum("count").alias("checked"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("violations"),
            F.count_if(is_orphan).alias("unknown_keys"),
        )
        .fillna(0)
    )


def _label_columns(**labels: str) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in labels.items()]


def _audit_keys(table_name: str, df: DataFrame) -> Iterator[DataFrame]:
    spec = TABLES[table_name]
    keys = {"primary_key": spec.key}
    if spec.unique_name:
        keys["unique_name"] = (spec.unique_name,)
    for rule, key in keys.items():
        if set(key) <= set(df.columns):
            key_counts = aggregate_by(df, key, [F.count("*").alias("count")])
        else:
            # Ids generated here cannot be skewed, and hot-key detection would number the rows twice.
            key_counts = (
                repartition_by_size(with_row_ids(table_name, df), *key)
                .groupBy(*key)
                .count()
            )
        yield key_counts.agg(
            *_label_columns(tbl=table_name, rule=rule),
            F.sum(F.col("count") - 1).alias("violations"),
        ).fillna(0)


def _audit_domain_rules(table_name: str, df: DataFrame) -> DataFrame:
    violation_counts = [
        F.struct(
            *_label_columns(tbl=table_name, column_name=column, rule=rule),
            F.count_if(is_violation).alias("violations"),
        )
        for column, rule, is_violation in domain_rules(table_name)
    ]
    return df.agg(F.array(*violation_counts).alias("counts")).select(F.inline("counts"))


def _link_references(raw_links: DataFrame) -> DataFrame:
    """Parse each finite key into ``movie_id``, or into ``oversized`` if it overflows a bigint."""
    movie_id = parse_exact(F.col("movie_id")).try_cast("bigint")
    double_id = parse_double(F.col("movie_id"))
    oversized = F.when(movie_id.isNull() & (F.abs(double_id) < float("inf")), double_id)
    return raw_links.select(oversized.alias("oversized"), movie_id.alias("movie_id"))
