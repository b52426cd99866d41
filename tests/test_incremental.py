"""Tests that deliveries produce the same tables whether loaded incrementally, in a single batch, or replayed."""

from datetime import datetime

from pyspark.sql import functions as F

from screentally.cleaning.transform import load_cleaned_tables
from screentally.definitions import load_definition
from screentally.functions.times import timestamp_ntz_literal
from screentally.incremental.catalogue import CatalogueStore
from screentally.incremental.history import CatalogueHistory
from screentally.incremental.ratings import RatingStore, read_known_movies
from screentally.incremental.waiting import PendingRatingStore
from screentally.sources.raw_tables import read_deliveries
from screentally.storage.versions import VersionedFolder
from tests.datasets import numbered, write_data_folder
from tests.support import assert_matches_sql, collect_sorted

FIRST, SECOND, THIRD = (datetime(2024, 1, day) for day in (7, 14, 21))


def split_deliveries(deliveries_df):
    is_early = F.col("delivered_at") < timestamp_ntz_literal(datetime(2024, 3, 28))
    return deliveries_df.filter(is_early), deliveries_df.filter(~is_early)


def test_rating_merge_and_summary_are_idempotent_across_restarts(
    spark, awkward_data, tmp_path
):
    folder = VersionedFolder(spark, str(tmp_path))
    movies_df = read_known_movies(spark, awkward_data)
    deliveries_df = read_deliveries(spark, awkward_data, "ratings")
    reports = []
    for batch_df in (*split_deliveries(deliveries_df), deliveries_df):
        store = RatingStore(folder)
        store.start(load_cleaned_tables(spark, awkward_data).ratings)
        reports.append(store.merge(batch_df, movies_df))
        summary = store.update_summary()

    assert_matches_sql(
        reports[0].union(reports[1]),
        awkward_data,
        load_definition("merge_weekly_ratings"),
    )
    assert {(row.inserted, row.table_rows) for row in reports[2].collect()} == {
        (0, store.read().count())
    }
    assert (
        folder.current().number
        == summary.folder.current().number
        == 1 + reports[2].count()
    )
    assert_matches_sql(
        summary.read(movies_df),
        awkward_data,
        load_definition("incremental_movie_stats"),
    )


def test_catalogue_upsert_ignores_stale_deliveries(spark, awkward_data, tmp_path):
    catalogue = CatalogueStore(VersionedFolder(spark, str(tmp_path)))
    catalogue.start(load_cleaned_tables(spark, awkward_data).entries)
    early_df, late_df = split_deliveries(read_deliveries(spark, awkward_data, "movies"))
    for batch_df in (early_df, late_df, early_df, late_df):
        catalogue.upsert(batch_df)
    assert catalogue.folder.current().number == 3
    assert_matches_sql(
        catalogue.read(), awkward_data, load_definition("upsert_movie_catalogue")
    )


def test_catalogue_status_is_relative_to_initial_load(spark, tmp_path):
    first_week = datetime(2024, 1, 7)
    second_week = datetime(2024, 1, 14)
    data_dir = write_data_folder(
        tmp_path,
        raw_movies=numbered(
            (1, "One", "War|Drama"), (2, "Two (1999)", "War"), (3, "Three", "War")
        ),
        weekly_movies=numbered(
            (1, "Mistake", "Comedy", first_week),
            (1, " One ", "Drama|War", second_week),
            (2, "Two (1999)", "Noir", second_week),
            (2, "Ignored", "War", second_week),
            (4, None, None, first_week),
        ),
    )
    catalogue = CatalogueStore(VersionedFolder(spark, str(tmp_path / "catalogue")))
    catalogue.start(load_cleaned_tables(spark, data_dir).entries)
    catalogue.upsert(read_deliveries(spark, data_dir, "movies"))
    assert catalogue.read().orderBy("movie_id").collect() == [
        (1, "One", None, "Drama|War", second_week, "same"),
        (2, "Two", 1999, "", second_week, "changed"),
        (3, "Three", None, "War", None, "same"),
        (4, "", None, "(no genres listed)", first_week, "new"),
    ]


def test_history_versions_reverted_values_and_ignores_replays(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        raw_movies=numbered((1, "One", "War")),
        weekly_movies=numbered(
            (1, " One", "War", FIRST),
            (1, "Uno", "War", SECOND),
            (1, "One", "War", THIRD),
            (2, "Two", "", SECOND),
        ),
    )
    history = CatalogueHistory(VersionedFolder(spark, f"{data_dir}/history"))
    history.start(load_cleaned_tables(spark, data_dir).entries)
    for timestamp in (FIRST, SECOND, THIRD, SECOND):
        history.apply(
            read_deliveries(spark, data_dir, "movies").filter(
                F.col("delivered_at") == timestamp_ntz_literal(timestamp)
            )
        )
    assert history.folder.current().number == 3
    assert history.read().drop("release_year", "genres").orderBy(
        "movie_id", "version_no"
    ).collect() == [
        (1, 1, "One", None, SECOND),
        (1, 2, "Uno", SECOND, THIRD),
        (1, 3, "One", THIRD, None),
        (2, 1, "Two", SECOND, None),
    ]
    titles = [
        sorted(row.title for row in history.as_of(timestamp).collect())
        for timestamp in (FIRST, SECOND)
    ]
    assert titles == [["One"], ["Two", "Uno"]]


def test_pending_rating_is_released_exactly_once_across_restarts(spark, tmp_path):
    early_ratings = [
        (1, 2, 3.25, 0, FIRST),
        (1, 3, 1.0, 0, FIRST),
        (1, 1, 1.0, 0, FIRST),
        (1, 2, 5.0, 0, SECOND),
    ]
    data_dir = write_data_folder(
        tmp_path,
        weekly_movies=numbered((1, "", "", FIRST), (2, "", "", THIRD)),
        weekly_ratings=numbered(*early_ratings),
    )
    for cutoff in (FIRST, THIRD, SECOND):
        store = PendingRatingStore(VersionedFolder(spark, f"{data_dir}/room"))
        store.start(load_cleaned_tables(spark, data_dir).movie_ids)
        is_delivered = F.col("delivered_at") <= timestamp_ntz_literal(cutoff)
        store.apply(
            *(
                read_deliveries(spark, data_dir, name).filter(is_delivered)
                for name in ("movies", "ratings")
            )
        )
    assert collect_sorted(store.read().select("line_no", "rating", "released_at")) == [
        (1, 3.3, THIRD),
        (2, 1.0, None),
    ]
