"""Test versioned folders, upserts, scratch storage, CSV output and the database export."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from screentally.model import TABLES
from screentally.operators.frames import create_small_df
from screentally.reports.movies import movie_stats
from screentally.session import settings
from screentally.storage import history_table, keyed_table
from screentally.storage.database import SETTINGS_PREFIX, Database, embedded_database
from screentally.storage.files import Location, OwnedFolder
from screentally.storage.history_table import PERIOD_SECONDS, HistoryTable
from screentally.storage.keyed_table import KeyedTable
from screentally.storage.scratch import (
    materialize,
    materialize_all,
    release,
    scratch_scope,
    get_scratch_root,
    replace_materialized,
)
from screentally.storage.versions import VersionedFolder
from screentally.tables import TableSet
from tests.datasets import INT64_MAX
from tests.support import assert_same_rows, physical_plan, collect_sorted


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "it's odd"))


def test_only_committed_versions_are_visible(spark, folder):
    folder.replace("numbers", spark.range(1))
    folder.draft().write("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), folder.draft() as draft:
        draft.write("numbers", spark.range(3))
        raise ZeroDivisionError
    assert not draft.location.exists()
    assert folder.current().read("numbers").count() == 1

    folder.replace("numbers", spark.range(4))
    assert folder.current().read("numbers").count() == 4
    assert folder.read_appended("numbers").count() == 5


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(Location(spark, str(tmp_path)))


def test_upserts_replace_and_delete_keys_across_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(folder, "letters", ["key"])
    steps = [
        (
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
            [],
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        ([(1, "e"), (4, "f")], [1, 2], [(1, "e"), (3, "d"), (4, "f")]),
        ([(2, "g")], [4], [(1, "e"), (2, "g"), (3, "d")]),
        ([(3, "h")], [], [(1, "e"), (2, "g"), (3, "h")]),
        ([], [1], [(2, "g"), (3, "h")]),
    ]
    for rows, deleted_keys, expected in steps:
        with folder.draft() as draft:
            deleted_keys_df = create_small_df(spark, zip(deleted_keys), "key int")
            table.upsert(
                draft,
                create_small_df(spark, rows, "key int, letter string"),
                deleted_keys_df,
            )
        assert collect_sorted(table.read()) == expected
    assert [
        version.number for version in folder.history() if "letters" in version.schemas
    ] == [4, 1]


def test_history_lookup_does_not_shuffle_bucketed_table(
    spark, folder, no_broadcast, monkeypatch
):
    table = HistoryTable(folder, "numbers", ["id"], F.col("id") * PERIOD_SECONDS / 40)
    for start in (0, 100):
        with folder.draft() as draft:
            table.append(draft, spark.range(start, start + 100))
    table.append(folder.draft(), spark.range(200, 300))

    plans = []

    def record_plan(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(history_table, "materialize", record_plan)
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert collect_sorted(table.find(spark.range(0, 300, 7))) == [
            (n,) for n in range(0, 200, 7)
        ]
    assert "Bucketed: true" in plans[0] and plans[0].count("Exchange") == 1
    assert table.read().count() == 200
    assert all(entry.isTemporary for entry in spark.catalog.listTables())


def test_history_lookup_prunes_partitions_and_reads_one_manifest(
    spark, folder, monkeypatch
):
    table = HistoryTable(folder, "numbers", ["id"], F.col("id") * PERIOD_SECONDS / 10)
    for start in range(4):
        with folder.draft() as draft:
            table.append(draft, spark.range(start - 20, 30, 4))
            draft.write("log", spark.range(1))

    files_read = []
    manifests = []
    original_read_text = Location.read_text
    monkeypatch.setattr(
        history_table,
        "materialize",
        lambda df: files_read.extend(df.inputFiles()) or df,
    )
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda file: manifests.append(file.uri) or original_read_text(file),
    )
    assert collect_sorted(table.find(spark.range(-3, 0))) == [(-3,), (-2,), (-1,)]
    assert {Path(file).parent.name for file in files_read} == {"period=-1"}
    assert (table.size(), folder.read_appended("log").count(), len(set(manifests))) == (
        50,
        4,
        1,
    )
    assert table.find(spark.range(500, 501)).isEmpty()


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner_file = get_first_input_file(
            materialize_all(spark, {"in_a_thread": spark.range(3)})["in_a_thread"]
        )
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
    assert outer_file.is_relative_to(urlparse(get_scratch_root(spark)).path)


def test_replaced_scratch_table_is_deleted_immediately(spark):
    original_df = materialize(spark.range(3))
    file = Path(urlparse(original_df.inputFiles()[0]).path)
    release(original_df.filter("id > 0"))
    assert file.exists()
    assert (
        replace_materialized(original_df, original_df.filter("id > 0")).count() == 2
        and not file.exists()
    )


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    conf = {"spark.sql.warehouse.dir": "hdfs:///tables"}
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///tables"
    )


class TestDatabase:
    ROWS = {
        "movies": [
            (INT64_MAX, "🍿" * 500, None, 1),
            (-1, "", 1888, 2),
            (0, ' it\'s "odd"\n', 2030, 3),
        ],
        "links": [(INT64_MAX, None, "", 1), (-1, "0000123", None, 2)],
        "genome_scores": [(0, 1, Decimal("0.12345679"), 1)],
        "ratings": [
            (1, 1, 0, Decimal("0.5"), datetime(1, 1, 1), 1),
            (2, 1, 0, Decimal("3.3"), datetime(2023, 10, 1, 2, 15), 2),
            (3, 1, 0, Decimal("5.0"), datetime(9999, 12, 31, 23, 59, 59), 3),
        ],
    }

    @pytest.fixture
    def tables(self, spark):
        return {
            name: create_small_df(spark, self.ROWS.get(name, []), spec.schema)
            for name, spec in TABLES.items()
        }

    def test_values_round_trip_and_reload_overwrites_them(self, spark, tables):
        with embedded_database(spark) as database:
            database.reload(tables)
            for name, df in database.tables().items():
                assert df.dtypes == tables[name].dtypes
                assert collect_sorted(df) == collect_sorted(tables[name])
            database.reload({"movies": tables["movies"]})
            assert (
                database.read("movies").count(),
                database.read("ratings").count(),
            ) == (3, 0)

    def test_movie_stats_view_reflects_current_database_ratings(self, spark, tables):
        with embedded_database(spark) as database:
            database.reload(tables)
            database.reload({"movies": tables["movies"]})
            assert [row[3:] for row in database.movie_stats().collect()] == [
                (0, None, None, None)
            ] * 3
            database.append("ratings", tables["ratings"])
            assert_same_rows(
                collect_sorted(database.movie_stats()),
                collect_sorted(movie_stats(TableSet(tables))),
            )

    def test_reload_leaves_no_duplicates_after_task_retry(
        self, spark, tables, monkeypatch
    ):
        original_append = Database.append
        insert_counts = iter([2, 1])

        def append_with_simulated_retry(database, name, df):
            for _ in range(next(insert_counts)):
                original_append(database, name, df)

        monkeypatch.setattr(Database, "append", append_with_simulated_retry)
        with embedded_database(spark) as database:
            database.reload({"movies": tables["movies"]})
            assert database.read("movies").count() == 3

    def test_from_settings_uses_configured_url_and_truncate_preserves_indexes(
        self, spark, tables
    ):
        assert Database.from_settings(spark) is None
        with embedded_database(spark) as database:
            database.reload(tables)
            connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
            connection.createStatement().execute(
                'CREATE INDEX by_year ON movies ("release_year")'
            )
            with settings(
                spark,
                {
                    f"{SETTINGS_PREFIX}url": database.url,
                    f"{SETTINGS_PREFIX}truncate": "true",
                },
            ):
                Database.from_settings(spark).reload(
                    {"movies": tables["movies"].limit(1)}
                )
            assert database.read("movies").count() == 1
            connection.createStatement().execute("DROP INDEX by_year")
