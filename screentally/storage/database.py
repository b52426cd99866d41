"""Load and read the eight tables in a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from screentally.model import TABLES, ColumnSpec
from screentally.operators.frames import create_small_df
from screentally.session import is_local
from screentally.storage.scratch import materialize_all
from screentally.storage.warehouse import complete_set, conform
from screentally.tables import TableSet

log = logging.getLogger(__name__)

# Spark configs with this prefix are used as JDBC options (url, user, password, etc.).
SETTINGS_PREFIX = "spark.screentally.jdbc."
INSERT_BATCH_ROWS = 5_000
MAX_LOAD_ATTEMPTS = 3

MOVIE_VIEW = "movie_stats"
# Standard SQL template: each {column} becomes a quoted identifier and {double} the dialect's double type.
_MOVIE_VIEW_QUERY = """
SELECT
    m.{movie_id},
    m.{title},
    m.{release_year},
    COUNT(r.{rating}) AS {rating_count},
    AVG(CAST(r.{rating} * 10 AS {double})) / 10 AS {avg_rating},
    CAST(MIN(r.{rating}) AS {double}) AS {min_rating},
    CAST(MAX(r.{rating}) AS {double}) AS {max_rating}
FROM movies m
LEFT JOIN ratings r ON r.{movie_id} = m.{movie_id}
GROUP BY m.{movie_id}, m.{title}, m.{release_year}
"""
_MOVIE_VIEW_COLUMNS = (
    *TABLES["movies"].columns,
    ColumnSpec("rating_count", "bigint"),
    *(ColumnSpec(f"{stat}_rating", "double") for stat in ("avg", "min", "max")),
)

_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"
_DERBY_DROPPED_SQLSTATE = "08006"


class Database:
    """A JDBC database reachable from every executor. ``max_connections`` limits how many tasks use it concurrently."""

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], max_connections: int = 8
    ):
        self.url = options["url"]
        self._spark = spark
        self._options = {"preferTimestampNTZ": "true", **options}
        self._connections = max_connections
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the Spark session, or None if no JDBC URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        max_connections = int(options.pop("connections", 8))
        return cls(spark, options, max_connections) if "url" in options else None

    def reload(self, tables: Mapping[str, DataFrame]) -> None:
        """Recreate the tables (children first), load them (parents first) and recreate the ``movie_stats`` view.

        With the JDBC option ``truncate``, existing tables are truncated instead, preserving their indexes and grants.
        """
        all_tables = complete_set(self._spark, tables)
        self._drop_view()
        for name in reversed(TABLES):
            self._recreate(name)
        for name in TABLES:
            self._fill(name, conform(name, all_tables[name]))
        self._create_view()

    def append(self, name: str, df: DataFrame) -> None:
        """Insert ``df`` in batches. Its columns must match the target table."""
        writer = self._writer(
            df.repartition(self._connections, *TABLES[name].key), name
        )
        writer.option("batchsize", INSERT_BATCH_ROWS).mode("append").save()

    def read(self, name: str) -> DataFrame:
        """Read a table over parallel connections, partitioned by key range."""
        return self._read_by_key(name, name, TABLES[name].stored_columns)

    def movie_stats(self) -> DataFrame:
        """Read the database view with each movie's rating count and its average, minimum and maximum rating."""
        return self._read_by_key(MOVIE_VIEW, "movies", _MOVIE_VIEW_COLUMNS)

    def tables(self) -> TableSet:
        """Return the eight tables for use in reports or audits. Every action on them queries the database."""
        return TableSet({name: self.read(name) for name in TABLES})

    def snapshot(self) -> TableSet:
        """Materialize unfiltered copies of the eight tables, so that no predicate is pushed down to the database."""
        return TableSet(materialize_all(self._spark, self.tables()))

    def _read_by_key(
        self, name: str, bounds_table: str, columns: Sequence[ColumnSpec]
    ) -> DataFrame:
        row_count, min_key, max_key = self._extent(bounds_table)
        reader = (
            self._reader()
            .option("dbtable", name)
            .option("fetchsize", INSERT_BATCH_ROWS)
        )
        if row_count > INSERT_BATCH_ROWS:
            bounds = {
                "lowerBound": min_key,
                "upperBound": max_key,
                "numPartitions": self._connections,
            }
            reader = reader.options(
                partitionColumn=TABLES[bounds_table].key[0], **bounds
            )
        return reader.load().select(
            *(F.col(column.name).cast(column.type) for column in columns)
        )

    def _drop_view(self) -> None:
        """Drop the view if it exists, since most databases refuse to drop a table that a view depends on."""
        with self._connection() as (connection, options):
            if getattr(self._spark._jvm, f"{_JDBC_PACKAGE}.JdbcUtils").tableExists(
                connection, options
            ):
                connection.createStatement().execute(f"DROP VIEW {MOVIE_VIEW}")

    def _create_view(self) -> None:
        columns = ("rating", *(column.name for column in _MOVIE_VIEW_COLUMNS))
        quoted = {name: self._dialect.quoteIdentifier(name) for name in columns}
        double_type = (
            "DOUBLE"
            if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else "DOUBLE PRECISION"
        )
        statements = [
            f"CREATE VIEW {MOVIE_VIEW} AS {_MOVIE_VIEW_QUERY.format(double=double_type, **quoted)}"
        ]
        if self._options.get("truncate", "").lower() != "true":
            statements.append(
                f"CREATE INDEX ratings_by_movie ON ratings ({quoted['movie_id']}, {quoted['rating']})"
            )
        with self._connection() as (connection, _):
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Yield a connection from Spark's connection factory for view DDL, along with the view's JDBC options."""
        jvm = self._spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": MOVIE_VIEW}
        )
        options = getattr(jvm, f"{_JDBC_PACKAGE}.JdbcOptionsInWrite")(scala_options)
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            yield connection, options

    def _recreate(self, name: str) -> None:
        columns = TABLES[name].stored_columns
        schema = ", ".join(
            f"{column.name} {column.type}{' NOT NULL' * column.required}"
            for column in columns
        )
        writer = self._writer(create_small_df(self._spark, [], schema), name)
        # Spark maps strings to CLOB on Derby, which is not comparable. A code point needs up to two VARCHAR units.
        # Nullable strings stay CLOB, because Spark always binds a null string as a CLOB on Derby.
        column_types = [
            f"{c.name} VARCHAR({2 * c.max_length})"
            for c in columns
            if c.max_length and c.required
        ]
        if column_types and self.url.startswith("jdbc:derby:"):
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.mode("overwrite").save()

    def _fill(self, name: str, df: DataFrame) -> None:
        """Insert the rows exactly once.

        Each task commits its rows in one transaction. If its executor is lost just after the commit, Spark retries
        the task and inserts duplicates. A row count check detects this, and the table is then recreated and reloaded.
        """
        expected_count = df.count()
        if not expected_count:
            log.warning("The table %s has no rows to insert.", name)
            return
        for _ in range(MAX_LOAD_ATTEMPTS):
            self.append(name, df)
            actual_count = self._extent(name)[0]
            if actual_count == expected_count:
                return
            log.warning(
                "The table %s holds %d rows instead of %d; emptying it.",
                name,
                actual_count,
                expected_count,
            )
            self._recreate(name)
        raise RuntimeError(f"could not insert the rows of {name} exactly once")

    def _extent(self, name: str) -> tuple[int, int | None, int | None]:
        """Return a table's row count, minimum key and maximum key, computed in the database."""
        key = self._dialect.quoteIdentifier(TABLES[name].key[0])
        query = f"SELECT COUNT(*) AS n, MIN({key}) AS lowest, MAX({key}) AS highest FROM {name}"
        return tuple(self._reader().option("query", query).load().first())

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(**self._options)

    def _writer(self, df: DataFrame, name: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options, dbtable=name)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database that is dropped when the ``with`` block exits.

    It needs no server and opens no port, but is visible only to this process, so it requires Spark local mode.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database; set {SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:screentally-{uuid.uuid4().hex}"
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, {"url": url})
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
