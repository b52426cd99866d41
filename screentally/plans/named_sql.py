"""Run named SQL queries on the stored tables. A failed query does not stop the others."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.model import TABLES
from screentally.operators.frames import create_small_df
from screentally.plans.load import register_views
from screentally.storage.versions import VersionedFolder
from screentally.tables import Tables

log = logging.getLogger(__name__)


class NamedQuery(NamedTuple):
    """A named Spark SQL query. If ``count_column`` is set, that column's sum is reported as a control total."""

    name: str
    sql: str
    count_column: str | None = None


_PER_MOVIE_CTE = """
WITH per_movie AS (
    SELECT movie_id, count(*) AS votes, sum(CAST(rating AS DECIMAL(8, 1))) AS stars FROM ratings GROUP BY movie_id
)"""

TOP_RATED_TITLES = f"""{_PER_MOVIE_CTE}
SELECT title, sum(votes) AS total_ratings, double(round(sum(stars) / sum(votes), 3)) AS avg_rating
FROM per_movie JOIN movies USING (movie_id)
GROUP BY title
HAVING total_ratings >= 200
ORDER BY avg_rating DESC, title
LIMIT 10"""

MOST_RATED_TITLES = f"""{_PER_MOVIE_CTE}
SELECT title, sum(votes) AS cnt, double(sum(stars)) / sum(votes) AS avg_rt
FROM per_movie JOIN movies USING (movie_id)
GROUP BY title
ORDER BY cnt DESC, title
LIMIT 5"""

GENRE_SUMMARY = f"""{_PER_MOVIE_CTE}
SELECT genre_name, total_ratings, double(round(stars / total_ratings, 3)) AS avg_rating
FROM (
    SELECT genre_id, sum(votes) AS total_ratings, sum(stars) AS stars
    FROM per_movie JOIN movie_genres USING (movie_id)
    GROUP BY genre_id
) JOIN genres USING (genre_id)
ORDER BY total_ratings DESC, genre_name"""

YEARLY_SUMMARY = """
SELECT
    year(rating_date) AS yr,
    count(*) AS total,
    double(round(sum(CAST(rating AS DECIMAL(8, 1))) / count(*), 3)) AS avg_r
FROM ratings
GROUP BY yr
ORDER BY yr"""

TABLE_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS tbl, count(*) AS row_count FROM {name}" for name in TABLES
)

# Sanity checks to run after a load.
LOAD_CHECKS = (
    NamedQuery("top_rated_titles", TOP_RATED_TITLES, "total_ratings"),
    NamedQuery("genre_summary", GENRE_SUMMARY, "total_ratings"),
    NamedQuery("yearly_summary", YEARLY_SUMMARY, "total"),
    NamedQuery("most_rated_titles", MOST_RATED_TITLES, "cnt"),
    NamedQuery("table_row_counts", TABLE_ROW_COUNTS, "row_count"),
)

_OUTCOME_SCHEMA = "query_name string, succeeded boolean, row_count bigint, count_sum bigint, error_message string"


def run_named_queries(
    tables: Tables, queries: Iterable[NamedQuery], output: VersionedFolder
) -> DataFrame:
    """Run the queries in order, write each result to ``output`` under its name, and return one status row per query."""
    register_views(tables)
    outcomes = []
    with output.draft() as draft:
        for name, sql, count_column in queries:
            control_total = (
                F.coalesce(F.sum(count_column), F.lit(0))
                if count_column
                else F.lit(None)
            )
            try:
                result_df = draft.write(name, output.spark.sql(sql))
                outcomes.append(
                    (
                        name,
                        True,
                        *result_df.agg(
                            F.count("*"), control_total.cast("bigint")
                        ).first(),
                        None,
                    )
                )
            except (PySparkException, Py4JJavaError) as error:
                message = str(
                    error.java_exception if isinstance(error, Py4JJavaError) else error
                ).strip()
                log.error("The query %s failed: %s", name, message.splitlines()[0])
                outcomes.append((name, False, None, None, message))
    return create_small_df(output.spark, outcomes, _OUTCOME_SCHEMA)
