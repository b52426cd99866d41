"""Batch export of the 22 standard reports to CSV."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from screentally.operators.frames import create_small_df
from screentally.operators.tasks import bounded_partition_sizes
from screentally.reports import genres, links, movies, tags, trends, users
from screentally.session import run_concurrently
from screentally.storage.csv_export import read_csv, write_csv, write_csv_file
from screentally.storage.versions import VersionedFolder
from screentally.tables import Tables

# These reports grow with the data, so each is written in parallel, as a directory of ordered part files.
UNBOUNDED_REPORTS = ("unrated_movies", "rolling_movie_rating")


def standard_reports(
    as_of: datetime | None = None,
) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the report functions by name. Their order determines the report numbers."""
    return {
        "top_rated_movies": movies.top_rated_movies,
        "most_active_users": users.most_active_users,
        "yearly_rating_trends": trends.yearly_rating_trends,
        "genre_popularity": genres.genre_popularity,
        "genre_rating_rank": genres.genre_rating_rank,
        "most_rated_movies": movies.most_rated_movies,
        "rating_distribution": trends.rating_distribution,
        "monthly_rating_volume": partial(trends.monthly_rating_volume, as_of=as_of),
        "top_movie_tags": tags.top_movie_tags,
        "unrated_movies": movies.unrated_movies,
        "rolling_movie_rating": movies.rolling_movie_rating,
        "genre_pairs": genres.genre_pairs,
        "top_genome_tags": tags.top_genome_tags,
        "decade_ratings": movies.decade_ratings,
        "user_genre_breadth": users.user_genre_breadth,
        "external_id_coverage": links.external_id_coverage,
        "weekday_ratings": trends.weekday_ratings,
        "controversial_movies": movies.controversial_movies,
        "genre_rating_quartiles": genres.genre_rating_quartiles,
        "best_movie_per_genre": genres.best_movie_per_genre,
        "user_rating_bias": users.user_rating_bias,
        "release_year_quality": movies.release_year_quality,
    }


def export_reports(
    tables: Tables, output: VersionedFolder, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite the reports in ``output``, writing each as ``<number>_<name>.csv`` with row order preserved.

    Returns a manifest of each report's number, name, header and row count, as read back from the files.
    """
    spark = output.spark
    reports = standard_reports(as_of)
    with bounded_partition_sizes(*tables.values()), output.draft() as draft:
        tables.compute_once("movie_totals", "genre_sets")

        def export_report(
            numbered_report: tuple[int, str],
        ) -> tuple[int, str, str, int]:
            report_no, name = numbered_report
            path = (draft.location / f"{report_no:02d}_{name}.csv").uri
            write = write_csv if name in UNBOUNDED_REPORTS else write_csv_file
            write(reports[name](tables), path)
            written_df = read_csv(spark, path)
            return report_no, name, ",".join(written_df.columns), written_df.count()

        manifest = run_concurrently(spark, export_report, enumerate(reports, start=1))
    return create_small_df(
        spark,
        manifest.values(),
        "report_no int, report string, header string, row_count bigint",
    )
