"""Job registries: ``ANALYSES`` run on the eight cleaned tables, and ``QUERIES`` run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from screentally.estimates import sampled, sketches
from screentally.models import (
    clusters,
    descriptor_prediction,
    effects,
    genre_prediction,
    recommend,
    related,
    tastes,
)
from screentally.plans.report_batch import standard_reports
from screentally.quality import audits, profile
from screentally.reports import genres, movies, profiles, tags, trends, users
from screentally.tables import Tables

ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    **standard_reports(),
    "movie_stats": movies.movie_stats,
    "top_rated_titles": movies.top_rated_titles,
    "most_rated_titles": movies.most_rated_titles,
    "weighted_movie_ranking": movies.weighted_movie_ranking,
    "genre_summary": genres.genre_summary,
    "genre_year_totals": genres.genre_year_totals,
    "yearly_summary": trends.yearly_summary,
    "user_cohort_retention": users.user_cohort_retention,
    "top_tags_per_movie": tags.top_tags_per_movie,
    "top_descriptors_per_movie": tags.top_descriptors_per_movie,
    "tag_rating_at_time": tags.tag_rating_at_time,
    "tag_genome_agreement": tags.tag_genome_agreement,
    "movie_profiles": profiles.movie_profiles,
    "user_profiles": profiles.user_profiles,
    "table_row_counts": profile.row_counts,
    "table_profiles": profile.profile_cleaned,
    "audit_keys": audits.audit_keys,
    "audit_domains": audits.audit_domains,
    "approx_genre_reach": lambda tables: sketches.estimate_genre_reach(
        sketches.reach_sketches(tables)
    ),
    "approx_relevance_quartiles": sketches.relevance_quartiles,
    "approx_frequent_tags": sketches.frequent_tags,
    "sampled_genre_estimates": sampled.genre_estimates,
    "co_liked_movies": related.co_liked_movies,
    "approx_similar_movies": related.similar_movies,
    "duplicate_movie_groups": related.duplicate_movie_groups,
    "user_movie_bias_fit": effects.fit_effects,
    "predict_ratings": lambda tables: tastes.predict_held_out(
        tastes.split_ratings(tables.ratings)
    )[0],
    "recommend_movies": lambda tables: recommend.recommend_movies(
        tastes.saved_ratings(tables.ratings)
    ),
    "cluster_movies": clusters.cluster_movies,
    "predict_genres": genre_prediction.predict_genres,
    "predict_descriptor_scores": descriptor_prediction.predict_descriptor_scores,
}

_QUERY_MODULES = [
    import_module(f"screentally.{package}.queries")
    for package in "sources cleaning quality plans reports incremental streaming estimates models".split()
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
