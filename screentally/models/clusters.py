"""K-means clustering of movies by their descriptor profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.functions.sparse import to_ml_vector
from screentally.models.descriptors import build_descriptor_profiles
from screentally.operators.joins import join_lookup
from screentally.operators.sampling import DEFAULT_SEED
from screentally.session import run_concurrently
from screentally.storage.scratch import materialize
from screentally.tables import Tables

# A single k-means run can converge to a poor local optimum.
NUM_RESTARTS = 3


def cluster_movies(tables: Tables, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return every scored movie with its cluster, the cluster size and its squared distance to the centroid.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.
    """
    profiles, num_features = build_descriptor_profiles(tables.first_scores)
    profiles = materialize(
        profiles.withColumn("features", to_ml_vector(F.col("profile"), num_features))
    )
    clustered = (
        profiles.withColumn("cluster_id", F.lit(0))
        if profiles.isEmpty()
        else _fit_k_means(profiles, k, seed)
    )
    with_metrics, non_empty_ids = _add_cluster_metrics(clustered)
    # k-means can leave clusters empty. Reseed each one with the profile farthest from its current centroid.
    for empty_id in sorted(set(range(k)) - non_empty_ids):
        farthest_profile = _find_farthest_profile(with_metrics)
        if farthest_profile is None:
            break
        new_cluster_id = F.when(
            F.to_json("profile") == farthest_profile, empty_id
        ).otherwise(F.col("cluster_id"))
        clustered = clustered.withColumn("cluster_id", new_cluster_id)
        with_metrics, non_empty_ids = _add_cluster_metrics(clustered)
    return with_metrics.select(
        "movie_id", "cluster_id", "cluster_size", "squared_distance"
    )


def _fit_k_means(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means with several seeds and add ``cluster_id`` from the model with the lowest training cost."""
    models = run_concurrently(
        profiles.sparkSession,
        lambda restart: KMeans(
            k=k, seed=seed + restart, predictionCol="cluster_id"
        ).fit(profiles),
        range(NUM_RESTARTS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles)


def _find_farthest_profile(with_metrics: DataFrame) -> str | None:
    """Return the profile farthest from its centroid as JSON, among clusters with multiple distinct profiles."""
    splittable_clusters = (
        with_metrics.groupBy("cluster_id")
        .agg((F.min("profile") != F.max("profile")).alias("mixed"))
        .filter("mixed")
    )
    farthest = (
        with_metrics.join(F.broadcast(splittable_clusters), "cluster_id")
        .orderBy(F.desc("squared_distance"), "movie_id")
        .limit(1)
    )
    return farthest.agg(F.first(F.to_json("profile"))).first()[0]


def _add_cluster_metrics(clustered: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add ``cluster_size`` and ``squared_distance``, and also return the ids of the non-empty clusters."""
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = materialize(
        clustered.groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_size"), centroid.alias("centre"))
        .withColumn(
            "from_zero", F.aggregate("centre", F.lit(0.0), lambda acc, x: acc + x * x)
        )
    )
    # Start from the centroid's squared norm; each non-zero score x replaces its c^2 term with (x - c)^2.
    squared_distance = F.aggregate(
        "profile",
        F.col("from_zero"),
        lambda acc, entry: acc
        + entry["value"]
        * (entry["value"] - 2 * F.get("centre", entry["place"].cast("int"))),
    )
    with_centroids = join_lookup(clustered, centroids, ["cluster_id"])
    non_empty_ids = {
        cluster_id for (cluster_id,) in centroids.select("cluster_id").collect()
    }
    return (
        with_centroids.withColumn(
            "squared_distance", F.greatest(squared_distance, F.lit(0.0))
        ),
        non_empty_ids,
    )
