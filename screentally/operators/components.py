"""Connected components for graphs of any topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize, replace_materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge to another node; the component id is its lowest node id.

    ``edges_df`` has two columns of node ids. Large-star and small-star steps alternate until each component is a star
    around its lowest node, which takes about log n iterations even for one long chain (R. Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014). Neighbours are only aggregated, never collected into lists.
    """
    node_cols = edges_df.columns
    edges_df = materialize(
        edges_df.select(
            F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
        )
        .filter("high > low")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = replace_materialized(edges_df, _large_star(edges_df))
        edges_df = replace_materialized(edges_df, _small_star(edges_df))
    roots_df = edges_df.select("low", F.col("low").alias("component")).distinct()
    return edges_df.union(roots_df).toDF("node", "component")


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's lowest neighbour, if it has a lower one."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df, "low"), ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()
