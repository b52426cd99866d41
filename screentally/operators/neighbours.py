"""Approximate k-nearest-neighbour search by cosine similarity for every point in a table.

Points are clustered into cells with hierarchical k-means, recursively splitting oversized cells. Each point then
probes only the few cells with the nearest centroids. Centroids are aggregated over all of their members and stored as
DataFrame rows, so nothing is sampled, collected or broadcast in full, and every task processes blocks of bounded
size.

Vectors are wide, so they stay cached by id and cell assignments are tracked by id only. Cells split from the same
``parent`` are searched together, so a vector is shuffled once per parent rather than once per probed cell.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screentally.functions.sparse import collect_sparse_vector, l2_normalise
from screentally.operators import kernels
from screentally.operators.joins import join_lookup
from screentally.operators.ranking import top_per_group
from screentally.operators.tasks import resident, task_count
from screentally.session import shuffle_partitions
from screentally.storage.scratch import (
    materialize,
    materialize_result,
    release,
    replace_materialized,
)

# A cell larger than this multiple of the target size is split into at most FAN_OUT cells per round.
MAX_CELL_SIZE_FACTOR = 4
FAN_OUT = 256
KMEANS_STEPS = 3
# Approximate maximum number of rows on each side of a matrix multiplication.
BLOCK_ROWS = 2_048
# Number of blocks per side that a task holds at a time.
TILE_BLOCKS = 8

_SHARED_CELL_ID = -1


def nearest_neighbours(
    points: DataFrame, k: int, num_probes: int = 12, cell_size: int = 128
) -> DataFrame:
    """Return ``id, other_id, similarity, rank`` for ``k`` neighbours per point, or all other points if fewer exist.

    ``points`` has a bigint ``id`` and a sparse, L2-normalised ``vector``. The search is approximate, but similarities
    are exact. Each point probes ``num_probes`` cells of about ``cell_size`` points; raising either improves recall.
    """
    spark = points.sparkSession
    vectors = materialize(points.select("id", _to_indices_and_values(F.col("vector"))))
    with resident(vectors.repartition(_num_partitions(vectors), "id"), "id") as cached:
        neighbours = materialize_result(
            spark, lambda: _search_neighbours(cached, k, num_probes, cell_size)
        )
    release(vectors)
    return neighbours


def _search_neighbours(
    points: DataFrame, k: int, num_probes: int, cell_size: int
) -> DataFrame:
    # At most k + 1 copies of a duplicate vector are needed as candidates, although every copy is still queried.
    candidates = materialize(
        top_per_group(points, ["vector"], ["id"], k + 1).select("id")
    )
    probes = _find_nearest_cells(points, candidates, cell_size, num_probes)

    # The first k + 1 points form a shared cell that every point also probes, which guarantees enough neighbours.
    shared_ids = [
        row.id for row in points.select("id").orderBy("id").limit(k + 1).collect()
    ]
    shared_probes = probes.where("rank = 1").select(
        "id", "parent", F.lit(_SHARED_CELL_ID).alias("cell")
    )
    shared_members = (
        shared_probes.drop("id")
        .distinct()
        .withColumn("id", F.explode(F.lit(shared_ids).cast("array<bigint>")))
    )
    members = (
        _assign_primary_cells(probes, candidates)
        .where(~F.col("id").isin(shared_ids))
        .unionByName(shared_members)
    )

    matches = _top_cell_members(
        probes.select(*shared_probes.columns).union(shared_probes),
        members,
        points,
        k + 1,
    )
    return top_per_group(
        matches.where("id != other_id").drop("cell"),
        ["id"],
        [F.desc("similarity"), "other_id"],
        k,
    )


def _to_indices_and_values(vector: Column) -> Column:
    """Convert ``vector`` to parallel index and value arrays, which shuffle far more compactly than pairs."""
    return F.struct(
        vector["place"].alias("place"), vector["value"].alias("value")
    ).alias("vector")


def _num_partitions(points: DataFrame) -> int:
    return max(shuffle_partitions(points.sparkSession), task_count(points))


def _find_nearest_cells(
    points: DataFrame, candidates: DataFrame, cell_size: int, num_probes: int
) -> DataFrame:
    """Return ``id, parent, cell, similarity, rank`` for each point's nearest cells.

    Cells are split until none is oversized or the number of cells stops growing.
    """
    probes = points.selectExpr(
        "id", "0L AS parent", "0L AS cell", "0D AS similarity", "1 AS rank"
    )

    def refine_probes(oversized: DataFrame) -> DataFrame:
        members = materialize(
            join_lookup(
                _assign_primary_cells(probes, candidates),
                oversized.drop("parent"),
                ["cell"],
            )
        )
        centroids = join_lookup(
            _split_cells(members, points, cell_size), oversized, ["cell"]
        )
        refined = _top_cell_members(
            join_lookup(probes, oversized, ["cell"], "semi"),
            centroids,
            points,
            num_probes,
        )
        unchanged = join_lookup(probes.drop("rank"), oversized, ["cell"], "anti")
        combined = unchanged.unionByName(
            refined.toDF("id", "cell", "similarity", "parent")
        )
        return top_per_group(
            combined, ["id"], [F.desc("similarity"), "cell"], num_probes
        )

    is_oversized = F.col("count") > MAX_CELL_SIZE_FACTOR * cell_size
    prev_num_cells = 0
    while True:
        sizes = materialize(
            _assign_primary_cells(probes, candidates).groupBy("parent", "cell").count()
        )
        num_cells, num_oversized = sizes.agg(
            F.count("*"), F.count_if(is_oversized)
        ).first()
        if not num_oversized or num_cells <= prev_num_cells:
            return probes
        next_probes = materialize_result(
            points.sparkSession, partial(refine_probes, sizes.where(is_oversized))
        )
        release(probes)
        probes, prev_num_cells = next_probes, num_cells


def _assign_primary_cells(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        probes.where("rank = 1").select("id", "parent", "cell").join(candidates, "id")
    )


def _split_cells(members: DataFrame, points: DataFrame, cell_size: int) -> DataFrame:
    """Run k-means within each cell of ``count`` members and return the centroids as ``cell, id, vector``."""
    member_hash = F.xxhash64("id", "cell")
    seeds = top_per_group(members, ["cell"], [member_hash], FAN_OUT).where(
        (F.col("rank") - 1) * cell_size < F.col("count")
    )
    centroids = materialize(
        seeds.join(points, "id").select("cell", member_hash.alias("id"), "vector")
    )
    tiles = _TiledJoin(members, centroids, "cell", points)
    schema = "cell bigint, id bigint, place bigint, value double"
    with resident(tiles.deal(members, "query", "member"), *tiles.key) as tiled_members:
        for _ in range(KMEANS_STEPS):
            updated = (
                tiles.apply(
                    tiled_members,
                    tiles.deal(centroids, "member", "query"),
                    kernels.sums_by_centre,
                    schema,
                )
                .groupBy("cell", "id", "place")
                .agg(F.sum("value").alias("value"))
                .groupBy("cell", "id")
                .agg(
                    collect_sparse_vector(F.col("place"), F.col("value")).alias(
                        "vector"
                    )
                )
                .withColumn("vector", l2_normalise(F.col("vector")))
            )
            centroids = replace_materialized(
                centroids,
                updated.select("cell", "id", _to_indices_and_values(F.col("vector"))),
            )
    return centroids


def _top_cell_members(
    probes: DataFrame, members: DataFrame, points: DataFrame, keep: int
) -> DataFrame:
    """Return ``id, other_id, similarity, cell`` for the most similar members of each cell that a point probes."""
    queries = probes.groupBy("id", "parent").agg(F.collect_list("cell").alias("cells"))
    tiles = _TiledJoin(queries, members, "parent", points)
    return tiles.apply(
        tiles.deal(queries, "query", "member", "cells"),
        tiles.deal(members, "member", "query", "cell"),
        partial(kernels.best_in_cells, keep=keep, block_rows=BLOCK_ROWS),
        "id bigint, other_id bigint, similarity double, cell bigint",
    )


class _TiledJoin:
    """A block nested-loop join that splits each ``group`` into parts and pairs every query part and member part."""

    def __init__(
        self, queries: DataFrame, members: DataFrame, group: str, points: DataFrame
    ):
        def count_parts(rows: DataFrame, side: str) -> DataFrame:
            return rows.groupBy(group).agg(
                F.ceil(F.count("*") / (TILE_BLOCKS * BLOCK_ROWS)).alias(f"{side}_parts")
            )

        self.key = [group, "query_part", "member_part"]
        self._layout = materialize(
            count_parts(queries, "query").join(count_parts(members, "member"), group)
        )
        self._points = points

    def deal(
        self, rows: DataFrame, side: str, other_side: str, *extra_columns: str
    ) -> DataFrame:
        """Replicate and repartition one side's rows by tile, joining any missing vectors as late as possible."""
        rows = join_lookup(rows, self._layout, self.key[:1])
        return (
            (rows if "vector" in rows.columns else rows.join(self._points, "id"))
            .withColumn(
                f"{side}_part", F.pmod(F.xxhash64("id"), F.col(f"{side}_parts")) + 1
            )
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(1).cast("bigint"), f"{other_side}_parts")),
            )
            .select(
                *(
                    F.col(name).alias(name)
                    for name in (*self.key, "id", "vector", *extra_columns)
                )
            )
            .repartition(_num_partitions(self._points), *self.key)
        )

    def apply(
        self,
        queries: DataFrame,
        members: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table | None],
        schema: str,
    ) -> DataFrame:
        """Cogroup the outputs of :meth:`deal` and apply ``kernel`` to every tile that has rows on both sides."""
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        cogrouped = queries.groupBy(*self.key).cogroup(members.groupBy(*self.key))
        return cogrouped.applyInArrow(
            lambda left, right: (left and right and kernel(left, right)) or empty_table,
            schema,
        )
