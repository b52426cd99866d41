"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards, so clusters of near-duplicates do
not cause skew. Each shard's index is built once and materialized. Every vector then queries every shard, with one task
per shard pair, so the cost grows with vectors times shards: make shards as large as task memory allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentally.llm.groups import label_components
from screentally.llm.shard_links import (
    LINKS_SCHEMA,
    VectorShard,
    build_shard_index,
    link_shards,
)
from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize, materialize_result

# With more shard pairs than this, each task processes several pairs sequentially.
MAX_TASKS = 100_000


@dataclass(frozen=True)
class HnswSettings:
    """HNSW index and search parameters.

    The beam width starts at ``beam`` and increases until recall on the audit queries reaches ``min_recall``. Audit
    queries are the rows whose id is divisible by ``audit_every``, plus synthetic probes at the similarity threshold.
    """

    shard_size: int = 50_000
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 64
    beam: int = 16
    min_recall: float = 0.99
    audit_every: int = 100

    def __post_init__(self):
        if min(self.shard_size, self.min_shards, self.beam, self.audit_every) < 1:
            raise ValueError("sizes and counts must be positive")
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError("the degree must be at least 2 and at most the build beam")


@dataclass(frozen=True)
class EmbeddingGroups:
    """Deduplication result. ``rows`` has the columns ``vec_id, n_links, component_id, kept``.

    ``audit`` is one row, ``true_links, found_links, recall, widest_beam``, comparing the audit queries to brute force.
    """

    rows: DataFrame
    audit: DataFrame


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: HnswSettings = HnswSettings(),
) -> EmbeddingGroups:
    """Link rows (``vec_id, embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Each row gets its number of links to other rows, the minimum id in its connected component, and a ``kept`` flag
    that is true if that id is its own. Vectors that are null, empty or zero, or contain a null or non-finite element,
    are never linked, nor are vectors of different dimensions. Duplicate rows are preserved and link to each other. A
    row with a null id is linked as usual, but never supplies the component id and is not marked as kept. Empty input
    gives empty output, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    spark = embeddings.sparkSession
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.when(
        is_valid,
        F.struct(F.xxhash64(vector).alias("ticket"), F.hash(vector).alias("check")),
    )
    hashed_df = embeddings.select(
        "vec_id", vector.alias("vector"), digest.alias("digest")
    )
    nodes = materialize(
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("name"),
            F.count("*").alias("copies"),
            (F.count_if(F.col("vec_id") % settings.audit_every == 0) > 0).alias(
                "audited"
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = materialize_result(
        spark, lambda: _build_similarity_links(nodes, threshold, settings)
    )
    components_df = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(label_components(links.select("node", "root"), nodes), "node", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("group", "name").alias("component_id"),
        )
    )
    ids_df = hashed_df.select("vec_id", "digest")
    valid_df = join_lookup(
        ids_df.filter(F.col("digest").isNotNull()), components_df, ["digest"]
    ).drop("digest")
    invalid_df = ids_df.filter(F.col("digest").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return EmbeddingGroups(
        valid_df.union(invalid_df).withColumn("kept", is_kept),
        _compute_recall_audit(links),
    )


def _build_similarity_links(
    nodes: DataFrame, threshold: float, settings: HnswSettings
) -> DataFrame:
    num_shards = max(
        settings.min_shards, math.ceil(nodes.count() / settings.shard_size)
    )

    def index_shard(table: pa.Table) -> pa.Table:
        return build_shard_index(table, settings.degree, settings.build_beam)

    def link_shard_pair(table: pa.Table) -> pa.Table:
        shard_ids = sorted({table["shard"][0].as_py(), table["partner"][0].as_py()})
        shard_tables = [
            table.filter(pc.equal(table["shard"], shard_id)) for shard_id in shard_ids
        ]
        if not all(map(len, shard_tables)):
            return pa.schema(
                [(field.split()[0], pa.int64()) for field in LINKS_SCHEMA.split(",")]
            ).empty_table()
        shards = [VectorShard.read(shard_table) for shard_table in shard_tables]
        return link_shards(
            shards[0], shards[-1], threshold, settings.beam, settings.min_recall
        )

    sharded_df = nodes.select(
        "node",
        "copies",
        "audited",
        "vector",
        "digest.ticket",
        F.size("vector").alias("dimensions"),
        F.pmod("digest.ticket", F.lit(num_shards)).cast("int").alias("shard"),
    )
    graph_schema = (
        f"{sharded_df.schema.toDDL()}, place bigint, neighbours array<array<int>>"
    )
    graphs = materialize(
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(index_shard, graph_schema)
    )
    low = F.least("shard", "partner")
    high = F.greatest("shard", "partner").cast("bigint")
    return (
        graphs.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        .withColumn("pair", (F.shiftright(high * (high + 1), 1) + low).cast("int"))
        .repartitionById(min(num_shards * (num_shards + 1) // 2, MAX_TASKS), "pair")
        .groupBy("pair", "dimensions")
        .applyInArrow(link_shard_pair, LINKS_SCHEMA)
    )


def _compute_recall_audit(links: DataFrame) -> DataFrame:
    true_links, found_links = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("audit_true", "audit_found")
    )
    return links.agg(
        true_links.alias("true_links"),
        found_links.alias("found_links"),
        F.coalesce(F.try_divide(found_links, true_links), F.lit(1.0)).alias("recall"),
        F.max("beam").alias("widest_beam"),
    )
