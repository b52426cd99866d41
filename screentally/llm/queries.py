"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.llm import (
    bpe,
    embedding_dedup,
    language_model,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from screentally.llm.columns import held_out, null_to_empty
from screentally.llm.fingerprints import fingerprint_documents

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
NUM_SHARDS = 24


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.BytePairTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the local path in ``$TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.BytePairTokenizer.load(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained only on heuristic labels."""
    docs = read_table(spark, data_dir)
    return quality.score_quality(docs, quality.train_quality_model(docs))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95, and keep one per cluster."""
    return embedding_dedup.find_embedding_groups(
        read_table(spark, data_dir, "embeddings")
    ).rows


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(
        read_table(spark, data_dir), learn_from=~is_held_out
    )
    return model.score().select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance of at most 3."""
    groups_df = simhash.find_simhash_groups(read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences, training on 80% of the labels."""
    docs = read_table(spark, data_dir)
    is_held_out = held_out(TOXICITY_FOLDS)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    sentences = F.to_json("sentences").alias("sentences")
    scores_df = toxicity.score_toxicity(docs, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, sentences
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of the token ids and decoded text."""
    encoded_df = bpe.encode_documents(
        read_table(spark, data_dir), load_tokenizer(spark), packed=True, decode=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests, "decodes_exactly")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights cycling through 5, 2 and 1, targeting the corpus size with at most three epochs."""
    docs = read_table(spark, data_dir)
    allocation_df = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs)
    ).allocation()
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document as a set of content-defined chunks, for comparison with other texts."""
    return fingerprint_documents(read_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to 24 shards of roughly equal byte size."""
    checksum = F.crc32(null_to_empty().cast("binary")).alias("text_crc32")
    metadata_df = read_table(spark, data_dir).select(
        "doc_id", sharding.record_size().alias("size"), checksum
    )
    return sharding.assign_shards(
        metadata_df, NUM_SHARDS, F.col("size"), ["doc_id", "text_crc32"]
    ).select(
        "record.*",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
