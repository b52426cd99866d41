"""From raw documents to token ids: remove toxic, poor and duplicate documents, mix the sources, and encode.

Every stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before it kept. All but the last
return rows of their input unchanged, whatever other columns these have. In every stage a null text counts as empty,
texts are read whole, a null id is allowed, and no rows give no rows.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from screentally.llm import bpe, mixing, quality, simhash, toxicity
from screentally.llm.queries import load_tokenizer, read_table
from screentally.session import build_session
from screentally.storage.scratch import (
    materialize_result,
    release,
    eager_shuffle_cleanup,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the ``labels`` table.

    Duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by the weak-label quality classifier, such as empty texts.

    Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs, quality.train_quality_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single copy of the row with the lowest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights 5, 2 and 1, null source last. Each row appears 0 to 3 times."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` and an exact round-trip flag for every row, including duplicates."""
    return bpe.encode_documents(docs, load_tokenizer(spark), decode=True).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("simhash_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            stage_input, docs = docs, materialize_result(
                spark, partial(stage, spark, docs, sf_dir)
            )
            release(stage_input)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
