"""Near-duplicate detection with SimHash (M. Charikar, 2002), using :mod:`gray_index` for exact Hamming search."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.blocks import map_text_blocks
from screentally.llm.columns import document_key
from screentally.llm.gray_index import build_hamming_forest
from screentally.llm.groups import label_components
from screentally.operators.joins import join_lookup
from screentally.operators.ranking import top_per_group
from screentally.storage.scratch import materialize, materialize_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a bigint. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle forms a single
    shingle, and a text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_text_blocks(fingerprint_batch, text, "bigint")


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, labelling each connected component by its lowest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no match is missed. Texts that
    are null or have no words form one group, and long texts are not truncated. Duplicate rows are preserved and share
    a group. Rows with null ids match normally but sort last, so ``component_id`` is null only if every id in the
    group is null. Empty input gives an empty result, and columns other than ``doc_id, text`` are ignored.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    clustered_df = join_lookup(
        fingerprints_df,
        _cluster_fingerprints(fingerprints_df, max_distance),
        ["fingerprint"],
    )
    return clustered_df.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_simhash_groups`.

    The row with the lowest id is kept. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    representatives_df = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).select(F.col("leader").alias("document"))
    # Cast the join key to its exact stored type so that the window and the join share one shuffle of the texts.
    join_key = document_key().cast(representatives_df.schema["document"].dataType)
    records_df = docs.select(F.struct("*").alias("record"), join_key.alias("document"))
    deduplicated_df = top_per_group(
        records_df, ["document"], [F.xxhash64(F.col("record").cast("string"))], 1
    )
    return deduplicated_df.join(representatives_df.distinct(), "document").select(
        "record.*"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key().alias("document"), fingerprint))


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to its cluster representative, ``leader``, deduplicating before any comparison."""

    def build_clusters() -> DataFrame:
        sort_key = F.struct(
            F.col("document.doc_id").isNull().alias("lacks_id"), "document"
        )
        nodes_df = materialize(
            fingerprints_df.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min(sort_key).alias("name")
            )
        )
        components_df = label_components(
            build_hamming_forest(
                nodes_df.select(F.col("node").alias("code")), max_distance
            ),
            nodes_df,
        )
        representative = F.coalesce("group", "name")["document"]
        return nodes_df.join(components_df, "node", "left").select(
            F.col("node").alias("fingerprint"), representative.alias("leader")
        )

    return materialize_result(fingerprints_df.sparkSession, build_clusters)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
