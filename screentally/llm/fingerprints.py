"""Document fingerprinting with content-defined chunking.

A rolling gear hash determines chunk boundaries, so an edit changes only nearby chunks, however far it shifts the rest
of the text. Chunk sizes are normalised: the boundary condition is stricter before the target size and looser after it
(W. Xia et al., "FastCDC", USENIX ATC 2016).

A fingerprint is the sorted set of a text's chunks. Each chunk is packed into a bigint, with its digest in the high bits
and its byte length in the low bits, so fingerprints can be compared and joined using only built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screentally.llm.blocks import map_text_blocks, splitmix_hash, to_utf8_buffers
from screentally.llm.columns import document_key
from screentally.operators.joins import join_lookup
from screentally.storage.scratch import materialize

LENGTH_MASK = 0xFFFF
HASH_BITS = 32
# A boundary requires this many more zero bits before the target chunk size, and this many fewer after it.
NORMALISATION_BITS = 2
GEAR_TABLE = splitmix_hash(np.arange(256)).astype(np.uint32)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk sizes in bytes. The target, ``usual``, is a power of two; only the last chunk may be below ``shortest``."""

    shortest: int = 16
    usual: int = 64
    longest: int = 256

    def __post_init__(self):
        if not 0 < self.shortest <= self.usual <= self.longest <= LENGTH_MASK:
            raise ValueError(f"chunk sizes must rise from 1 to at most {LENGTH_MASK}")
        if self.usual.bit_count() != 1 or self.usual <= 1 << NORMALISATION_BITS:
            raise ValueError(
                f"the usual chunk size must be a power of two above {1 << NORMALISATION_BITS}"
            )

    def chunks(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the list of chunks for each text."""
        data, offsets = to_utf8_buffers(texts)
        for start, stop in pairwise(offsets.tolist()):
            text = data[start:stop].tobytes()
            yield [
                text[chunk_start:chunk_stop]
                for chunk_start, chunk_stop in pairwise(self._cuts(data[start:stop]))
            ]

    def _cuts(self, data: np.ndarray) -> Iterator[int]:
        hashes = _compute_gear_hashes(data)
        threshold = (1 << HASH_BITS) // self.usual
        strict_matches = (hashes < threshold >> NORMALISATION_BITS).tobytes()
        loose_matches = (hashes < threshold << NORMALISATION_BITS).tobytes()
        start = 0
        while start < len(data):
            yield start
            start = (
                strict_matches.find(1, start + self.shortest - 1, start + self.usual)
                + 1
                or loose_matches.find(1, start + self.usual, start + self.longest) + 1
                or start + self.longest
            )
        yield len(data)


def fingerprint(
    text: Column | str = "text", chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Return the full text's set of chunk hashes. Equal texts give equal sets; null or empty text gives an empty set."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digest = xxhash.xxh3_64_intdigest
        fingerprints = [
            sorted({digest(chunk) >> 1 & ~LENGTH_MASK | len(chunk) for chunk in chunks})
            for chunks in chunking.chunks(texts)
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    return map_text_blocks(compute_fingerprints, text, "array<bigint>")


def containment(query: Column, reference: Column) -> Column:
    """Return the length-weighted fraction of the chunks in ``query`` that also appear in ``reference``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    fraction = F.try_divide(
        _total_chunk_length(F.array_intersect(query, reference)),
        _total_chunk_length(query),
    )
    return F.coalesce(fraction, (F.size(reference) == 0).cast("double"))


def fingerprint_documents(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, including duplicates and null ids. Other columns are ignored."""
    return docs.select("doc_id", fingerprint("text", chunking).alias("fingerprint"))


def compute_corpus_containment(
    docs: DataFrame, corpus: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id, containment``: the fraction of each document found anywhere in ``corpus``, e.g. an earlier crawl.

    Duplicate documents appear once. Containment is 0 for null or empty texts, and for all texts if the corpus is empty.
    """
    doc_chunks = materialize(
        docs.select(
            document_key().alias("document"),
            F.explode_outer(fingerprint("text", chunking)).alias("chunk"),
        )
    )
    corpus_chunks = materialize(
        corpus.select(
            F.explode(fingerprint("text", chunking)).alias("chunk")
        ).distinct()
    )
    length = F.col("chunk").bitwiseAND(LENGTH_MASK)
    fraction = F.try_divide(F.sum(F.when(F.col("known"), length)), F.sum(length))
    return (
        join_lookup(
            doc_chunks,
            corpus_chunks.withColumn("known", F.lit(True)),
            ["chunk"],
            "left",
        )
        .groupBy("document")
        .agg(F.coalesce(fraction, F.lit(0.0)).alias("containment"))
        .select("document.doc_id", "containment")
    )


def _total_chunk_length(chunks: Column) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("bigint"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, vectorized by doubling the window."""
    hashes = GEAR_TABLE[data]
    for window in (1, 2, 4, 8, 16):
        hashes[window:] += hashes[:-window] << window
    return hashes
