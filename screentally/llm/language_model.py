"""Document scoring with a trigram language model of the corpus, stored as a sharded Elias-Fano trie.

The model grows with the corpus, so it is never collected or broadcast. Each block of documents sends trigram lookup
requests to the shards that hold them, and receives partial scores summed per document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screentally.llm.blocks import lengths_to_offsets, slice_texts
from screentally.llm.messages import (
    MESSAGE_SCHEMA,
    argsort_keys,
    decode_messages,
    packed_row_count,
    find_run_starts,
    encode_messages,
    build_sort_keys,
    unpack_and_concat,
)
from screentally.llm.ngram_estimation import ShardLayout, ModelSettings, build_trie
from screentally.llm.ngram_trie import TrieShard
from screentally.llm.vocabulary import (
    TokenBlock,
    Vocabulary,
    build_vocabulary,
    tokenize_into_blocks,
)
from screentally.storage.files import Location, OwnedFolder
from screentally.storage.scratch import create_scratch_folder, eager_shuffle_cleanup

# Partial scores are summed in fixed point, as integer multiples of this, so the total is order-independent.
SCORE_UNIT = 1e-9
LOOKUP_BATCH_BYTES = 4 << 20
LOOKUP_BATCH_SIZE = 1 << 15
MANIFEST_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its vocabulary, shard layout, and trie size in nodes and bytes."""

    vocabulary: Vocabulary
    layout: ShardLayout
    nodes: int
    trie_bytes: int
    _corpus: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model that :func:`train_language_model` saved to ``folder``."""
        location = Location(spark, folder)
        manifest = json.loads((location / MANIFEST_FILE).read_text())
        vocabulary = Vocabulary.of(spark.read.parquet((location / "words").uri))
        layout = ShardLayout(
            vocabulary.counts,
            ModelSettings(**manifest["settings"]),
            location.qualified(),
        )
        return cls(vocabulary, layout, manifest["nodes"], manifest["trie_bytes"])

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every row.

        ``score`` is the log10 probability of the full text including its end token, and ``base_score`` is the same
        under the unigram model alone. If ``docs`` is omitted, all rows passed to :func:`train_language_model` are
        scored without being read again. A null or empty text consists of only the end token. Duplicate rows and null
        ids are scored as usual, empty input gives empty output, and columns other than ``doc_id, text`` are ignored.
        """
        blocks = self._corpus
        if docs is not None:
            with eager_shuffle_cleanup(docs.sparkSession):
                blocks = self.vocabulary.encode(
                    tokenize_into_blocks(docs, F.lit(False))
                )
        if blocks is None:
            raise ValueError("a loaded model needs documents to score")
        # Any task can open any shard, so adaptive query execution can split a hot shard's skewed partition.
        responses = (
            blocks.mapInArrow(
                partial(_build_lookup_requests, layout=self.layout),
                f"{MESSAGE_SCHEMA}, block bigint",
            )
            .hint("rebalance", "receiver")
            .sortWithinPartitions("receiver")
            .mapInArrow(
                partial(_serve_lookup_requests, layout=self.layout), MESSAGE_SCHEMA
            )
        )
        id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
        unigram_df = blocks.mapInArrow(
            partial(_score_unigrams, layout=self.layout),
            f"block long, place long, {schema}",
        )
        return (
            unigram_df.groupBy("block")
            .cogroup(responses.groupBy("receiver"))
            .applyInArrow(_merge_lookup_scores, schema)
            .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
        )


def train_language_model(
    docs: DataFrame,
    learn_from: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    folder: str | None = None,
) -> LanguageModel:
    """Count all n-grams in the rows where ``learn_from`` is true (all rows by default) and write the trie.

    Duplicate rows are counted each time. With no training rows, every token maps to the unknown token and every score
    is 0. The model is saved to ``folder``, which must be new; if omitted, it is stored in the session's shared scratch
    folder until the application ends. Tasks access it through PyArrow file systems.
    """
    spark = docs.sparkSession
    location = (
        OwnedFolder(Location(spark, folder)) if folder else create_scratch_folder(spark)
    )
    with eager_shuffle_cleanup(spark):
        blocks = tokenize_into_blocks(
            docs, F.lit(True) if learn_from is None else learn_from
        )
        vocabulary = build_vocabulary(blocks)
        corpus = vocabulary.encode(blocks)
        layout = ShardLayout(vocabulary.counts, settings, location.qualified())
        num_nodes, trie_bytes = build_trie(corpus, layout)
    if folder:
        vocabulary.words.write.parquet((location / "words").uri)
        manifest = {
            "settings": asdict(settings),
            "nodes": num_nodes,
            "trie_bytes": trie_bytes,
        }
        (location / MANIFEST_FILE).create_atomically(json.dumps(manifest))
    return LanguageModel(vocabulary, layout, num_nodes, trie_bytes, corpus)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for block in TokenBlock.read(batches):
        # Sorted requests compress better and access the trie sequentially.
        positions = np.flatnonzero(np.roll(block.tokens, 1) < layout.trie_words)
        positions = positions[argsort_keys(build_sort_keys(*block.grams(positions, 2)))]
        word, next_word, prev_word = block.grams(positions, 3)
        doc_indices = np.repeat(
            np.arange(len(block.lengths), dtype=np.int32), block.lengths
        )[positions]
        requests = encode_messages(
            layout.shards(word, next_word), [word, next_word, prev_word, doc_indices]
        )
        yield from requests.append_column(
            "block", pa.repeat(block.number, len(requests))
        ).to_batches()


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [*find_run_starts(batch["receiver"].to_numpy()), len(batch)]
        ):
            shard = batch["receiver"][start].as_py()
            requests = batch[start:stop]
            trie = TrieShard.open(layout.uri(shard))
            for row_slice in slice_texts(requests["packed"], LOOKUP_BATCH_BYTES):
                yield from _serve_request_batch(
                    requests[row_slice], trie, layout.words(shard).start, layout
                ).to_batches()


def _serve_request_batch(
    requests: pa.RecordBatch, trie: TrieShard, first_word: int, layout: ShardLayout
) -> pa.Table:
    """Serve the merged requests of several blocks in a single pass, so that shared n-grams are looked up once."""
    payloads = requests["packed"].to_pylist()
    (*ngrams, doc_indices), lengths = unpack_and_concat(payloads), np.array(
        [packed_row_count(payload) for payload in payloads]
    )
    doc_counts = np.maximum.reduceat(doc_indices, lengths_to_offsets(lengths)[:-1]) + 1
    doc_offsets = lengths_to_offsets(doc_counts)
    doc_indices = np.repeat(doc_offsets[:-1], lengths) + doc_indices
    order = argsort_keys(build_sort_keys(ngrams[0] - first_word, ngrams[1]))
    neg_log_probs = np.zeros(doc_offsets[-1], np.int64)
    for rows in np.split(
        order, range(LOOKUP_BATCH_SIZE, len(order), LOOKUP_BATCH_SIZE)
    ):
        word, next_word, prev_word = (
            column.take(rows).astype(np.int64) for column in ngrams
        )
        scores = trie.log10(prev_word, word - first_word, next_word, layout.unigram)
        np.add.at(
            neg_log_probs,
            doc_indices.take(rows),
            np.rint(-scores / SCORE_UNIT).astype(np.int64),
        )
    scored_docs = np.flatnonzero(neg_log_probs)
    request_indices = np.repeat(np.arange(len(payloads)), doc_counts)[scored_docs]
    return encode_messages(
        requests["block"].to_numpy()[request_indices],
        [scored_docs - doc_offsets[request_indices], neg_log_probs[scored_docs]],
    )


def _score_unigrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Compute unigram scores. Tokens after a word with no trie node back off to these and need no shard lookup."""
    for block in TokenBlock.read(batches):
        scores = np.log10(layout.unigram(block.tokens))
        doc_starts = lengths_to_offsets(block.lengths)[:-1]
        yield pa.record_batch(
            {
                "block": np.full(len(doc_starts), block.number),
                "place": np.arange(len(doc_starts)),
                "doc_id": block.doc_ids,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    block.tokens != layout.counts.unknown, doc_starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(scores, doc_starts),
                "score": np.add.reduceat(
                    scores * (np.roll(block.tokens, 1) >= layout.trie_words), doc_starts
                ),
            }
        )


def _merge_lookup_scores(documents: pa.Table, answers: pa.Table) -> pa.Table:
    neg_log_probs = np.zeros(len(documents), np.int64)
    if len(answers):
        np.add.at(neg_log_probs, *decode_messages(answers))
    scores = (
        documents["score"].to_numpy()
        - neg_log_probs[documents["place"].to_numpy()] * SCORE_UNIT
    )
    return documents.drop_columns(["block", "place", "score"]).append_column(
        "score", pa.array(np.minimum(scores, 0))
    )
