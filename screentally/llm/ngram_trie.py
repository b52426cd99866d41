"""One shard of a trigram trie, as a file that tasks map into memory.

The layout follows G. Pibiri and R. Venturini, "Efficient Data Structures for Massive N-Gram Datasets", SIGIR 2017.
A path leads from a word to the word after it and then to the word before it, so that one walk meets the word, the
bigram and the trigram that a prediction needs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from screentally.llm.blocks import slice_for_cache, lengths_to_offsets, to_list_array
from screentally.llm.elias_fano import EliasFano

NOT_FOUND = -1
QUANTISATION_LEVELS = 256


@dataclass(frozen=True)
class Quantised:
    """Logarithms in one byte each. Their range is cut into equal bins, and each bin stands for its mean."""

    levels: np.ndarray
    codes: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Quantised:
        logs = np.log10(values)
        edges = np.linspace(
            logs.min(initial=0), logs.max(initial=0), QUANTISATION_LEVELS + 1
        )
        codes = np.empty(len(logs), np.int64)
        step = edges[1] - edges[0] or 1
        for some in slice_for_cache(len(logs)):
            nearest_edge = (
                np.rint((logs[some] - edges[0]) / step)
                .astype(np.int64)
                .clip(1, QUANTISATION_LEVELS - 1)
            )
            codes[some] = nearest_edge - (logs[some] <= edges.take(nearest_edge))
        return cls(
            np.bincount(codes, logs) / np.maximum(np.bincount(codes), 1),
            codes.astype(np.uint8),
        )

    def __getitem__(self, nodes: np.ndarray) -> np.ndarray:
        return self.levels.take(self.codes.take(nodes))


def encode_level(
    parents: np.ndarray, words: np.ndarray, parent_count: int
) -> tuple[EliasFano, EliasFano]:
    """The pointers and labels of a level, from its nodes sorted by parent and word.

    A parent's children lie between its pointer and the next. A label is the word plus one plus the last label of the
    earlier parents, which makes the whole level one rising sequence. A zero comes before all labels.
    """
    pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
    gaps = words + 1
    gaps[1:] -= gaps[:-1] * (parents[1:] == parents[:-1])
    return EliasFano.encode(pointers), EliasFano.encode(lengths_to_offsets(gaps))


def find_children(
    pointers: EliasFano, labels: EliasFano, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """The node for each word under its parent, or ``ABSENT``: a successor search relative to the parent's labels.

    A run of equal parents is looked up once, so sorted queries are cheaper.
    """
    firsts, run = _runs(parents)
    begin, end = np.split(
        pointers[np.concatenate([parents[firsts], parents[firsts] + 1])], 2
    )
    bases = np.zeros(len(firsts), np.int64)
    bases[begin < end] = labels[begin[begin < end]]
    asked = np.flatnonzero((begin < end)[run])
    places, found = labels.successor(bases[run[asked]] + words[asked] + 1)
    nodes = np.full(len(parents), NOT_FOUND)
    nodes[asked] = np.where(found & (places <= end[run[asked]]), places - 1, NOT_FOUND)
    return nodes


@dataclass(frozen=True)
class TrieShard:
    """Three levels: words, numbered from the shard's first; bigrams; trigrams.

    A context's back-off weight is the probability that it leaves to the next shorter context. That of a bigram is
    charged as soon as the bigram is met, because the next word may be scored in another shard. So a trigram's
    probability is stored divided by that weight, and the two cancel (K. Heafield et al., "Language Model Rest Costs
    and Space-Efficient Storage", 2012).
    """

    word_backoffs: Quantised
    bigram_pointers: EliasFano
    bigram_labels: EliasFano
    bigram_probabilities: Quantised
    bigram_backoffs: Quantised
    trigram_pointers: EliasFano
    trigram_labels: EliasFano
    trigram_probabilities: Quantised

    def log10(
        self,
        before: np.ndarray,
        word: np.ndarray,
        after: np.ndarray,
        unigram: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """What predicting ``after`` adds to the score of a text. ``unigram`` gives the probabilities of words."""
        firsts, run = _runs(word, after)
        word, after = word[firsts], after[firsts]
        bigrams = find_children(self.bigram_pointers, self.bigram_labels, word, after)
        seen, (scores, charges) = bigrams != NOT_FOUND, np.zeros((2, len(firsts)))
        scores[~seen] = self.word_backoffs[word[~seen]] + np.log10(
            unigram(after[~seen])
        )
        scores[seen], charges[seen] = (
            self.bigram_probabilities[bigrams[seen]],
            self.bigram_backoffs[bigrams[seen]],
        )

        scores = scores[run]
        asked = np.flatnonzero(seen[run])
        trigrams = find_children(
            self.trigram_pointers,
            self.trigram_labels,
            bigrams[run[asked]],
            before[asked],
        )
        scores[asked[trigrams != NOT_FOUND]] = self.trigram_probabilities[
            trigrams[trigrams != NOT_FOUND]
        ]
        return scores + charges[run]

    def write(self, uri: str) -> int:
        """Store the arrays as an Arrow file and return its size. The file appears whole, so a task may be retried."""
        arrays = {
            f"{name}.{key}": to_list_array(values, np.array([len(values)]))
            for name, part in vars(self).items()
            for key, values in vars(part).items()
        }
        system, path = _resolve_filesystem(uri)
        pending = f"{path}.{uuid.uuid4().hex}"
        table = pa.table(arrays)
        with system.open_output_stream(pending) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as file:
            file.write(table)
        system.move(pending, path)
        return system.get_file_info(path).size

    @classmethod
    def open(cls, uri: str) -> TrieShard:
        """Map the file if it is on a mounted file system. From any other store it is read, still in compact form."""
        system, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(system, fs.LocalFileSystem)
            else system.open_input_file(path)
        )
        with source:
            stored = pa.ipc.open_file(source).get_batch(0)
        kinds = {kind.__name__: kind for kind in (Quantised, EliasFano)}

        def part(name: str, kind: type) -> Quantised | EliasFano:
            return kind(
                *(
                    stored[f"{name}.{key}"][0].values.to_numpy()
                    for key in kind.__annotations__
                )
            )

        return cls(
            *(part(name, kinds[kind]) for name, kind in cls.__annotations__.items())
        )


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows begins, and the number of each row's run."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(opens), lengths_to_offsets(opens)[1:] - 1


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    )
