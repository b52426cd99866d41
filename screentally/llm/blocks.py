"""Executor-side text helpers that split Arrow batches into size-bounded blocks and expose them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from screentally.llm.columns import null_to_empty

BLOCK_BYTES = 2 << 20
CACHE_BLOCK_ROWS = 1 << 15


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_MASK = build_byte_mask(b" \t\n\v\f\r")


def sanitise_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(null_to_empty(text))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices of similar total size. A slice can exceed ``limit`` by less than its last row's size."""
    total = max(int(sizes.sum()), 1)
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) * -(-total // limit) // total
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(bounds) if start < stop]


def slice_for_cache(num_rows: int) -> list[slice]:
    """Split rows into slices small enough for intermediate arrays to fit in the CPU cache."""
    return [
        slice(start, start + CACHE_BLOCK_ROWS)
        for start in range(0, num_rows, CACHE_BLOCK_ROWS)
    ]


def slice_texts(texts: pa.Array, limit: int = BLOCK_BYTES) -> list[slice]:
    """Group texts into slices of about ``limit`` bytes without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all input rows in blocks containing about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], limit):
            yield batch[row_slice]
    # Spark keeps idle Python workers alive, so release Arrow's pooled memory for other workers to use.
    pa.default_memory_pool().release_unused()


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in rebatch_by_text_size(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield func(block["text"])

    return F.arrow_udf(process_batches, result_type)(sanitise_text(text))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of :func:`to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


@dataclass(frozen=True)
class TokenizedBlock:
    """A block's words in order, dictionary-encoded so that string operations run once per ``distinct`` word."""

    starts: np.ndarray
    per_text: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def find(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        word_byte_mask: np.ndarray = ~WHITESPACE_MASK,
    ) -> TokenizedBlock:
        """Tokenize each text into maximal runs of bytes selected by ``word_byte_mask``."""
        in_word = np.frombuffer(
            b"\0%b\0" % data.tobytes().translate(word_byte_mask.tobytes()), bool
        )
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        words = to_string_array(
            data[in_word[1:-1]], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            starts,
            np.diff(np.searchsorted(starts, offsets)),
            words.indices.to_numpy(),
            words.dictionary,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def splitmix_hash(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of the integer columns using the SplitMix64 finaliser."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state
