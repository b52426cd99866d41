"""Quality feature extraction: named signals for the labelling functions and hashed features for the classifier."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from screentally.llm.blocks import (
    TokenizedBlock,
    map_text_blocks,
    splitmix_hash,
    lengths_to_offsets,
    to_string_array,
    to_utf8_buffers,
)

# Word shapes map uppercase letters to A, other letters to a and digits to 0. Runs are truncated to four characters.
MAX_SHAPE_RUN_LENGTH = 4
BYTE_TO_SHAPE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)
# Each of these signals is the fraction of words whose shape matches the pattern.
SHAPE_PATTERNS = {
    "ordinary": r"""^["'(]?[Aa]a*(['-][Aa]a*)*["')]?[.,;:!?]?$""",
    "short": r"^[Aa]a{0,2}[.,]?$",
    "alphanumeric": r"[Aa0]",
    "symbols": r"[#$%&*<=>\\^{|}~]",
    "capitals": r"AA",
    "punctuation_runs": r"[[:punct:]]{2}$",
}
SIGNAL_NAMES = ("words", "stutter", "repeated_phrases", "variety", *SHAPE_PATTERNS)
# Heaps' law: the vocabulary of normal text grows at least as fast as its word count raised to this power.
VARIETY_EXPONENT = 0.7
# Added to the word count when normalising feature counts, so that very short texts are never strong evidence.
SMOOTHING_WORDS = 4


def extract_text_signals(text: Column | str = "text") -> Column:
    """Return a struct column with one field per entry in ``SIGNAL_NAMES``.

    Besides the word shape fractions, ``stutter`` is the fraction of words equal to the previous word,
    ``repeated_phrases`` is the fraction of words that end a trigram seen earlier in the text, and ``variety`` is the
    ratio of distinct words to the minimum expected vocabulary size.
    """
    return map_text_blocks(
        _compute_signals,
        text,
        f"struct<{', '.join(f'{name}: double' for name in SIGNAL_NAMES)}>",
    )


class TextProfile:
    """Words, word shapes and repetition statistics for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedBlock.find(*to_utf8_buffers(texts))
        self.owners = self.words.owners()
        shapes = _compute_word_shapes(self.words.distinct).dictionary_encode()
        self.shapes, self.shape_codes = (
            shapes.dictionary,
            shapes.indices.to_numpy()[self.words.codes],
        )
        codes = self.words.codes
        positions = (
            np.arange(len(codes)) - lengths_to_offsets(self.words.per_text)[self.owners]
        )
        self.follows = positions > 0
        self.stutters = self.follows & (codes == np.roll(codes, 1))
        trigram_hashes = splitmix_hash(np.roll(codes, 2), np.roll(codes, 1), codes)
        self.repeated_phrases = self.repeats(
            trigram_hashes[positions > 1], self.owners[positions > 1]
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.owners, values, len(self.words.per_text))

    def repeats(self, hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Count the duplicate hashes in each text, excluding first occurrences."""
        text_bits = len(self.words.per_text).bit_length()
        keys = np.sort(hashes << text_bits | text_indices.astype(np.uint64))
        duplicate_text_indices = keys[1:][keys[1:] == keys[:-1]] & (
            (1 << text_bits) - 1
        )
        return np.bincount(
            duplicate_text_indices.astype(np.int64), minlength=len(self.words.per_text)
        )

    def hashed_features(
        self, buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of each feature occurrence, and a normalisation factor per text.

        The features are words, shapes, shape bigrams, consecutive duplicate words and repeated trigrams.
        """
        shape_hashes = _compute_crc32(self.shapes)[self.shape_codes]
        trigram_text_indices = np.repeat(
            np.arange(len(self.repeated_phrases)), self.repeated_phrases
        )
        feature_groups = [
            (
                self.owners,
                _compute_crc32(pc.utf8_lower(self.words.distinct))[self.words.codes],
            ),
            (self.owners, shape_hashes),
            (
                self.owners[self.follows],
                (np.roll(shape_hashes, 1) * 31 + shape_hashes)[self.follows],
            ),
            (self.owners[self.stutters], np.zeros(self.stutters.sum(), np.int64)),
            (trigram_text_indices, np.zeros(len(trigram_text_indices), np.int64)),
        ]
        text_indices = np.concatenate([indices for indices, _ in feature_groups])
        hashes = np.concatenate(
            [
                hashes * len(feature_groups) + group_id
                for group_id, (_, hashes) in enumerate(feature_groups)
            ]
        )
        return (
            text_indices,
            hashes % buckets,
            1 / (self.words.per_text + SMOOTHING_WORDS),
        )


def _compute_signals(texts: pa.Array) -> pa.Array:
    profile = TextProfile(texts)
    word_counts = profile.words.per_text.astype(float)
    divisor = np.maximum(word_counts, 1)
    distinct_counts = word_counts - profile.repeats(
        profile.words.codes.astype(np.uint64), profile.owners
    )
    values = [
        word_counts,
        profile.total(profile.stutters) / divisor,
        profile.repeated_phrases / divisor,
    ]
    values.append(distinct_counts / divisor**VARIETY_EXPONENT)
    for pattern in SHAPE_PATTERNS.values():
        matches = pc.match_substring_regex(profile.shapes, pattern).to_numpy(
            zero_copy_only=False
        )
        values.append(profile.total(matches[profile.shape_codes]) / divisor)
    return pa.StructArray.from_arrays(values, SIGNAL_NAMES)


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffers(words)
    shape_bytes = BYTE_TO_SHAPE[data]
    positions = np.arange(len(shape_bytes))
    is_run_start = shape_bytes != np.roll(shape_bytes, 1)
    is_run_start[offsets[:-1]] = True
    keep_mask = (
        positions - np.maximum.accumulate(positions * is_run_start)
        < MAX_SHAPE_RUN_LENGTH
    )
    return to_string_array(
        shape_bytes[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    )


def _compute_crc32(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, strings.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
    )
