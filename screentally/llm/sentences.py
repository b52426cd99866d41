"""Sentence segmentation and term extraction on batches of texts for the toxicity model."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screentally.llm.blocks import (
    WHITESPACE_MASK,
    TokenizedBlock,
    build_byte_mask,
    to_utf8_buffers,
)

# Each word also yields stems, such as "stupi*", by stripping suffixes of these lengths, so that the model generalises
# to other forms of the word.
SUFFIX_LENGTHS = (1, 2, 3, 4)
MIN_STEM_LENGTH = 3
WORD_BYTE_MASK = build_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
SENTENCE_END_MASK = build_byte_mask(b".!?")
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


class Sentences:
    """Texts split at newlines and at ``.``, ``!`` or ``?`` before whitespace. Each sentence has at least one word."""

    def __init__(self, texts: pa.Array):
        # Both steps replace characters one-to-one, so character offsets still match the original text.
        normalised = pc.utf8_lower(
            pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR_PATTERN, " ")
        )
        self._data, self._offsets = data, offsets = to_utf8_buffers(normalised)
        self._words = TokenizedBlock.find(data, offsets, WORD_BYTE_MASK)
        is_sentence_end = (data[:-1] == ord("\n")) | (
            SENTENCE_END_MASK[data[:-1]] & WHITESPACE_MASK[data[1:]]
        )
        boundaries = np.sort(
            np.concatenate([np.flatnonzero(is_sentence_end) + 1, offsets])
        )
        sentence_end_by_word = boundaries[
            np.searchsorted(boundaries, self._words.starts, "right")
        ]
        is_first_word = np.diff(sentence_end_by_word, prepend=-1) != 0
        self._starts = self._words.starts[is_first_word]
        self._ends = sentence_end_by_word[is_first_word]
        self._sentence_of_word = np.cumsum(is_first_word) - 1
        self.owners = self._words.owners()[is_first_word]

    def mentions(self, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, term index) pairs for all matches of ``lexicon`` terms."""
        pairs = []
        for terms in self._terms():
            term_ids = (
                pc.index_in(terms, lexicon).fill_null(-1).to_numpy()[self._words.codes]
            )
            match_indices = np.flatnonzero(term_ids >= 0)
            pairs.append(
                self._sentence_of_word[match_indices] * len(lexicon)
                + term_ids[match_indices]
            )
        return np.divmod(_sorted_unique(np.concatenate(pairs)), max(len(lexicon), 1))

    def text_terms(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all terms and the (text index, term index) pairs: one per word, and one per word form for a stem."""
        vocab_size = len(self._words.distinct)
        text_indices, word_ids = np.divmod(
            _sorted_unique(self._words.owners() * vocab_size + self._words.codes),
            max(vocab_size, 1),
        )
        terms = pa.concat_arrays([*self._terms()]).dictionary_encode()
        term_ids = (
            terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(SUFFIX_LENGTHS), vocab_size)[:, word_ids]
        )
        return (
            terms.dictionary,
            np.broadcast_to(text_indices, term_ids.shape)[term_ids >= 0],
            term_ids[term_ids >= 0],
        )

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's 0-based start and end character offsets in its text, excluding a trailing newline."""
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        ends = self._ends[sentence_indices] - (
            self._data[self._ends[sentence_indices] - 1] == ord("\n")
        )
        byte_offsets = np.stack(
            [
                self._offsets[self.owners[sentence_indices]],
                self._starts[sentence_indices],
                ends,
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts

    def _terms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems for each suffix length, with null where a word is too short."""
        words = self._words.distinct
        yield words
        lengths = pc.utf8_length(words)
        for suffix_length in SUFFIX_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, -suffix_length), "*", ""
            )
            yield pc.if_else(
                pc.greater_equal(lengths, MIN_STEM_LENGTH + suffix_length), stems, None
            )


def get_stems(term: str) -> list[str]:
    """Return the stems of a word, or of another stem, one for each length in ``SUFFIX_LENGTHS``."""
    return [
        f"{term.removesuffix('*')[:-suffix_length]}*"
        for suffix_length in SUFFIX_LENGTHS
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
