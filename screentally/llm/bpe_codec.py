"""Byte-level BPE for a block of texts, using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair is the encoding of its own bytes. Each prefix of a word therefore has a unique last token. An Aho-Corasick
automaton lists the tokens that are suffixes of the prefix, and only one is compatible with the preceding last token.
The ids are recovered by backtracking from the end. Running time is linear in word length, even for very long words.
"""

from __future__ import annotations

import re
import string
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from screentally.llm.blocks import (
    WHITESPACE_MASK,
    build_byte_mask,
    slice_by_size,
    to_list_array,
    to_string_array,
    to_utf8_buffers,
)

# Byte-level pre-tokenization pattern that splits text into words. Tokens never cross word boundaries.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
# Letters and numbers added after Unicode 16. Tokenizer files are applied with Unicode 16 tables, where they are neither.
NEWER_UNICODE_CHARS = (
    "՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)
ASCII_LETTER_MASK = build_byte_mask(string.ascii_letters.encode())
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
WHITESPACE_LEAD_BYTE_MASK = WHITESPACE_MASK | build_byte_mask(b"\xc2\xe1\xe2\xe3")

PIECE_CACHE_BYTES = 12 << 20
PAIR_CACHE_SIZE = 1 << 18
ID_BATCH_SIZE = 1 << 19


def decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text, using ``token_bytes`` as the id-to-bytes lookup table."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = []
    for block in slice_by_size(lengths, ID_BATCH_SIZE):
        ids = id_lists[block].flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        ).fill_null(b"")
        joined = pc.binary_join(to_list_array(tokens, lengths[block]), b"")
        texts.append(
            pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        )
    return pa.concat_arrays(texts)


class BytePairEncoder:
    """Per-task BPE encoder with an automaton and bounded caches of encoded pieces and token pair compatibility."""

    def __init__(
        self,
        token_bytes: list[bytes],
        merges: list[tuple[int, int, int]],
        special_tokens: dict[str, int],
    ):
        self._special = special_tokens
        self._lengths = [len(token) for token in token_bytes]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        # Maps each token to the (rank, left, right) merge that creates it. Tokens that BPE can never emit are omitted.
        self._origins = {
            token_id: (-1, -1, -1)
            for token_id, length in enumerate(self._lengths)
            if length == 1
        }
        for rank, (left, right, result) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[result] = (rank, left, right)
        self._automaton = ahocorasick.Automaton()
        for token_id in self._origins.keys() - special_tokens.values():
            self._automaton.add_word(
                token_bytes[token_id].decode("latin-1"),
                (token_id, self._lengths[token_id]),
            )
        self._automaton.make_automaton()

        self._compatible: dict[int, bool] = {}
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._previous, self._last_tokens = "", []
        self._no_special_is_a_word = not any(
            token.replace(" ", "a").isalpha() for token in special_tokens
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._split_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._may_be_later = re.compile(
            f"[{NEWER_UNICODE_CHARS[0]}-{NEWER_UNICODE_CHARS[-1]}]"
        ).search
        self._split = regex.compile(
            SPLIT_PATTERN.format(letter=r"\p{L}", number=r"\p{N}")
        ).findall
        letter_class, number_class = (
            rf"[\p{{{category}}}--[{NEWER_UNICODE_CHARS}]]" for category in "LN"
        )
        self._split_later = regex.compile(
            SPLIT_PATTERN.format(letter=letter_class, number=number_class), regex.V1
        ).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_utf8_buffers(texts)
        boundaries = self._certain_cuts(data, offsets)
        pieces = to_string_array(data, boundaries).dictionary_encode()
        encoded = self._distinct_pieces(pieces.dictionary)
        encoded_by_text = to_list_array(
            encoded.take(pieces.indices), np.diff(np.searchsorted(boundaries, offsets))
        )
        id_bytes, id_offsets = to_utf8_buffers(pc.binary_join(encoded_by_text, b""))
        return to_list_array(id_bytes.view(np.int32), np.diff(id_offsets) // 4)

    def _distinct_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed token ids. Cache misses are encoded in sorted order to reuse shared prefixes."""
        indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        misses = misses[pc.sort_indices(pieces.take(misses))]
        indices[misses] = len(self._known) + np.arange(len(misses))
        new_ids = pa.array(
            map(self._piece, pieces.take(misses).to_pylist()), pa.binary()
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if ids.nbytes <= PIECE_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, pieces.take(misses)]),
                ids,
            )
        return ids.take(indices)

    def _certain_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find context-independent word boundaries: after a run of letters and before the last space of a run."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = ASCII_LETTER_MASK[data]
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~WHITESPACE_LEAD_BYTE_MASK[
            data[1:]
        ]
        for token in self._special:
            for match in re.finditer(re.escape(token.encode()), data.data):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _piece(self, piece: str) -> bytes:
        if (
            piece.removeprefix(" ").isalpha()
            and not self._may_be_later(piece)
            and self._no_special_is_a_word
        ):
            return array("i", self._word(piece)).tobytes()
        ids = array("i")
        for index, part in enumerate(self._split_special(piece)):
            if index % 2:
                ids.append(self._special[part])
                continue
            for word in (
                self._split_later if self._may_be_later(part) else self._split
            )(part):
                ids.fromlist(self._word(word))
        return ids.tobytes()

    def _word(self, word: str) -> list[int]:
        """Encode a word: find the last token of each prefix not shared with the previous word, then backtrack."""
        data = word.encode().decode("latin-1")
        prefix_len = 0
        for byte, previous_byte in zip(data, self._previous):
            if byte != previous_byte:
                break
            prefix_len += 1
        self._previous, last_tokens, pair_cache = (
            data,
            self._last_tokens,
            self._compatible,
        )
        del last_tokens[prefix_len:]
        for end, (token, length) in self._automaton.iter(data):
            if end == prefix_len:
                is_compatible = length > end or pair_cache.get(
                    last_tokens[end - length] << 24 | token
                )
                if is_compatible or (
                    is_compatible is None
                    and self._test(last_tokens[end - length], token)
                ):
                    last_tokens.append(token)
                    prefix_len += 1
        ids = []
        while prefix_len:
            ids.append(last_tokens[prefix_len - 1])
            prefix_len -= self._lengths[ids[-1]]
        return ids[::-1]

    def _test(self, left: int, right: int) -> bool:
        if len(self._compatible) >= PAIR_CACHE_SIZE:
            self._compatible.clear()
        return self._compatible.setdefault(
            left << 24 | right, self._stay_apart(left, right)
        )

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that created the tokens, latest first. At each step, the two parts at the boundary must not
        have a merge that would be applied before the one just undone. Ties in rank go to the leftmost merge.
        """
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
