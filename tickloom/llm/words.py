"""Vectorised tokenisation of text batches into hashed, lower-case words."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tickloom.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mix64,
    slice_by_size,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Offsets are code points in the concatenated text."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray
    per_text: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.per_text)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of words longer than `length` and hashes of their prefixes of that size."""
        long_word_indices = np.flatnonzero(self.lengths > length)
        starts = self.starts[long_word_indices]
        hashes = np.zeros(len(long_word_indices), np.uint64)
        for offset in range(length):
            hashes = combine_hashes(hashes, self.codes[starts + offset])
        return long_word_indices, hashes


def split_words(
    texts: Sequence[str], is_word_char: Callable[[str], bool] = str.isalnum
) -> TokenizedTexts:
    """Split texts into runs of characters that satisfy `is_word_char` or are combining marks.

    `codes` holds the lower-case code points of the words, and 0 everywhere else.
    """
    raw_codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(raw_codes))
    lowercase_table = np.zeros(distinct_codes[-1] + 1, np.uint32)
    for character in map(chr, distinct_codes):
        if is_word_char(character) or unicodedata.category(character).startswith("M"):
            lowercase_table[ord(character)] = ord(character.lower()[0])
    codes = lowercase_table[raw_codes]

    word_mask = codes > 0
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = np.empty(len(starts), np.uint64)
    for chunk in slice_by_size(lengths, CHUNK_BYTES):
        char_offsets = ranges(np.zeros_like(lengths[chunk]), lengths[chunk])
        char_keys = (
            char_offsets << 21
            | codes[np.repeat(starts[chunk], lengths[chunk]) + char_offsets]
        )
        word_offsets = lengths_to_offsets(lengths[chunk])[:-1]
        hashes[chunk] = mix64(
            np.add.reduceat(mix64(char_keys.view(np.uint64)), word_offsets)
        )

    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    )
    word_counts = np.diff(np.searchsorted(starts, text_starts))
    return TokenizedTexts(codes, starts, lengths, hashes, text_starts[:-1], word_counts)


def combine_hashes(first: np.ndarray, second: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash an ordered pair of hashes. Each `seed` selects a different hash function."""
    return mix64(first * np.uint64(2 * seed + 3) + second)


class KeyIndex:
    """Lookup index over sorted, distinct hash `keys`. A bitmap prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.low_bits = (16 << len(keys).bit_length()) - 1
        self.possible = np.zeros(self.low_bits + 1, bool)
        self.possible[keys & self.low_bits] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in `hashes` and its corresponding index in `keys`."""
        candidates = np.flatnonzero(self.possible[hashes & self.low_bits])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
