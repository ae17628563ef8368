"""Tokenize batches of texts into 64-bit word hashes without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certifeed.llm.batches import counts_to_offsets, concat_ranges

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


class HashedTokens(NamedTuple):
    """Flattened word hashes for a batch. The hashes of text `i` are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays elementwise into order-sensitive hashes."""
    return first * _GOLDEN_RATIO_64 + second


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, size):
        ngram_hashes = chained(ngram_hashes, hashes[offset : offset + count])
    return ngram_hashes


def _tokenize_and_hash(texts: pa.Array, separators: str) -> HashedTokens:
    """Lowercase A-Z, split on the ASCII `separators`, and hash each word in 8-byte blocks."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_word_indices] += np.add.reduceat(
        mix64(chained(byte_offsets.view(np.uint64), tail_blocks)),
        counts_to_offsets(tail_counts)[:-1],
    )
    return HashedTokens(
        mix64(hashes),
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in encoded])),
    )


def tokenize_whitespace(texts: pa.Array) -> HashedTokens:
    """Split on ASCII whitespace and lowercase A-Z. Punctuation is preserved; null texts produce no tokens."""
    return _tokenize_and_hash(texts, string.whitespace)


def tokenize_alphanumeric(texts: pa.Array) -> HashedTokens:
    """Tokenize into lowercase alphanumeric runs. In scripts written without spaces, each character is a token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    segmented = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return _tokenize_and_hash(
        segmented, "".join(char for char in map(chr, range(128)) if not char.isalnum())
    )
