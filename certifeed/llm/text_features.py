"""Fixed-length feature vectors for the quality model, computed over each full text.

A vector has three parts: text statistics such as repetition rates, each piecewise-linearly encoded over a few
bins so that a linear model can fit nonlinear effects; byte frequencies; and hashed word frequencies.
"""

import string

import numpy as np
import pyarrow as pa

from certifeed.llm.batches import unpack_segments, counts_to_segment_ids
from certifeed.llm.words import HashedTokens, mix64, hash_ngrams, tokenize_whitespace

WORD_BUCKETS = 128
_NUM_BINS = 8
# One bucket per ASCII byte, plus one for all non-ASCII bytes.
_BYTE_BUCKETS = 129
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    " ",
    "\n",
)
_REPETITION_NGRAM_SIZES = (1, 2, 5)
_HASH_BITS = 40

N_FEATURES = (
    (len(_BYTE_CLASSES) + 2 * len(_REPETITION_NGRAM_SIZES) + 2) * _NUM_BINS
    + _BYTE_BUCKETS
    + WORD_BUCKETS
)
# Features range from 0 to 1 and are quantized to multiples of this step, so each fits in one byte.
FEATURE_UNIT = 1 / 255


def _compute_relative_frequencies(
    row_ids: np.ndarray, bucket_ids: np.ndarray, n_rows: int, n_buckets: int
) -> np.ndarray:
    counts = np.bincount(
        row_ids * n_buckets + bucket_ids, minlength=n_rows * n_buckets
    ).reshape(n_rows, n_buckets)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _compute_ngram_repetition(
    words: HashedTokens, row_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate n-gram fraction, and the square root of that fraction for its top n-gram alone."""
    ngram_hashes = mix64(hash_ngrams(words.hashes, size))
    start_row_ids = row_ids[: len(ngram_hashes)]
    keys = start_row_ids << _HASH_BITS | (ngram_hashes >> 64 - _HASH_BITS).view(
        np.int64
    )
    unique_keys, counts = np.unique(
        keys[start_row_ids == row_ids[size - 1 :]], return_counts=True
    )
    key_row_ids = unique_keys >> _HASH_BITS
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, key_row_ids, counts - 1)
    n_ngrams = np.maximum(words.counts - size + 1, 1)
    return np.bincount(key_row_ids, counts - 1, len(n_ngrams)) / n_ngrams, np.sqrt(
        max_repeats / n_ngrams
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `N_FEATURES` bytes for each non-null text. An empty text gives all zeros."""
    (data, offsets), words = unpack_segments(
        texts, np.dtype(np.uint8)
    ), tokenize_whitespace(texts)
    lengths = np.diff(offsets)
    row_ids = counts_to_segment_ids(words.counts)
    byte_freqs = _compute_relative_frequencies(
        counts_to_segment_ids(lengths),
        np.minimum(data, _BYTE_BUCKETS - 1),
        len(texts),
        _BYTE_BUCKETS,
    )
    word_freqs = _compute_relative_frequencies(
        row_ids, (words.hashes % WORD_BUCKETS).view(np.int64), len(texts), WORD_BUCKETS
    )
    statistics = [
        *[
            np.sqrt(byte_freqs[:, list(chars.encode())].sum(axis=1))
            for chars in _BYTE_CLASSES
        ],
        *[
            metric
            for size in _REPETITION_NGRAM_SIZES
            for metric in _compute_ngram_repetition(words, row_ids, size)
        ],
        np.log2(1 + words.counts) / 12,
        lengths / np.maximum(words.counts, 1) / 16,
    ]
    binned = np.clip(
        np.column_stack(statistics)[:, :, None] * _NUM_BINS - np.arange(_NUM_BINS), 0, 1
    )
    features = np.hstack(
        [binned.reshape(len(texts), -1), np.sqrt(byte_freqs), np.sqrt(word_freqs)]
    )
    return np.rint(features / FEATURE_UNIT).astype(np.uint8)
