"""Encode batches of texts as token ids using a Hugging Face `tokenizers` file."""

import os
import re
import struct
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from certifeed.llm.batches import counts_to_offsets

ID_TYPE = np.dtype("<u4")
# Each distinct word costs one lookup per slice, so larger slices amortize lookups over more repeats.
SLICE_BYTES = 2 << 20
# Capacity of each worker's token id cache, in words (about 50 MB).
REMEMBERED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 500
# The Latin, Greek and Cyrillic alphabets end before this code point.
_ALPHABETS_END = 0x500
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's  a\ttest,\n\n12 \r\x0b\x0c\u0301ÉΣ 'd 文 . "


class Tokens(NamedTuple):
    """Flattened token ids for a batch. The ids of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ended_by(self, end_id: int) -> "Tokens":
        return Tokens(
            np.insert(self.ids, self.offsets[1:], end_id),
            counts_to_offsets(self.counts + 1),
        )

    def as_binary(self) -> pa.Array:
        """Return one binary value per text, with its ids packed as little-endian uint32."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * ID_TYPE.itemsize),
            pa.py_buffer(self.ids.astype(ID_TYPE)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Caching encoder that produces the same ids as `tokenizers`, without BOS/EOS tokens, truncation or padding.

    If the tokenizer discards whitespace, texts are encoded word by word and each word's ids are cached,
    which is several times faster. Otherwise, each text is encoded whole.

    Most cache misses consist of plain letters: those the tokenizer is observed to normalize independently and
    keep in one pre-token. These words take a fast path to the model, skipping the normalizer and pre-tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self.special_strings = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            token_id for word in _PROBE_TEXT.split() for token_id in self._ids(word)
        ]
        specials_are_single_words = all(
            special.split() == [special] for special in self.special_strings
        )
        self.drops_white_space = (
            specials_are_single_words and per_word_ids == self._ids(_PROBE_TEXT)
        )
        self._remembered: dict[str, bytes] = {}
        self._spellings = self._plain_letters()
        self._marks = {
            suffix: _pack_ids(self._ids(suffix))
            for suffix in ["", *_TRAILING_PUNCTUATION]
            if self._ids(f"a{suffix}") == self._ids("a") + self._ids(suffix)
        }
        letters = "".join(map(chr, self._spellings))
        suffix_pattern = "|".join(map(re.escape, self._marks))
        self._plain_word = re.compile(
            f"([{letters}]+)({suffix_pattern})" if letters else "(?!)"
        )

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode a batch of texts, which must not contain nulls."""
        if not self.drops_white_space:
            sequences = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return Tokens(
                np.concatenate(sequences),
                counts_to_offsets([len(ids) for ids in sequences]),
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded = self._look_up(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        _, word_offsets, data = encoded.buffers()
        offsets = (
            np.frombuffer(word_offsets, np.int64)[
                counts_to_offsets(word_lists.value_lengths())
            ]
            // ID_TYPE.itemsize
        )
        return Tokens(np.frombuffer(data, ID_TYPE, offsets[-1]), offsets)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else []
        )

    def _plain_letters(self) -> dict[int, str]:
        """Map fast-path code points to their normalized forms. Empty if a word could contain a special token."""
        if any(
            special.strip(_TRAILING_PUNCTUATION).isalpha()
            for special in self.special_strings
        ):
            return {}
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        normalized_forms = {
            letter: "".join(self._pre_tokens(letter)) for letter in letters
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if self._pre_tokens(f"a{letter}{letter}a")
            == [normalized_forms["a"] + 2 * form + normalized_forms["a"]]
        }

    def _look_up(self, words: np.ndarray) -> pa.Array:
        if len(self._remembered) > REMEMBERED_WORDS:
            # Frequent words are cached early, so evict the most recently added half.
            while len(self._remembered) > REMEMBERED_WORDS // 2:
                self._remembered.popitem()
        encoded = list(map(self._remembered.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            indices = miss_indices[start : start + _WORDS_PER_CALL]
            uncached_words = words[indices].tolist()
            for index, word, ids in zip(
                indices, uncached_words, self._encode_words(uncached_words)
            ):
                encoded[index] = ids
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._remembered[word] = ids
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        matches = list(map(self._plain_word.fullmatch, words))
        tokenize = self.tokenizer.model.tokenize
        fallback_ids = self._encode_fully(
            [word for word, match in zip(words, matches) if not match]
        )
        for match in matches:
            if match:
                tokens = tokenize(match[1].translate(self._spellings))
                yield _pack_ids([token.id for token in tokens]) + self._marks[match[2]]
            else:
                yield next(fallback_ids)

    def _encode_fully(self, words: list[str]) -> Iterator[bytes]:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = encoding.ids
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        yield from (
            _pack_ids(ids[start:end]) for start, end in pairwise(offsets.tolist())
        )


def resolve_tokenizer_path(file: str) -> Path:
    """Return the path of a tokenizer file, resolving a bare file name against `TOKENIZER_DIR`."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )


def broadcast_encoder(spark: SparkSession, file: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter for each worker's lazily initialized encoder."""
    # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its word cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": resolve_tokenizer_path(file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder
