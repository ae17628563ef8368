"""Align the output of two tokenizers on the same texts, for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE from the `tokenizers` library and B is a SentencePiece model. Both encode
the text with a leading space. Token end offsets shared by A and B split the tokens into *groups*, and
each overlapping pair of an A token and a B token forms a *link*.

Most links connect two tokens with identical bytes. The *identity map* maps each A id to that B id, so these
links are stored as the A id alone. Only the rest, which come from irregular groups, are stored as pairs.
"""

import re
from collections.abc import Callable
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from certifeed.llm.batches import (
    unpack_segments,
    counts_to_offsets,
    pack_segments,
    concat_binary_segments,
)
from certifeed.llm.corpus import map_texts, deduplicate_by_id, select_texts
from certifeed.llm.tokenizing import Tokens, resolve_tokenizer_path

# Number of word alignments cached per worker (about 20 MB).
REMEMBERED_WORDS = 200_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 500
_SPACE_MARK = "▁"
# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0x100)]
)

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_LIST_COLUMNS = ("groups", "same_links", "other_links")
_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, same_links binary, other_links binary"


class VocabularyMapping(NamedTuple):
    """The identity map (-1 where B has no matching token) and the encoding of id pairs as `a * n_b + b`."""

    identity: np.ndarray
    n_b: int

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.identity)).newbyteorder("<")

    @property
    def pair_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.identity) * self.n_b).newbyteorder("<")


class _ByteLevelEncoder:
    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        if not isinstance(
            tokenizer.pre_tokenizer, (pre_tokenizers.ByteLevel, pre_tokenizers.Sequence)
        ):
            raise ValueError("the first tokenizer must be a byte-level one")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self.splits_at_words = tokenizer.normalizer is None and getattr(
            tokenizer.pre_tokenizer, "use_regex", False
        )
        self.splits_at_words &= all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        # In the vocabulary, printable non-space bytes map to themselves and the rest to code points from 256 up.
        code_points = count(256)
        byte_decoder = {
            (
                byte if chr(byte).isprintable() and byte != 0x20 else next(code_points)
            ): byte
            for byte in range(256)
        }
        vocab = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in vocab
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, words: list[str]) -> Tokens:
        ids, counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(encoding.word_ids, minlength=len(chunk)).tolist()
        return Tokens(np.array(ids, np.int64), counts_to_offsets(counts))


class _SentencePieceEncoder:
    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = model.id_to_piece(list(range(len(model))))
        preserves_text = (
            model.normalize("ﬁ  \n") == f"{_SPACE_MARK}ﬁ{2 * _SPACE_MARK}\n"
        )
        self.splits_at_words = preserves_text and not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x[0-9A-F]{2}>", piece)
                else piece.replace(_SPACE_MARK, " ")
            )
            for piece in pieces
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def ids_of(self, token_bytes: pa.Array) -> np.ndarray:
        """Return the piece id for each byte string, or -1. Regular pieces take precedence over byte-fallback ones."""
        ids_by_priority = pa.array(
            sorted(range(len(self._model)), key=self._model.is_byte)
        )
        return (
            ids_by_priority.take(
                pc.index_in(token_bytes, self.spellings.take(ids_by_priority))
            )
            .fill_null(-1)
            .to_numpy()
        )

    def encode(self, words: list[str]) -> Tokens:
        # Strip the leading space, since the model adds it back.
        ids_per_word = self._model.encode([word[1:] for word in words], num_threads=1)
        return Tokens(
            np.fromiter(chain.from_iterable(ids_per_word), np.int64),
            counts_to_offsets(list(map(len, ids_per_word))),
        )


class Aligner:
    """Aligns batches of texts.

    If neither tokenizer lets a token cross a word boundary, no group crosses one either. Texts are then aligned
    word by word, with a cache to avoid retokenizing words. Otherwise each text is treated as a single word.
    """

    def __init__(self, definition_a: bytes, definition_b: bytes):
        self._sides = a, b = _ByteLevelEncoder(definition_a), _SentencePieceEncoder(
            definition_b
        )
        self.ids = VocabularyMapping(b.ids_of(a.spellings), len(b.spellings))
        self.splits_at_words = a.splits_at_words and b.splits_at_words
        token_ids = range(max(len(a.spellings), len(b.spellings)))
        self._numerals = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in ",|;"],
            pa.large_binary(),
        )
        self._remembered = self._align_words(pa.array([b" a"], pa.large_binary()))

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Compute the output columns of `align_tokens`. Texts must be non-null."""
        words, offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        aligned, indices = (
            self._look_up(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        n_unaligned = np.diff(
            counts_to_offsets(aligned["n_groups"].to_numpy()[indices] == 0)[offsets]
        )
        counts = np.diff(offsets)
        indices, offsets = indices[
            np.repeat(n_unaligned == 0, counts)
        ], counts_to_offsets(counts * (n_unaligned == 0))
        columns = {
            name: np.diff(counts_to_offsets(aligned[name].to_numpy()[indices])[offsets])
            for name in _COUNT_COLUMNS
        }
        columns |= {
            name: concat_binary_segments(aligned[name].take(indices), offsets).cast(
                pa.binary()
            )
            for name in _LIST_COLUMNS
        }
        return columns | {
            "groups": pc.ascii_rtrim(columns["groups"].view(pa.string()), ";")
        }

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prepend a space to each text and split it into space-prefixed words. Empty texts yield no words."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b"".join(b" " + text for text in encoded if text), np.uint8
        )
        text_offsets = counts_to_offsets([len(text) + bool(text) for text in encoded])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            is_boundary[1:-2] = (
                (data[:-2] != 0x20)
                & (data[1:-1] == 0x20)
                & _IS_WORD_START_BYTE[data[2:]]
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_segments(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        cache_indices = pc.index_in(words, self._remembered["word"])
        is_miss = cache_indices.is_null().to_numpy(zero_copy_only=False)
        cached = self._remembered.take(cache_indices.drop_null())
        computed = self._align_words(words.filter(is_miss))
        if len(self._remembered) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            self._remembered = self._remembered.slice(0, REMEMBERED_WORDS * 3 // 4)
        cacheable = computed.filter(
            pc.less_equal(pc.binary_length(computed["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        self._remembered = pa.concat_batches([self._remembered, cacheable])
        return pa.concat_batches([cached, computed]).take(
            np.argsort(np.argsort(is_miss, kind="stable"))
        )

    def _tokens(self, words: pa.Array) -> list[Tokens]:
        """Encode words with both tokenizers. A word gets no tokens unless it round-trips through both."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings, is_lossless = [
            encoder.encode(texts) for encoder in self._sides
        ], np.ones(len(words), bool)
        for encoder, tokens in zip(self._sides, encodings):
            decoded = concat_binary_segments(
                encoder.spellings.take(tokens.ids), tokens.offsets
            )
            is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        return [
            Tokens(
                enc.ids[np.repeat(is_lossless, enc.counts)],
                counts_to_offsets(enc.counts * is_lossless),
            )
            for enc in encodings
        ]

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        a, b = encodings = self._tokens(words)
        ends_a, ends_b = (
            pc.binary_length(encoder.spellings).to_numpy()[tokens.ids].cumsum()
            for encoder, tokens in zip(self._sides, encodings)
        )
        is_token_end = np.zeros((2, ends_a.max(initial=0) + 1), bool)
        is_token_end[0, ends_a] = is_token_end[1, ends_b] = True
        is_group_end_a = is_token_end[1, ends_a]
        is_group_end_b = is_token_end[0, ends_b]

        # Each span between consecutive token boundaries, from either tokenizer, is exactly one link.
        link_ends = np.flatnonzero(is_token_end.any(axis=0))
        link_a = a.ids[np.searchsorted(ends_a, link_ends)]
        link_b = b.ids[np.searchsorted(ends_b, link_ends)]
        is_identity = self.ids.identity[link_a] == link_b
        group_offsets = counts_to_offsets(is_group_end_a)[a.offsets]
        link_offsets = a.offsets + b.offsets - group_offsets
        identity_offsets = counts_to_offsets(is_identity)[link_offsets]

        sort_keys = np.concatenate(
            [
                2 * counts_to_offsets(is_group_end_a)[:-1],
                2 * counts_to_offsets(is_group_end_b)[:-1] + 1,
            ]
        )
        string_indices = np.concatenate(
            [3 * a.ids + is_group_end_a, 3 * b.ids + 2 * is_group_end_b]
        )[np.argsort(sort_keys, kind="stable")]
        pairs = (link_a * self.ids.n_b + link_b)[~is_identity]
        return pa.record_batch(
            {
                "word": words,
                **dict(
                    zip(
                        _COUNT_COLUMNS,
                        np.diff(
                            [a.offsets, b.offsets, group_offsets, link_offsets]
                        ).astype(np.int32),
                    )
                ),
                "groups": concat_binary_segments(
                    self._numerals.take(string_indices), a.offsets + b.offsets
                ),
                "same_links": pack_segments(
                    link_a[is_identity].astype(self.ids.id_type), identity_offsets
                ),
                "other_links": pack_segments(
                    pairs.astype(self.ids.pair_type), link_offsets - identity_offsets
                ),
            }
        )


class Alignment(NamedTuple):
    """Aligned documents and the vocabulary mapping used to encode their links."""

    rows: DataFrame
    ids: VocabularyMapping

    def with_rows(self, transform: Callable[[DataFrame], DataFrame]) -> "Alignment":
        return self._replace(rows=transform(self.rows))


def unpack_links(
    batch: pa.RecordBatch, ids: VocabularyMapping
) -> tuple[Tokens, Tokens]:
    """Unpack aligned documents into the A ids of identity links and the encoded id pairs of all other links."""
    identity_links = unpack_segments(batch["same_links"], ids.id_type)
    other_links = unpack_segments(batch["other_links"], ids.pair_type)
    return Tokens(*identity_links), Tokens(*other_links)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> Alignment:
    """Align each text without truncation. Special tokens are not added, and their strings are encoded as plain text.

    Each row has a `doc_id`, the counts `n_a`, `n_b`, `n_groups` and `n_links`, the `groups` formatted as
    '11,12|21;13|22,23', and the packed links that `unpack_links` reads. A text that is null, empty, or does
    not round-trip exactly through both tokenizers has no tokens, no links and '' as its groups.

    Rows with a null `doc_id` are dropped, and duplicate ids keep the greatest text. Identical texts with
    different ids are all kept. Other columns are ignored, and empty input produces empty output.
    """
    definitions = [
        resolve_tokenizer_path(file).read_bytes() for file in (tokenizer_a, tokenizer_b)
    ]
    ids = Aligner(*definitions).ids
    # Workers reuse broadcast values across tasks, so storing the aligner there preserves its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definitions": definitions}
    )

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "aligner" not in worker_state.value:
            worker_state.value["aligner"] = Aligner(*worker_state.value["definitions"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **worker_state.value["aligner"].align(batch["text"]),
            }
        )

    return Alignment(
        map_texts(
            deduplicate_by_id(select_texts(docs)), align_batch, _ALIGNMENT_SCHEMA
        ),
        ids,
    )
