import hashlib
import json
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from certifeed.llm import alignment, link_counts, queries
from certifeed.llm.alignment import Aligner, align_tokens, unpack_links
from certifeed.llm.link_counts import count_links, score_links
from certifeed.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    create_dirty_documents,
)
from tests.support.compare import assert_rows

TOKENIZER_FILES = [resolve_tokenizer_path(file) for file in queries.ALIGNED_TOKENIZERS]
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(code): byte
    for code, byte in enumerate(
        sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256
    )
}


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=str(TOKENIZER_FILES[1]))


def reference_alignment(text: str | None) -> tuple[tuple, list]:
    """Encode the whole text with the reference tokenizers and return its counts and alignment groups, and its links."""
    byte_tokenizer, sp_tokenizer = libraries()
    ids_a = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    ids_b = sp_tokenizer.encode(text or "")
    bytes_a = [
        bytes(CHAR_TO_BYTE[char] for char in byte_tokenizer.id_to_token(token_id))
        for token_id in ids_a
    ]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_tokenizer.id_to_piece, ids_b)
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return (0, 0, 0, 0, ""), []
    byte_to_token = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    ]
    links = [(ids_a[i], ids_b[j]) for i, j in set(zip(*byte_to_token))]
    boundaries = sorted(
        set.intersection(
            *[
                set(accumulate(map(len, tokens), initial=0))
                for tokens in (bytes_a, bytes_b)
            ]
        )
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[indices[start] : indices[end - 1] + 1]))
            for ids, indices in zip((ids_a, ids_b), byte_to_token)
        )
        for start, end in pairwise(boundaries)
    ]
    return (len(ids_a), len(ids_b), len(groups), len(links), ";".join(groups)), links


def brute_force(texts: dict) -> list[tuple]:
    aligned = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    counts = Counter(link for _, links in aligned.values() for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *row,
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )
        for doc_id, (row, links) in aligned.items()
    ]


def random_texts(count: int) -> list[str]:
    """Return random strings that mix letters, punctuation, special tokens and many kinds of whitespace."""
    rng = random.Random(count)
    fragments = [*"   \n\t\r\x1c\x85\u00a0\u2003\u3000aaé«’文1.", "\U0001f600"]
    fragments += ["'s", "the", "<s>", "<0x41>", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(*[file.read_bytes() for file in TOKENIZER_FILES])


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in brute_force(load_sample_texts(sample_dir))
    ]
    assert_rows(queries.tokenizer_alignment(spark, sample_dir), expected)


@pytest.mark.parametrize("by_words", [True, False])
def test_per_word_and_whole_text_alignment_match_reference(
    aligner, monkeypatch, by_words
):
    assert aligner.splits_at_words
    monkeypatch.setattr(aligner, "splits_at_words", by_words)
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 500)
    for texts in (random_texts(3000), random_texts(2999), [""], [" a"], ["a▁b"]):
        rows = (
            pa.table(aligner.align(pa.array(texts)))
            .drop(["same_links", "other_links"])
            .to_pylist()
        )
        assert [tuple(row.values()) for row in rows] == [
            reference_alignment(text)[0] for text in texts
        ]


def test_word_splitting_is_disabled_when_tokenizer_merges_across_words():
    tokenizer_config = json.loads(TOKENIZER_FILES[0].read_bytes())
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    assert not Aligner(
        json.dumps(tokenizer_config).encode(), TOKENIZER_FILES[1].read_bytes()
    ).splits_at_words


def test_one_to_one_groups_produce_no_link_pairs(aligner):
    same_links, other_links = unpack_links(
        pa.record_batch(aligner.align(pa.array(["the house is red", "1234"]))),
        aligner.ids,
    )
    assert (
        same_links.counts[0] == 4
        and other_links.counts[0] == 0
        and other_links.counts[1] > 0
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 300])
def test_joins_rare_pairs_and_counts_duplicate_rows_once(
    spark, without_broadcasts, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(link_counts, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(link_counts, "TASK_LINKS", 400)
    duplicates = ["Many documents say 1234 aaaaaaaaaaa."] * 100
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts(200),
                *duplicates,
                "lost ▁ mark",
                random_text(1, 40_000),
            ],
            start=-5,
        )
    )
    aligned_df = align_tokens(
        create_dirty_documents(spark, texts), *queries.ALIGNED_TOKENIZERS
    )
    assert_rows(score_links(aligned_df), brute_force(texts))


def test_link_counts_map_tokens_between_vocabularies(spark):
    texts = dict(enumerate(random_texts(100)))
    expected = Counter(
        link for text in texts.values() for link in reference_alignment(text)[1]
    )
    counts = count_links(
        align_tokens(documents(spark, texts), *queries.ALIGNED_TOKENIZERS)
    )
    assert_rows(counts.pairs(), [(*pair, count) for pair, count in expected.items()])
    best_matches = {
        b: (b, a, count)
        for (a, b), count in sorted(
            expected.items(), key=lambda item: (item[1], -item[0][0])
        )
    }
    assert_rows(counts.best_partners(), best_matches.values())


def test_handles_empty_input_and_null_text(spark, tmp_path):
    assert score_links(
        align_tokens(documents(spark, {}), *queries.ALIGNED_TOKENIZERS)
    ).isEmpty()
    documents(spark, {1: None}).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        queries.tokenizer_alignment(spark, str(tmp_path)), [(1, 0, 0, 0, 0, 0, 0, "")]
    )
