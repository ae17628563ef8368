import random

import pytest

from certifeed.llm import queries
from certifeed.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    random_text,
    load_sample_texts,
    create_dirty_documents,
)
from tests.support.compare import assert_rows

# Synthetic text fragments that tokenize differently when split across a chunk boundary.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'re",
    "'",
    "İ",
    "e\u0301",
    "\u0323",
    "\u1100\u1161",
    "!!",
    "12",
    "   ",
    "\n",
    "word",
    "文",
]


def test_query_token_counts_match_reference_tokenizer(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected_counts = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in texts.items()
    ]
    result_df = queries.document_token_counts(spark, sample_dir).drop("n_chunks")
    assert_rows(result_df, [(*row, row[2] > 2048) for row in expected_counts])


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_boundaries_do_not_affect_token_counts(spark, file):
    rng = random.Random(3)
    adversarial_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 3000)))
        for _ in range(60)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *adversarial_texts,
                " " * 900 + "a",
                "a" + "\u0301" * 500 + "\u0323 b",
            ]
        )
    )
    counts_df = count_tokens(
        create_dirty_documents(spark, texts), file, chunk_chars=100, overlap=45
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text, file)))
        for doc_id, text in texts.items()
    ]
    assert_rows(counts_df.drop("n_chunks"), expected)
    assert counts_df.groupBy().sum("n_chunks").first()[0] > 1500


def test_widens_overlap_only_for_misaligned_documents(spark):
    base_text = random_text(1, 1000)[:4000]
    texts = {1: base_text, 2: base_text[:2000] + "x" * 200 + base_text[2200:]}
    counts_df = count_tokens(
        documents(spark, texts), queries.TOKENIZER, chunk_chars=100, overlap=40
    ).drop("n_bytes")
    assert_rows(
        counts_df,
        [(1, len(library_ids(texts[1])), 40), (2, len(library_ids(texts[2])), 6)],
    )


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, {}), queries.TOKENIZER).isEmpty()
