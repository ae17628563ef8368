"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from certifeed.llm import bm25, decontamination, queries
from certifeed.llm.decontamination import (
    split_question_answer,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from certifeed.llm.words import tokenize_alphanumeric, mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    create_dirty_documents,
)
from tests.support.compare import assert_rows, collect_rows

QUESTION = random_text("question", 30)
ANSWER = random_text("answer", 10)
ESSAY = random_text("essay", 1000)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, "Which river runs through the town of Ulm?", "The Danube"),
    (3, ESSAY, None),
    (4, "too short", "yes"),
    (5, "Ulm", None),
    (None, None, None),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, question string, answer string")


def exhaustive_search(
    units: list[Counter], query_terms: list[set], min_terms: int
) -> dict:
    doc_freqs = Counter(term for unit in units for term in unit)
    avg_length = np.mean([unit.total() for unit in units])
    scores = {}
    for unit_id, unit in enumerate(units):
        idf = {
            term: math.log(
                1 + (len(units) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in unit
        }
        weights = {
            term: idf[term] * 2.2 * tf / (tf + 0.3 + 0.9 * unit.total() / avg_length)
            for term, tf in unit.items()
        }
        threshold = sum(
            sorted(weights.values())[: min(min_terms, math.ceil(len(unit) / 2))]
        )
        for query_id, terms in enumerate(query_terms):
            if (
                score := sum(weights[term] for term in terms & unit.keys())
            ) >= threshold * (1 - 1e-9):
                scores[query_id, unit_id] = score
    return scores


@pytest.mark.parametrize("n_units", [1, 16, 150])
def test_block_max_wand_matches_exhaustive_search(monkeypatch, n_units):
    monkeypatch.setattr(bm25, "_MAX_CURSORS", 500)
    rng = np.random.default_rng(n_units)
    texts = [
        mix64(rng.zipf(1.3, rng.integers(1, 40)).astype(np.uint64))
        for _ in range(n_units + 200)
    ]
    units = texts[:n_units]
    query_terms = texts[n_units - 1 :]
    terms = np.concatenate(units)
    lengths = np.array(list(map(len, units)))
    doc_freqs = Counter(term for unit in units for term in set(unit))
    stats = bm25.CollectionStats(
        n_units, lengths.mean(), np.array([doc_freqs[term] for term in terms])
    )
    index = bm25.build_index(
        terms, lengths, stats, min_terms=6, searchable=np.ones(len(terms), bool)
    )
    results = bm25.search(
        index, np.concatenate(query_terms), np.array(list(map(len, query_terms)))
    )
    hits = [
        ((query, unit), score)
        for result in results
        for query, unit, score in zip(*result)
    ]
    expected = exhaustive_search(
        list(map(Counter, units)), list(map(set, query_terms)), min_terms=6
    )
    assert 0 < len(hits) == len(expected) < len(units) * len(query_terms)
    assert dict(hits) == pytest.approx(expected)


def test_query_flags_documents_sharing_long_ngram_with_benchmark(spark, large_dir):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*[words[shift:] for shift in range(10)]))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{large_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in load_sample_texts(large_dir).items()
    ]
    assert sum(contaminated for _, contaminated in expected) > 100
    assert_rows(
        queries.benchmark_contamination(spark, large_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_detects_excerpt_regardless_of_passage_boundaries(spark, items):
    excerpt = " ".join(ESSAY.split()[90:103])
    texts = {
        offset: f"{random_text(offset, offset)} {excerpt} {random_text('after', offset % 3)}"
        for offset in range(230)
    }
    leaks_df = find_leaks(documents(spark, texts), items)
    assert_rows(
        leaks_df.select("doc_id", "item_id", "copied_words"),
        [(doc_id, 3, 13) for doc_id in texts],
    )


def test_verifies_question_and_answer_with_sharded_index(
    spark, items, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 3000)
    edited_words = QUESTION.split()
    edited_words[15] = "changed"
    contaminated_texts = {
        1: f"{random_text(1, 50_000)} {QUESTION.upper().replace(' ', ',  ')}\n{ANSWER}",
        2: " ".join(edited_words),
        3: f"which river runs through the town of ulm {random_text(3, 500)} the Danube.",
        6: "It is too short, yes.",
        7: "ULM!",
    }
    clean_texts = {
        4: "Which river runs through the town of Ulm? I don't know.",
        5: " ".join(reversed(f"{QUESTION} {ANSWER}".split())),
        8: "yes, too short",
        **dict(enumerate(EDGE_CASE_TEXTS, start=10)),
    }
    docs_df = create_dirty_documents(spark, contaminated_texts | clean_texts)
    expected = [
        (1, True, 1, 1, 40, 1.0, 1.0),
        (2, True, 1, 1, 29, 29 / 30, 0.0),
        (3, True, 1, 2, 8, 1.0, 1.0),
    ]
    expected += [(6, True, 1, 4, 3, 1.0, 1.0), (7, True, 1, 5, 1, 1.0, None)]
    expected += [(doc_id, False, 0, None, None, None, None) for doc_id in clean_texts]
    assert_rows(build_contamination_report(docs_df, items).drop("bm25"), expected)
    clean_df = drop_contaminated(docs_df, items)
    assert (
        clean_df.columns == docs_df.columns
        and dict(collect_rows(clean_df.select("doc_id", "text"))) == clean_texts
    )


def create_items_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


@pytest.mark.parametrize("index_bytes", [1500, 1 << 20])
def test_bm25_scores_are_independent_of_index_sharding(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    texts = [
        f"{random_text(item_id, 15 + item_id)} {random_text(f'shared{item_id % 3}', 4)}"
        for item_id in range(20)
    ]
    bigrams = [list(pairwise(text.split())) for text in texts]
    expected = exhaustive_search(
        list(map(Counter, bigrams)), list(map(set, bigrams)), min_terms=6
    )
    items_df = create_items_df(
        spark, [(item_id, text, None) for item_id, text in enumerate(texts)]
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items_df)
    assert {
        (row.doc_id, row.item_id): row.bm25 for row in leaks_df.collect()
    } == pytest.approx(expected)


def test_shared_instruction_does_not_flag_documents_or_retrieve_items(spark):
    instructions = [random_text(f"instruction{i}", 16) for i in range(4)]
    templated_items = [
        (
            item_id,
            f"{instructions[item_id % 4]} {random_text(item_id, 8)}",
            random_text(-item_id, 2),
        )
        for item_id in range(1, 2001)
    ]
    # Every n-gram in these items also appears in other items.
    prefix, suffix = instructions[:2]
    arithmetic_items = [
        (-10 * a - b, f"{prefix} {a} plus {b} {suffix}", None)
        for a, b in product((1, 2, 3), repeat=2)
    ]
    items_df = create_items_df(spark, templated_items + arithmetic_items)
    clean_texts = {
        doc_id: f"{random_text(doc_id, 50)} {' 9 plus 9 '.join(instructions)}"
        for doc_id in range(5000, 5200)
    }
    contaminated_texts = {
        1: " ".join(templated_items[6][1:]),
        2: f"{random_text(8, 8)}? {random_text(-8, 2)}",
        3: arithmetic_items[5][1],
    }
    assert_rows(
        find_leaks(documents(spark, clean_texts | contaminated_texts), items_df).drop(
            "bm25"
        ),
        [(1, 7, 10, 1.0, 1.0), (2, 8, 10, 1.0, 1.0), (3, -23, 35, 1.0, None)],
    )
    (index,) = decontamination._iter_item_indexes(
        items_df, decontamination.ContaminationCriteria()
    )
    assert not len(
        decontamination._retrieve_candidates(
            tokenize_alphanumeric(pa.array(clean_texts.values())), index
        )[0]
    )


def test_duplicate_text_is_not_a_template_and_item_id_can_have_multiple_texts(spark):
    items_df = create_items_df(
        spark,
        [*[(item_id, QUESTION, ANSWER) for item_id in range(5)], (0, ESSAY, None)],
    )
    docs_df = documents(
        spark, {1: " ".join(QUESTION.split()[:13]), 2: f"{QUESTION} {ESSAY}"}
    )
    assert_rows(
        build_contamination_report(docs_df, items_df).select(
            "doc_id", "n_items", "item_id"
        ),
        [(1, 5, 0), (2, 6, 0)],
    )


def test_handles_empty_documents_or_items(spark, items):
    docs_df = documents(spark, {1: QUESTION})
    assert build_contamination_report(docs_df.limit(0), items).isEmpty()
    assert_rows(
        build_contamination_report(docs_df, items.limit(0)).select(
            "doc_id", "contaminated"
        ),
        [(1, False)],
    )


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    items_df = spark.createDataFrame(
        [(1, "One. Two?\nThree.\n"), (2, "Just one."), (3, None)],
        "item_id int, text string",
    )
    assert_rows(
        split_question_answer(items_df),
        [(1, "One. Two?", "\nThree.\n"), (2, "Just one.", ""), (3, None, None)],
    )
