import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from certifeed.llm import queries
from certifeed.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    load_sample_texts,
    create_dirty_documents,
)
from tests.support.compare import assert_rows, executed_plan, run_sql, written_plans

FOOTER = "All rights reserved by nobody."


def brute_force(texts: dict, select_owner) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    retained_lines = {
        doc_id: [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    return [
        (
            doc_id,
            texts[doc_id] and "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]


def test_query_matches_sql_and_brute_force_without_python_udfs(spark, sample_dir):
    with written_plans() as plans:
        result_df = queries.deduplicated_lines(spark, sample_dir)
    assert_rows(
        result_df,
        run_sql(queries.equivalent_sql("deduplicated_lines"), sample_dir).to_pylist(),
    )
    expected = brute_force(load_sample_texts(sample_dir), max)
    assert_rows(
        result_df,
        [
            (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text, *counts in expected
        ],
    )
    assert plans and not re.search(
        "Python|Arrow|Pandas", "".join([*plans, executed_plan(result_df)])
    )


@pytest.mark.parametrize("keeper", [max, min])
def test_handles_multiple_line_ranges_and_edge_case_rows(
    spark, without_broadcasts, keeper
):
    rng = random.Random(2)
    common_lines = [FOOTER, f"\t{FOOTER.upper()}\r", f"\u00a0{FOOTER}", ""]
    common_lines += ["é" * 19, "é" * 20, "É" * 20, "Aé" * 10, "aé" * 10]
    line_pool = common_lines * 20 + [random_text(seed, 5) for seed in range(150)]
    texts = {
        doc_id: "\n".join(rng.choices(line_pool, k=rng.choice([1, 3, 9])))
        for doc_id in range(-20, 80)
    }
    texts |= {
        100: "\n".join(rng.choices(line_pool, k=700)),
        **dict(enumerate(EDGE_CASE_TEXTS, start=200)),
    }
    texts |= dict.fromkeys(
        [300, 301], "\n".join(["A line that only two documents repeat."] * 300)
    )
    deduplicated_df = drop_repeated_lines(
        create_dirty_documents(spark, texts), keep_largest=keeper is max, counts=True
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force(texts, keeper),
    )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    texts = {
        1: "\n" * 63 + FOOTER + "\n" * 66 + FOOTER,
        2: FOOTER,
        3: FOOTER,
        4: "other",
    }
    bitmaps_df = keep_bitmaps(
        documents(spark, texts), min_chars=20, min_documents=3, keep_largest=True
    )
    assert dict(bitmaps_df.collect()) == {1: {0: 2**63 - 1, 2: ~2}, 2: {0: ~1}}


def test_preserves_other_columns_and_updates_n_chars(spark):
    texts = {1: f"é\n{FOOTER}", 2: FOOTER, 3: FOOTER}
    docs_df = documents(spark, texts).withColumns(
        {"n_chars": lit(99), "n_lines": lit("own")}
    )
    assert_rows(
        drop_repeated_lines(docs_df),
        [(1, "é", 1, "own"), (2, "", 0, "own"), (3, FOOTER, 99, "own")],
    )
    assert drop_repeated_lines(docs_df.limit(0), counts=True).isEmpty()


def test_drops_only_documents_emptied_by_deduplication(spark):
    unchanged_texts = {1: None, 2: "", 3: " \n", 9: FOOTER}
    docs_df = create_dirty_documents(
        spark,
        {**unchanged_texts, 4: FOOTER, 5: f"\n{FOOTER}\n \t", 6: f"{FOOTER}\nmine"},
    )
    deduplicated_df = drop_repeated_lines(docs_df, keep_emptied=False)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [*unchanged_texts.items(), (6, "mine")],
    )
