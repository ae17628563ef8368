import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from certifeed.llm import queries, top_k
from tests.support.compare import assert_rows, run_sql


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, vector array<long>"
    ).withColumn("tile", lit("extra"))


def brute_force(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return neighbors


def test_query_matches_sql_and_brute_force(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_rows(
        result_df,
        run_sql(queries.equivalent_sql("nearest_vectors"), sample_dir).to_pylist(),
    )
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    assert_rows(
        result_df,
        brute_force(
            {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0},
            vectors,
            10,
        ),
    )


def test_handles_multiple_tiles_ties_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr("certifeed.llm.vectors.TILE_CELLS", 150)
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-40, 40) for _ in range(rng.randint(0, 4))]
        for vec_id in range(-20, 130)
    }
    vectors |= dict.fromkeys(range(130, 200), [30, 30, -30])
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0
    }
    ignored_rows = [
        (None, [99]),
        (300, None),
        (301, [99, None]),
        (131, [30, 30, -30]),
        (131, [0]),
    ]
    result_df = top_k.top_k(
        create_vectors_df(spark, query_vectors.items()),
        create_vectors_df(spark, [*vectors.items(), *ignored_rows]),
        k=7,
    )
    assert_rows(result_df, brute_force(query_vectors, vectors, 7))


def test_scores_are_exact_across_int64_range(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BIN_BITS", 16)
    large = math.isqrt(2**63) - 1
    vectors = {
        1: [large, 1],
        2: [large, 2],
        3: [large, 3],
        4: [large // 2, 0],
        5: [-large, 0],
        6: [0, 2**61],
    }
    df = create_vectors_df(spark, vectors.items())
    assert_rows(top_k.top_k(df, df, k=4), brute_force(vectors, vectors, 4))


def test_raises_on_int64_score_overflow(spark):
    df = create_vectors_df(spark, [(1, [2**32]), (2, [2**31])])
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        top_k.top_k(df, df, k=1)


def test_handles_fewer_than_k_candidates_and_non_finite_components(spark, tmp_path):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, [-1.0, 0.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (100, [None]),
    ]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_rows(
        queries.nearest_vectors(spark, str(tmp_path)),
        [(0, 1, 1, 511 * 1024), (0, 2, 2, -512 * 1024)],
    )


def test_handles_zero_vectors_and_empty_inputs(spark):
    zeros_df = create_vectors_df(spark, [(1, [0]), (2, [])])
    assert_rows(
        top_k.top_k(zeros_df, zeros_df, k=1, skip_own=False),
        [(1, 1, 1, 0), (2, 1, 1, 0)],
    )
    assert (
        top_k.top_k(zeros_df, zeros_df.limit(0), k=1).isEmpty()
        and top_k.top_k(zeros_df.limit(0), zeros_df, k=1).isEmpty()
    )
