import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from certifeed.llm import hard_negatives, queries, threshold_join
from certifeed.llm.hard_negatives import mine_hard_negatives
from certifeed.llm.threshold_join import PrefixIndex, compute_min_norm
from tests.support.compare import assert_rows


def create_vectors_df(spark, rows: dict, extra_rows=()):
    records = [(vec_id, *row) for vec_id, row in rows.items()]
    df = spark.createDataFrame(
        [*records, *extra_rows], "vec_id long, label string, vector array<long>"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("tile", "score", "floor", "query_id", "rank")}
    )


def brute_force(
    anchors: dict, rows: dict, n_positives: int, n_negatives: int
) -> list[tuple]:
    triplets = []
    for anchor_id, (label, vector) in anchors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, candidate))
            for vec_id, (_, candidate) in rows.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive_id in [
            vec_id for vec_id in ranked_ids if rows[vec_id][0] == label
        ][:n_positives]:
            low, high = 30 * scores[positive_id], 90 * scores[positive_id]
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if rows[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    scores[positive_id],
                    scores[negative_id],
                )
                for rank, negative_id in enumerate(negative_ids[:n_negatives], start=1)
            ]
    return triplets


def test_query_matches_brute_force(spark, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    rows = {
        row["vec_id"]: (row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in pq.read_table(path).to_pylist()
    }
    expected = brute_force(
        {vec_id: row for vec_id, row in rows.items() if vec_id % 100 == 0}, rows, 5, 10
    )
    assert_rows(queries.hard_negative_triplets(spark.read.parquet(path)), expected)


@pytest.mark.parametrize("density", [0.1, 1])
@pytest.mark.parametrize("cosine", [-1, 0, 0.3, 0.8])
def test_prefix_index_finds_all_pairs_meeting_threshold(monkeypatch, density, cosine):
    monkeypatch.setattr(threshold_join, "LIST_DIMENSIONS", 4)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 10, (400, 30)) * (rng.random((400, 30)) < density)
    query_vectors = vectors[:60]
    norms = np.linalg.norm(vectors, axis=1)
    thresholds = np.maximum(
        cosine * norms[:60] * norms.mean(), 1 if cosine > 0 else -np.inf
    ).astype(np.int64)
    eligible = rng.random((400, 60)) < 0.9
    scores = vectors @ query_vectors.T
    matches = PrefixIndex(vectors, compute_min_norm(query_vectors, thresholds)).search(
        query_vectors, thresholds, eligible
    )
    expected = [
        (*pair, scores[pair])
        for pair in zip(*np.nonzero((scores >= thresholds) & eligible))
    ]
    assert expected and list(zip(matches.row, matches.query, matches.score)) == expected


def test_high_threshold_shrinks_index_and_prunes_most_pairs():
    vectors = np.random.default_rng(0).choice([-5, 5], (500, 64))
    thresholds = np.full(50, 64 * 25 // 2)
    index = PrefixIndex(vectors, compute_min_norm(vectors[:50], thresholds))
    matches = index.search(vectors[:50], thresholds, np.ones((500, 50), bool))
    assert (
        index.prefix_lengths.max() == 49
        and 50 <= len(matches.row) <= matches.verified < 0.02 * 500 * 50
    )


def test_handles_multiple_tiles_ties_skew_and_invalid_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("certifeed.llm.vectors.TILE_CELLS", 150)
    rng = random.Random(1)
    rows = {
        vec_id: (
            rng.choice("aabc"),
            [rng.randint(-9, 9) for _ in range(rng.randint(0, 4))],
        )
        for vec_id in range(-20, 130)
    }
    rows |= {vec_id: ("ab"[vec_id % 2], [6, 6, -6]) for vec_id in range(130, 200)}
    rows |= {
        201: ("alone", [1, 2]),
        204: ("opposed", [3, 3]),
        205: ("opposed", [-3, -3]),
    }
    anchors = {vec_id: row for vec_id, row in rows.items() if vec_id % 3 == 0}
    ignored_rows = [
        (None, "a", [9]),
        (300, "a", None),
        (301, "a", [9, None]),
        (302, None, [5]),
        (131, "c", [0]),
    ]
    triplets_df = mine_hard_negatives(
        create_vectors_df(spark, anchors),
        create_vectors_df(spark, rows, [*ignored_rows, (131, *rows[131])]),
        3,
        7,
    )
    assert_rows(triplets_df, brute_force(anchors, rows, 3, 7))


def test_margins_are_inclusive_and_large_scores_are_exact(spark):
    scale = 2**55 + 1
    rows = {0: ("a", [1]), 1: ("a", [100 * scale])}
    rows |= {
        vec_id: ("b", [score])
        for vec_id, score in enumerate(
            [30 * scale - 1, 30 * scale, 90 * scale, 90 * scale + 1], start=2
        )
    }
    expected = [
        (0, 1, 1, 4, 100 * scale, 90 * scale),
        (0, 1, 2, 3, 100 * scale, 30 * scale),
    ]
    assert_rows(
        mine_hard_negatives(
            create_vectors_df(spark, {0: rows[0]}), create_vectors_df(spark, rows)
        ),
        expected,
    )


def test_rejoins_only_underfilled_windows(spark, monkeypatch):
    joined_query_ids = []
    original_over_tiles = hard_negatives.over_tiles

    def spy_over_tiles(windows_df, *args):
        joined_query_ids.append(sorted(row.query_id for row in windows_df.collect()))
        return original_over_tiles(windows_df, *args)

    monkeypatch.setattr(hard_negatives, "over_tiles", spy_over_tiles)
    anchors = {1: ("a", [100, 0]), 2: ("b", [0, 100])}
    rows = {3: ("a", [100, 0]), 4: ("b", [0, 60]), 5: ("c", [89, 0]), 6: ("c", [0, 53])}
    triplets_df = mine_hard_negatives(
        create_vectors_df(spark, anchors),
        create_vectors_df(spark, rows),
        positives=1,
        negatives=1,
    )
    assert_rows(triplets_df, brute_force(anchors, rows, 1, 1))
    assert joined_query_ids == [[1, 2], [2], [1, 2]]


def test_handles_empty_inputs_and_rejects_invalid_percentages(spark):
    df = create_vectors_df(spark, {1: ("a", [1]), 2: ("a", [1])})
    assert (
        mine_hard_negatives(df, df.limit(0)).isEmpty()
        and mine_hard_negatives(df.limit(0), df).isEmpty()
    )
    with pytest.raises(ValueError, match="percentages"):
        mine_hard_negatives(df, df, min_percent=90, max_percent=30)
