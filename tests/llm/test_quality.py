"""Tests for document quality scoring. The low-quality texts are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from certifeed.llm import quality, queries
from certifeed.llm.text_features import FEATURE_UNIT, N_FEATURES, text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    create_dirty_documents,
)
from tests.support.compare import assert_rows, collect_rows

HIGH_QUALITY_TEXTS = {doc_id: random_text(doc_id, 30 + doc_id) for doc_id in range(30)}
LOW_QUALITY_TEXTS = {
    doc_id: f"{random_text(doc_id, 3)} " * (doc_id - 90) for doc_id in range(100, 110)
}
PREFERENCE_PAIRS = [(winner, 100 + winner % 10) for winner in HIGH_QUALITY_TEXTS]


def create_preferences_df(spark, pairs):
    return spark.createDataFrame(pairs, "winner_id long, loser_id long")


@pytest.fixture(scope="module")
def weights(spark):
    return quality.fit_ranker(
        documents(spark, HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS),
        create_preferences_df(spark, PREFERENCE_PAIRS),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_classifies_held_out_documents_accurately(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert (
        len(predictions) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out_labels = [row for row in labels if predictions[row["doc_id"]].held_out]
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]].predicted)
        for row in held_out_labels
    )
    assert (
        confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]
        and confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
    ), confusion_matrix


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    documents(spark, HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_labels = [
        (doc_id, doc_id % 2)
        for doc_id in HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    spark.createDataFrame(held_out_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)).select("score", "predicted"),
        [(1.0, 1)] * 40,
    )


def test_weights_match_reference_gradient_descent(spark, without_broadcasts):
    texts = (
        HIGH_QUALITY_TEXTS
        | LOW_QUALITY_TEXTS
        | dict(enumerate(EDGE_CASE_TEXTS, start=200))
    )
    pairs = [
        *PREFERENCE_PAIRS,
        *PREFERENCE_PAIRS[:4],
        (100, 0),
        *[(0, loser) for loser in range(200, 207)],
    ]
    features = dict(
        zip(
            texts,
            text_features(pa.array([text or "" for text in texts.values()]))
            * FEATURE_UNIT,
        )
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    expected = np.zeros(N_FEATURES)
    for _ in range(20_000):
        expected += 0.002 * (
            1 / (1 + np.exp(differences @ expected)) @ differences - expected
        )
    preferences_df = create_preferences_df(spark, [*pairs, (1, 1), (None, 2), (3, 999)])
    actual = quality.fit_ranker(
        create_dirty_documents(spark, texts),
        preferences_df,
        quality.TrainingConfig(tolerance=1e-12),
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_drops_lowest_quality_fraction_based_on_full_text(spark, weights):
    good_texts = {
        1: random_text("a", 50),
        2: random_text("a", 50),
        3: random_text("long", 100_000),
    }
    bad_texts = {
        4: "buy now " * 30,
        5: random_text("start", 2000) + " buy it now" * 30_000,
    }
    docs_df = create_dirty_documents(spark, good_texts | bad_texts)
    filtered_df = quality.drop_lowest_quality(docs_df, weights, share=0.4)
    assert (
        filtered_df.columns == docs_df.columns
        and dict(collect_rows(filtered_df.select("doc_id", "text"))) == good_texts
    )


def test_identical_texts_have_equal_strength_and_empty_texts_have_zero(spark, weights):
    texts = [None, "", *HIGH_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS[2:]]
    strengths = dict(
        quality.predict_strengths(
            documents(spark, enumerate(texts + texts)), weights
        ).collect()
    )
    assert strengths[0] == strengths[1] == 0 and all(
        strengths[i] == strengths[i + len(texts)] for i in range(len(texts))
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array(
        [*EDGE_CASE_TEXTS[1:], "a b", "a b a b a", *LOW_QUALITY_TEXTS.values(), ""]
    )
    unbatched_features = np.vstack(
        [text_features(texts[row : row + 1]) for row in range(len(texts))]
    )
    assert unbatched_features.shape[1] == N_FEATURES and np.array_equal(
        text_features(texts), unbatched_features
    )


@pytest.mark.parametrize(
    ("share", "line"),
    [(0, -math.inf), (0.1, 29.5), (0.5, 100), (0.9, 269.5), (1, math.inf)],
)
def test_quantile_is_exact_and_maps_to_score_threshold(spark, as_if_large, share, line):
    strengths_df = spark.range(300).selectExpr(
        "id AS doc_id", "double(if(id BETWEEN 100 AND 200, 100, id)) AS strength"
    )
    assert quality.strength_quantile(strengths_df, share) == line
    scores = (
        strengths_df.sort("strength")
        .select("strength", quality.quality_score(line, at_line=0.3))
        .collect()
    )
    assert all(
        0 <= score <= 1 and (score >= 0.3) == (strength >= line)
        for strength, score in scores
    )
    assert scores == sorted(scores, key=lambda row: row[1])


def test_labels_produce_bounded_number_of_balanced_pairs(spark):
    labels = [(doc_id, int(doc_id >= 5)) for doc_id in range(100)] + [
        (0, 1),
        (7, None),
        (None, 0),
    ]
    binary_labels_df = quality.binarize_labels(
        spark.createDataFrame(labels, "doc_id long, quality int"), "quality"
    )
    pairs = collect_rows(
        quality.preferences_from_labels(binary_labels_df, max_examples=20, rivals=3)
    )
    assert len(set(pairs)) == 60 and min(winner for winner, _ in pairs) >= 5
    assert Counter(loser for _, loser in pairs) == dict.fromkeys(range(5), 12)
    assert quality.preferences_from_labels(binary_labels_df.where("good")).isEmpty()


def test_handles_empty_documents_or_pairs(spark, weights):
    assert quality.drop_lowest_quality(
        documents(spark, {}), weights, share=0.5
    ).isEmpty()
    assert not quality.fit_ranker(
        documents(spark, HIGH_QUALITY_TEXTS), create_preferences_df(spark, [])
    ).any()
