"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and 1-skip bigrams, each counted once per text. Learning rates
are per-coordinate, and L1 regularization drives nearly all weights to exactly zero, which keeps the
broadcast model small. Scoring is a single pass over the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from certifeed.llm.batches import (
    counts_to_segment_ids,
    release_memory,
    sorted_distinct,
    slice_text_batches,
)
from certifeed.llm.corpus import deduplicate_by_id, small_batches, select_texts
from certifeed.llm.words import tokenize_alphanumeric, chained, mix64
from certifeed.workspace import materialize, materialize_with_count

# Unigrams hash into the first 2**HASH_BITS feature ids and bigrams into the next 2**HASH_BITS. The bias is last.
HASH_BITS = 21
BIAS = 2 << HASH_BITS
# Bigrams are numerous and mostly occur once. Downweighting makes them require more evidence than unigrams.
BIGRAM_FEATURE_VALUE = 0.25
# Weights fluctuate between updates, so the final model averages this many checkpoints from late in training.
NUM_AVERAGED_CHECKPOINTS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    FTRL is sequential, so training runs in a single task on at most `max_examples` labelled documents,
    sampled by a hash of their id. It runs enough epochs to reach `min_updates`, capped at `max_epochs`.
    Each update drops a `dropout` fraction of a text's features, so that every informative word is
    predictive on its own. `alpha`, `beta`, `l1` and `l2` are as in the paper. A feature's L1 penalty
    also grows by `l1_growth` times its accumulated gradient norm, which keeps frequent words at zero weight.
    """

    max_examples: int = 20_000
    min_updates: int = 20_000
    max_epochs: int = 60
    dropout: float = 0.35
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l1_growth: float = 1.0
    l2: float = 0.01
    seed: int = 0


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature id of every feature occurrence, including the bias."""
    words = tokenize_alphanumeric(texts)
    word_rows = counts_to_segment_ids(words.counts)
    hashes = words.hashes
    rows = [np.arange(len(texts)), word_rows]
    feature_ids = [np.full(len(texts), BIAS, np.uint64), hashes >> 64 - HASH_BITS]
    for gap in (1, 2):
        is_same_row = word_rows[:-gap] == word_rows[gap:]
        bigram_hashes = mix64(
            chained(hashes[:-gap], hashes[gap:])[is_same_row] + np.uint64(gap)
        )
        rows.append(word_rows[gap:][is_same_row])
        feature_ids.append(bigram_hashes >> 64 - HASH_BITS | 1 << HASH_BITS)
    return np.concatenate(rows), np.concatenate(feature_ids).view(np.int64)


def _dedupe_features(
    rows: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, feature id) pairs sorted by row, with their feature values."""
    rows, feature_ids = np.divmod(
        sorted_distinct(rows * 2 * BIAS + feature_ids), 2 * BIAS
    )
    return (
        rows,
        feature_ids,
        np.where(feature_ids >> HASH_BITS == 1, BIGRAM_FEATURE_VALUE, 1.0),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -700, 700)))


class _FtrlOptimizer:
    """FTRL-Proximal optimizer that tracks per-feature sums of adjusted gradients `z` and squared gradients `n`."""

    def __init__(self, training: TrainingConfig):
        self._training = training
        self._z, self._n = np.zeros((2, BIAS + 1), np.float32)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        config, gradient_norm = self._training, np.sqrt(n)
        thresholded = np.sign(z) * np.maximum(
            np.abs(z) - config.l1 - config.l1_growth * gradient_norm, 0
        )
        return -thresholded / ((config.beta + gradient_norm) / config.alpha + config.l2)

    def update(self, feature_ids: np.ndarray, values: np.ndarray, label: int) -> None:
        z, n = self._z[feature_ids], self._n[feature_ids]
        weights = self._weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = (n + gradient**2).astype(n.dtype)
        self._z[feature_ids] = (
            z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(n)) / self._training.alpha * weights
        )
        self._n[feature_ids] = new_n

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weights of the features whose weight may be nonzero."""
        active_ids = np.flatnonzero(np.abs(self._z) > self._training.l1)
        return active_ids, self._weights(self._z[active_ids], self._n[active_ids])


def _iter_examples(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the feature ids, feature values and label of each row, with dropout applied."""
    rng = np.random.default_rng(training.seed)
    for batch in slice_text_batches(batches):
        features = _dedupe_features(*_extract_features(batch["text"]))
        keep_mask = (rng.random(len(features[0])) >= training.dropout) | (
            features[1] == BIAS
        )
        rows, feature_ids, values = (column[keep_mask] for column in features)
        bounds = pairwise(np.searchsorted(rows, np.arange(len(batch) + 1)))
        for label, (start, end) in zip(batch["toxic"].to_pylist(), bounds):
            yield feature_ids[start:end], values[start:end], label


def _fit_weights(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig, updates: int
) -> Iterator[pa.RecordBatch]:
    optimizer = _FtrlOptimizer(training)
    mean_weights = np.zeros(BIAS + 1)
    checkpoint_steps = set(
        np.linspace(
            updates, updates // 2 + 1, NUM_AVERAGED_CHECKPOINTS, dtype=int
        ).tolist()
    )
    for step, example in enumerate(_iter_examples(batches, training), start=1):
        optimizer.update(*example)
        if step in checkpoint_steps:
            feature_ids, weights = optimizer.weights()
            mean_weights[feature_ids] += weights / len(checkpoint_steps)
    active_ids = np.flatnonzero(mean_weights)
    yield pa.record_batch({"feature": active_ids, "weight": mean_weights[active_ids]})


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `toxic`) and return the model as rows of `feature` and nonzero `weight`.

    Null labels and labels with no matching document are ignored. A document is toxic if any of its labels
    is positive. Duplicate document ids keep the maximum text. With no labels, the model is empty.
    Texts are never truncated; the training task streams them and holds one slice in memory at a time.
    """
    texts = deduplicate_by_id(select_texts(docs))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(expr("max(int(toxic) > 0) AS toxic"))
        .where("toxic IS NOT NULL")
    )
    shuffled_labels = doc_labels.join(texts, "doc_id", "left_semi").orderBy(
        xxhash64(lit(training.seed), "doc_id")
    )
    sample, sample_size = materialize_with_count(
        shuffled_labels.limit(training.max_examples)
    )
    epochs = min(
        math.ceil(training.min_updates / max(sample_size, 1)), training.max_epochs
    )
    examples = texts.join(broadcast(sample), "doc_id").repartition(1)
    epoch_examples = examples.withColumn(
        "epoch", explode(sequence(lit(1), lit(epochs)))
    )
    sorted_examples = epoch_examples.sortWithinPartitions(
        "epoch", xxhash64("doc_id", "epoch")
    )
    fit = partial(_fit_weights, training=training, updates=sample_size * epochs)
    with small_batches(docs.sparkSession):
        return materialize(
            sorted_examples.select("text", "toxic").mapInArrow(
                fit, "feature long, weight double"
            )
        )


def score_toxicity(model: DataFrame, text: Column | str = "text") -> Column:
    """Return a deterministic toxicity score from 0 to 1 for each text, without truncation.

    Null or empty texts are scored on the bias alone. An empty model scores every text as 0.
    The model is broadcast; it has at most one row per feature.
    """
    model_table = model.toArrow()
    if not len(model_table):
        return lit(0.0)
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        (model_table["feature"].to_numpy(), model_table["weight"].to_numpy())
    )

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(BIAS + 1, np.float32)
        np.put(weights, *broadcast_model.value)
        has_weight = weights != 0
        for texts in text_batches:
            margins = [np.empty(0)]
            for batch in slice_text_batches([pa.record_batch({"text": texts})]):
                rows, feature_ids = _extract_features(batch["text"])
                active_mask = has_weight[feature_ids]
                rows, feature_ids, values = _dedupe_features(
                    rows[active_mask], feature_ids[active_mask]
                )
                margins.append(
                    np.bincount(rows, weights[feature_ids] * values, len(batch))
                )
            yield pa.array(_sigmoid(np.concatenate(margins)))
        release_memory()

    return score(coalesce(text, lit("")))


def drop_toxic(docs: DataFrame, model: DataFrame, threshold: float) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, preserving all columns.

    Only the text is scored, so duplicate rows and rows with a null id are filtered like any other.
    Empty input produces no rows.
    """
    return docs.where(score_toxicity(model) < threshold)
