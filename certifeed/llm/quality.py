"""A quality classifier trained on pairwise preferences with the Bradley-Terry model (1952).

A text's *strength* is a weighted sum of its features, and the odds that one text is preferred to another
are the exponential of the difference in strength. The weights minimise the logistic loss on the feature
differences of preference pairs. They are fitted by Newton's method, with one Spark pass over the pairs per step.

Preferences give a ranking but no classification threshold, so the threshold is set to a quantile of the strengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from certifeed.llm.batches import unpack_segments, pack_segments
from certifeed.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    materialize_join_side,
    select_texts,
    exclude_doc_ids,
)
from certifeed.llm.text_features import FEATURE_UNIT, N_FEATURES, text_features
from certifeed.operators.numbering import assign_surrogate_id
from certifeed.operators.skew import skew_join
from certifeed.workspace import materialize, materialize_with_count, temporary_tables

_PAIR_BATCH_SIZE = 2048
# The partial sums of each pass are split into this many parts, each reduced by a single task.
_NUM_SUM_PARTS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `l2` scales the penalty (half the squared weight norm) added to the summed pair loss.

    Training stops when the expected relative decrease in the objective is at most `tolerance`, or after `max_steps`.
    """

    l2: float = 1.0
    tolerance: float = 0.01
    max_steps: int = 30


def binarize_labels(labels: DataFrame, column: str) -> DataFrame:
    """Flag each `doc_id` as `good` if all its labels are above 0. Nulls are ignored."""
    binary_labels = labels.select(
        col("doc_id").cast("long"), (col(column).cast("int") > 0).alias("good")
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(F.min("good").alias("good"))


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 20_000, rivals: int = 2, seed: int = 0
) -> DataFrame:
    """Build pairs of a good `winner_id` and a bad `loser_id` from the output of `binarize_labels`.

    At most `max_examples` documents per class are sampled by a hash of their id. Each majority-class document is
    paired round-robin with `rivals` minority-class documents. The result is empty if only one class is present.
    """
    shuffle_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    samples = (
        labels.where(col("good") == good).orderBy(*shuffle_order).limit(max_examples)
        for good in (True, False)
    )
    indexed = assign_surrogate_id(
        DataFrame.union(*samples), [desc("good"), *shuffle_order], "seat", start=0
    )
    n_good, n_bad = indexed.selectExpr("count_if(good)", "count_if(NOT good)").first()
    n_majority = max(n_good, n_bad)
    # Shift the loser index by one each round, otherwise classes of equal size would produce duplicate pairs.
    pairs = labels.sparkSession.range(
        n_majority * rivals if n_good and n_bad else 0
    ).selectExpr(
        f"id % {n_majority} % {n_good} AS winner",
        f"{n_good} + (id % {n_majority} + id div {n_majority}) % {n_bad} AS loser",
    )
    for side in ("winner", "loser"):
        pairs = pairs.join(
            indexed.selectExpr(f"seat AS {side}", f"doc_id AS {side}_id"), side
        )
    return pairs.select("winner_id", "loser_id")


def _build_pair_features(texts: DataFrame, preferences: DataFrame) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = pack_segments(
            text_features(batch["text"]).ravel(), N_FEATURES * np.arange(len(batch) + 1)
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "features": features.cast(pa.binary())}
        )

    valid_pairs = preferences.selectExpr("bigint(winner_id)", "bigint(loser_id)").where(
        "winner_id != loser_id"
    )
    pairs = materialize(
        valid_pairs.groupBy("winner_id", "loser_id").agg(count("*").alias("wins"))
    )
    paired_ids = materialize_join_side(
        pairs.selectExpr("explode(array(winner_id, loser_id)) AS doc_id").distinct()
    )
    paired_texts = texts.join(paired_ids, "doc_id", "left_semi")
    features = materialize(
        map_texts(paired_texts, extract_features, "doc_id long, features binary")
    )
    for side in ("winner", "loser"):
        pairs = skew_join(pairs, features.toDF(f"{side}_id", side), [f"{side}_id"])
    return pairs.select(
        "winner", "loser", "wins", xxhash64("winner_id", "loser_id").alias("pair")
    )


def _compute_partial_objective(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the loss, gradient and Hessian of a partition's pairs as one flat vector split into parts."""
    loss = 0.0
    gradient = np.zeros(N_FEATURES)
    hessian = np.zeros((N_FEATURES, N_FEATURES))
    for batch in batches:
        for start in range(0, len(batch), _PAIR_BATCH_SIZE):
            chunk = batch.slice(start, _PAIR_BATCH_SIZE)
            winners, losers = (
                unpack_segments(chunk[side], np.dtype(np.uint8))[0]
                for side in ("winner", "loser")
            )
            differences = FEATURE_UNIT * np.subtract(
                winners, losers, dtype=float
            ).reshape(-1, N_FEATURES)
            margins = differences @ weights
            wins = chunk["wins"].to_numpy()
            error_prob = np.exp(-np.logaddexp(0, margins))
            loss += wins @ np.logaddexp(0, -margins)
            gradient -= (wins * error_prob) @ differences
            scaled = (
                differences * np.sqrt(wins * error_prob * (1 - error_prob))[:, None]
            )
            hessian += scaled.T @ scaled
    parts = np.array_split(
        np.concatenate([[loss], gradient, hessian.ravel()]), _NUM_SUM_PARTS
    )
    yield pa.record_batch(
        {"part": range(_NUM_SUM_PARTS), "sums": [part.tobytes() for part in parts]}
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for part, sums in zip(batch["part"].to_pylist(), batch["sums"]):
            totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_py())
    yield from (
        pa.record_batch({"part": [part], "sums": [sums.tobytes()]})
        for part, sums in totals.items()
    )


def _evaluate_objective(
    pairs: DataFrame, weights: np.ndarray, l2: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the regularised loss with its gradient and Hessian. Their size depends only on the feature count."""
    schema = "part long, sums binary"
    parts = pairs.mapInArrow(
        partial(_compute_partial_objective, weights=weights), schema
    ).repartition("part")
    sums = np.concatenate(
        [
            np.frombuffer(row.sums)
            for row in sorted(parts.mapInArrow(_merge_partial_sums, schema).collect())
        ]
    )
    (loss,), gradient, hessian = np.split(sums, [1, 1 + N_FEATURES])
    regularised_hessian = hessian.reshape(N_FEATURES, N_FEATURES) + l2 * np.eye(
        N_FEATURES
    )
    return (
        loss + l2 * weights @ weights / 2,
        gradient + l2 * weights,
        regularised_hessian,
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Fit the weights of `text_features` to any number of (`winner_id`, `loser_id`) pairs.

    Duplicate pairs count once per occurrence, and opposite pairs offset each other. Pairs with a null
    or unknown id, and self-pairs, are ignored; if none remain, all weights are zero. Null text is
    treated as empty, and duplicate ids are resolved by keeping the maximum text.
    """
    weights = np.zeros(N_FEATURES)
    with temporary_tables(docs.sparkSession):
        pair_features = _build_pair_features(
            deduplicate_by_id(select_texts(docs)), preferences
        )
        pairs, n_pairs = materialize_with_count(
            pair_features.repartition("pair").drop("pair")
        )
        best_loss, step = math.inf, np.zeros(N_FEATURES)
        for _ in range(config.max_steps if n_pairs else 0):
            loss, gradient, hessian = _evaluate_objective(
                pairs, weights - step, config.l2
            )
            if loss > best_loss:
                step /= 2
                continue
            weights, best_loss, step = (
                weights - step,
                loss,
                np.linalg.solve(hessian, gradient),
            )
            if gradient @ step / 2 <= config.tolerance * loss:
                break
    return weights


def predict_strengths(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute the `strength` of each `doc_id` from its untruncated text. Identical texts get identical strengths.

    Null or empty text has strength 0. Rows with a null `doc_id` are dropped, and duplicate ids are resolved by
    keeping the maximum text. Other columns are ignored, and empty input gives an empty result.
    """
    # Quantize the weights to integers so that the sum is exact regardless of summation order.
    quantized_weights = np.rint(weights * 2**24)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        strength = (
            text_features(batch["text"]) @ quantized_weights * FEATURE_UNIT / 2**24
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "strength": strength})

    return materialize(
        map_texts(
            deduplicate_by_id(select_texts(docs)),
            score_batch,
            "doc_id long, strength double",
        )
    )


def strength_quantile(strengths: DataFrame, share: float) -> float:
    """Return the strength threshold with exactly the fraction `share` of rows below it, except for ties at it.

    The threshold is the midpoint of two adjacent strengths. It is negative infinity if no row should fall below
    it, and otherwise positive infinity if all should.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must be from 0 to 1")
    total = strengths.count()
    n_below = round(share * total)
    if n_below in (0, total):
        return math.inf if n_below else -math.inf
    with temporary_tables(strengths.sparkSession):
        ranked = assign_surrogate_id(
            strengths.select("strength", "doc_id"), ["strength", "doc_id"], "place"
        )
        return (
            ranked.where(col("place").isin(n_below, n_below + 1))
            .agg(avg("strength"))
            .first()[0]
        )


def calibrate_threshold(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the strength threshold with as many labelled documents below it as are labelled bad."""
    labelled = materialize(strengths.join(labels, "doc_id"))
    return strength_quantile(
        labelled, labelled.selectExpr("coalesce(avg(int(NOT good)), 0)").first()[0]
    )


def quality_score(
    threshold: float, at_line: float = 0.5, strength_col: str = "strength"
) -> Column:
    """Map a strength to a score from 0 to 1 that is at least `at_line` exactly when the strength reaches `threshold`.

    The score is the probability of being preferred to a fixed reference text.
    """
    margin = col(strength_col) - lit(threshold)
    probability = 1 / (1 + (1 / at_line - 1) * exp(-margin))
    capped = least(probability, lit(math.nextafter(at_line, 0)))
    return when(margin >= 0, greatest(probability, lit(at_line))).otherwise(capped)


def drop_lowest_quality(
    docs: DataFrame, weights: np.ndarray, share: float
) -> DataFrame:
    """Drop the fraction `share` of documents with the lowest strength, preserving all columns.

    Documents tied at the threshold are all kept. Nulls and duplicate ids are handled as in `predict_strengths`.
    """
    docs = deduplicate_by_id(docs)
    strengths = predict_strengths(docs, weights)
    return exclude_doc_ids(
        docs, strengths.where(col("strength") < strength_quantile(strengths, share))
    )
