"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Both steps are top-k searches within a score *window*: the full range for an anchor's positives, and a range
between two percentages of each positive's score for its negatives. Windows are filled by threshold joins.
The first threshold is just below the window's ceiling, where the index prunes most. Only windows with fewer
than k rows are joined again at a lower threshold, down to the window's floor. Once a window has k rows
above any threshold, they include its top k, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from certifeed.llm.batches import concat_ranges
from certifeed.llm.threshold_join import Matches, PrefixIndex, compute_min_norm
from certifeed.llm.vectors import (
    MAX_SCORE,
    VectorTable,
    tile_to_matrices,
    l2_norm,
    over_tiles,
    get_rows_per_batch,
    prepare_vectors,
    materialize_vectors,
)
from certifeed.operators.columns import union_all
from certifeed.workspace import materialize, materialize_with_count, tidily

# Thresholds as fractions of the distance from a window's ceiling to its floor. The last must be 1 (the floor).
DEPTHS = (0.125, 0.25, 0.375, 0.5, 1)

_WINDOW_KEYS = ["query_id", "window_id"]


def _select_top_k_per_window(
    matches: Matches, anchors: np.ndarray, windows: pa.Table, size: int
) -> tuple[np.ndarray, ...]:
    """Select up to `size` top matches per window. Return their window indices and their indices in `matches`."""
    order = np.lexsort((matches.row, -matches.score, matches.query))
    negated_scores = -matches.score[order]
    anchor_offsets = np.searchsorted(matches.query[order], np.arange(anchors[-1] + 2))
    window_starts, counts = np.zeros((2, len(windows)), np.int64)
    bounds = zip(
        anchors.tolist(),
        windows["ceiling"].to_pylist(),
        windows["threshold"].to_pylist(),
    )
    for window_idx, (anchor, ceiling, threshold) in enumerate(bounds):
        negated_anchor_scores = negated_scores[
            anchor_offsets[anchor] : anchor_offsets[anchor + 1]
        ]
        n_above_ceiling = negated_anchor_scores.searchsorted(-ceiling)
        window_starts[window_idx] = anchor_offsets[anchor] + n_above_ceiling
        counts[window_idx] = min(
            negated_anchor_scores.searchsorted(-threshold, "right") - n_above_ceiling,
            size,
        )
    return (
        np.repeat(np.arange(len(windows)), counts),
        order[concat_ranges(window_starts, counts)],
    )


def _join_tile(
    windows: pa.Table, lane: pa.Table, size: int, same_label: bool
) -> Iterator[pa.Table]:
    """Yield each window's top candidates from `lane`. Each anchor is searched once, at its lowest threshold."""
    windows = windows.sort_by("query_id")
    anchor_ids, first_rows, window_to_anchor = np.unique(
        windows["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    anchors = windows.take(first_rows)
    thresholds = np.minimum.reduceat(windows["threshold"].to_numpy(), first_rows)
    (anchor_matrix, candidate_matrix), candidate_ids = (
        tile_to_matrices(anchors, lane),
        lane["vec_id"].to_numpy(),
    )
    distinct_labels = pc.unique(anchors["label"])
    anchor_labels, candidate_labels = (
        pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
        for side in (anchors, lane)
    )

    index = PrefixIndex(candidate_matrix, compute_min_norm(anchor_matrix, thresholds))
    batch_size = get_rows_per_batch(len(lane))
    for start in range(0, len(anchors), batch_size):
        anchor_slice, window_slice = slice(start, start + batch_size), slice(
            *np.searchsorted(window_to_anchor, [start, start + batch_size])
        )
        eligible = (
            (candidate_labels[:, None] == anchor_labels[anchor_slice]) == same_label
        ) & (candidate_ids[:, None] != anchor_ids[anchor_slice])
        matches = index.search(
            anchor_matrix[anchor_slice], thresholds[anchor_slice], eligible
        )
        window_idx, match_idx = _select_top_k_per_window(
            matches, window_to_anchor[window_slice] - start, windows[window_slice], size
        )
        key_columns = {
            name: windows[name][window_slice].take(window_idx) for name in _WINDOW_KEYS
        }
        yield pa.table(
            {
                **key_columns,
                "vec_id": candidate_ids[matches.row[match_idx]],
                "score": matches.score[match_idx],
            }
        )


def _fill_score_windows(
    windows: DataFrame, candidate_vectors: VectorTable, size: int, same_label: bool
) -> DataFrame:
    """Return each window's top `size` rows scoring from `floor` to `ceiling`, as `rank`, `vec_id` and `score`."""
    pending = materialize_vectors(windows.where("floor <= ceiling"))
    completed = []
    rank = row_number().over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy(desc("score"), "vec_id")
    )
    join_tile = partial(_join_tile, size=size, same_label=same_label)
    for depth in DEPTHS:
        with_threshold = pending.table.selectExpr(
            "*", f"bigint(ceiling * {1 - depth}BD + floor * {depth}BD) AS threshold"
        )
        matches = over_tiles(
            with_threshold,
            pending.tiles,
            candidate_vectors,
            join_tile,
            *_WINDOW_KEYS,
            "vec_id",
            "score",
        )
        top_matches, n_top_matches = materialize_with_count(
            matches.withColumn("rank", rank).where(col("rank") <= size)
        )
        if depth == DEPTHS[-1] or n_top_matches == size * pending.rows:
            break
        if n_top_matches:
            full_windows = top_matches.where(col("rank") == size).select(*_WINDOW_KEYS)
            completed.append(top_matches.join(full_windows, _WINDOW_KEYS, "left_semi"))
            pending = materialize_vectors(
                pending.table.join(full_windows, _WINDOW_KEYS, "left_anti")
            )
    return union_all([*completed, top_matches])


def _percent_of_score(percent: int, rounding: str) -> Column:
    return expr(f"bigint({rounding}(score * {percent:d}BD * 0.01BD))")


@tidily
def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
) -> DataFrame:
    """Return triplets: `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    Both inputs need a `vec_id`, an integer `vector` and a `label`; other columns are ignored. Scores are exact
    inner products with the anchor. Each anchor gets the top `positives` candidates with its label. Each
    positive gets the top `negatives` candidates with other labels that score from `min_percent` to
    `max_percent` of its score, inclusive. Higher-scoring candidates are often mislabeled positives.
    A positive that scores below zero gets no negatives.

    An anchor is never matched to the candidate with the same id. Ties are broken by smallest `vec_id`. If
    fewer rows qualify than requested, all are used, so empty input returns an empty result. Rows with a null
    id, label, vector or component are dropped, and duplicate ids keep the greatest vector. Shorter vectors
    are zero-padded. A score that overflows 64 bits raises an error.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "both counts must be at least 1, and the percentages must ascend within 0 to 100"
        )
    anchor_vectors = prepare_vectors(anchors, "label")
    candidate_vectors = prepare_vectors(candidates, "label")
    queries = anchor_vectors.table.withColumnRenamed("vec_id", "query_id")

    score_bound = coalesce(
        (l2_norm("vector") * float(candidate_vectors.norm)).try_cast("long"),
        lit(MAX_SCORE),
    )
    positive_windows = queries.withColumns(
        {"window_id": col("query_id"), "floor": -score_bound, "ceiling": score_bound}
    )
    positive_matches = _fill_score_windows(
        positive_windows, candidate_vectors, positives, same_label=True
    )
    positive_pairs = materialize(
        positive_matches.selectExpr("query_id", "vec_id AS window_id", "score")
    )

    negative_bounds = {
        "floor": _percent_of_score(min_percent, "ceil"),
        "ceiling": _percent_of_score(max_percent, "floor"),
    }
    negative_windows = (
        positive_pairs.withColumns(negative_bounds)
        .drop("score")
        .join(queries, "query_id")
    )
    negative_matches = _fill_score_windows(
        negative_windows, candidate_vectors, negatives, same_label=False
    )
    return negative_matches.join(
        positive_pairs.withColumnRenamed("score", "positive_score"), _WINDOW_KEYS
    ).selectExpr(
        "query_id AS anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
