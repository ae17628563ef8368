"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores a query block against a
candidate block. The score matrix is never shuffled. Each pass emits only histograms, which are summed
across candidate blocks to locate the bin containing each query's kth score; the next pass refines that
bin. Once the kth score is known exactly, a final pass emits the scores at or above it.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from certifeed.llm.vectors import (
    MAX_SCORE,
    to_int64_scores,
    tile_to_matrices,
    over_tiles,
    get_rows_per_batch,
    prepare_vectors,
)
from certifeed.workspace import materialize, tidily

# Number of bits of the kth score resolved per pass.
BIN_BITS = 11
_EXCLUDED_SCORE = -MAX_SCORE - 1


def _score_and_reduce(
    queries: pa.Table, candidates: pa.Table, skip_own: bool, digest: Callable
) -> Iterator[pa.Table]:
    """Score queries in batches against all candidates, reducing each batch's scores with `digest`."""
    (query_matrix, candidate_matrix), ids = (
        tile_to_matrices(queries, candidates),
        candidates["vec_id"].to_numpy(),
    )
    batch_size = get_rows_per_batch(len(candidates) + (1 << BIN_BITS))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        products = query_matrix[start : start + batch_size] @ candidate_matrix.T
        self_matches = np.nonzero(
            (batch["query_id"].to_numpy()[:, None] == ids) & skip_own
        )
        products[self_matches] = 0
        scores = to_int64_scores(products)
        scores[self_matches] = _EXCLUDED_SCORE
        yield digest(batch, scores, ids)


def _build_score_histograms(
    queries: pa.Table, scores: np.ndarray, ids: np.ndarray, k: int, shift: int
) -> pa.Table:
    """Count scores in bins of width 2**shift, starting at each query's `low`. The last bin is open-ended.

    Bins below the one holding this block's local kth score can't contain the global kth, so they are pruned.
    """
    n_slots = (1 << BIN_BITS) + 2
    low = queries["low"].to_numpy()[:, None]
    # `scores - low` can overflow int64, so reinterpret it as unsigned.
    slot_ids = (
        np.minimum((scores - low).view(np.uint64) >> shift, 1 << BIN_BITS).view(
            np.int64
        )
        + 1
    ) * (scores >= low)
    slot_ids += n_slots * np.arange(len(queries))[:, None]
    counts = np.bincount(slot_ids.ravel(), minlength=n_slots * len(queries)).reshape(
        -1, n_slots
    )[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "bin": bins,
            "scores": counts[rows, bins],
        }
    )


def _select_top_k_candidates(
    queries: pa.Table, scores: np.ndarray, ids: np.ndarray, k: int
) -> pa.Table:
    """Keep scores above each query's kth score, plus the first k ties. `ids` must be sorted ascending."""
    kth_scores = queries["low"].to_numpy()[:, None]
    is_tied = scores == kth_scores
    rows, cols = np.nonzero(
        (scores > kth_scores) | (is_tied & (is_tied.cumsum(axis=1) <= k))
    )
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "vec_id": ids[cols],
            "score": scores[rows, cols],
        }
    )


def _find_kth_score_bin(histograms: DataFrame, k: int) -> DataFrame:
    """Find the bin containing each query's kth highest score, or its lowest if it has fewer than k scores."""
    totals = histograms.groupBy("query_id", "bin").agg(F.sum("scores").alias("scores"))
    cumulative = totals.withColumn(
        "reach",
        F.sum("scores").over(Window.partitionBy("query_id").orderBy(desc("bin"))),
    )
    return (
        cumulative.where(col("reach") - col("scores") < k)
        .groupBy("query_id")
        .agg(F.min("bin").alias("bin"))
    )


@tidily
def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return the `k` highest inner products per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. `skip_own` excludes
    self-matches, where the candidate has the same id as the query.

    Ties are broken by ascending `vec_id`. A query with fewer than `k` candidates returns them all, and empty
    input produces no rows. Rows with a null id, vector or component are dropped, and duplicate ids keep
    the maximum vector. Shorter vectors are zero-padded. Scores are exact; a score that overflows
    64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_vectors = prepare_vectors(queries)
    candidate_vectors = prepare_vectors(candidates)
    score_bound = min(query_vectors.norm * candidate_vectors.norm, MAX_SCORE)

    def score_tiles(
        query_bounds: DataFrame, digest: Callable, *columns: str
    ) -> DataFrame:
        return over_tiles(
            query_bounds,
            query_vectors.tiles,
            candidate_vectors,
            partial(_score_and_reduce, skip_own=skip_own, digest=digest),
            *columns,
        )

    # Invariant: the kth score lies in [low, low + 2**remaining_bits).
    query_bounds = query_vectors.table.select(
        col("vec_id").alias("query_id"),
        "vector",
        lit(-score_bound).cast("long").alias("low"),
    )
    remaining_bits = (2 * score_bound).bit_length()
    while remaining_bits:
        remaining_bits = max(remaining_bits - BIN_BITS, 0)
        histograms = score_tiles(
            query_bounds,
            partial(_build_score_histograms, k=k, shift=remaining_bits),
            "query_id",
            "bin",
            "scores",
        )
        query_bins = query_bounds.join(_find_kth_score_bin(histograms, k), "query_id")
        query_bounds = materialize(
            query_bins.selectExpr(
                "query_id", "vector", f"bigint(low + bin * {1 << remaining_bits}BD) low"
            )
        )

    top_candidates = score_tiles(
        query_bounds,
        partial(_select_top_k_candidates, k=k),
        "query_id",
        "vec_id",
        "score",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
