"""Integer vector utilities for exact inner products and tiled all-pairs scoring.

Queries and candidates are partitioned into blocks. A task processes one tile (a block of each) at a time.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, floor, lit, transform, when

from certifeed.llm.corpus import deduplicate_by_id
from certifeed.operators.skew import get_shuffle_partitions
from certifeed.workspace import materialize_with_metrics

# Approximate number of vector components per block, and of scores a task holds in memory at once.
TILE_CELLS = 1 << 21
MAX_SCORE = (1 << 63) - 1


class VectorTable(NamedTuple):
    """A materialized vector table with its row count, block count (`tiles`) and an upper bound on its L2 norms."""

    table: DataFrame
    rows: int
    tiles: int
    norm: int


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def l2_norm(vector: str) -> Column:
    return expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + double(x) * x))")


def materialize_vectors(df: DataFrame) -> VectorTable:
    """Materialize a DataFrame with a `vector` column and collect its size and norm metrics."""
    materialized_df, metrics = materialize_with_metrics(
        df,
        count=count("*"),
        cells=expr("coalesce(sum(size(vector) + 1), 1)"),
        norm=coalesce(F.max(l2_norm("vector")), lit(0.0)),
    )
    n_blocks = math.ceil(metrics["cells"] / TILE_CELLS)
    return VectorTable(
        materialized_df, metrics["count"], n_blocks, math.ceil(metrics["norm"] * 1.001)
    )


def prepare_vectors(vectors: DataFrame, *required_cols: str) -> VectorTable:
    """Keep the maximum `vector` per `vec_id`, then drop rows with a null vector, component or required column."""
    df = vectors.selectExpr(
        "bigint(vec_id)", "cast(vector AS array<bigint>)", *required_cols
    )
    return materialize_vectors(
        deduplicate_by_id(df, "vec_id", "vector")
        .dropna()
        .where("forall(vector, x -> x IS NOT NULL)")
    )


def tile_to_matrices(
    query_block: pa.Table, candidate_block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a tile to query and candidate matrices, using the fastest dtype that keeps inner products exact.

    Shorter vectors are zero-padded.
    """
    dim = max(
        min(
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (query_block, candidate_block)
        ),
        1,
    )
    padded = (
        pc.list_slice(block["vector"], 0, dim, return_fixed_size_list=True)
        for block in (query_block, candidate_block)
    )
    query_matrix, candidate_matrix = (
        pc.list_flatten(vectors).fill_null(0).to_numpy().reshape(-1, dim)
        for vectors in padded
    )
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max()
        for matrix in (query_matrix, candidate_matrix)
    )
    dtype = (
        float if score_bound < 2**52 else np.int64 if score_bound < 2**62 else object
    )
    return query_matrix.astype(dtype), candidate_matrix.astype(dtype)


def to_int64_scores(products: np.ndarray) -> np.ndarray:
    """Cast exact inner products to int64, raising on overflow."""
    if products.dtype == object and np.abs(products).max(initial=0) > MAX_SCORE:
        raise OverflowError(
            "an inner product does not fit 64 bits; quantize the vectors more coarsely"
        )
    return products.astype(np.int64)


def get_rows_per_batch(scores_per_row: int) -> int:
    return max(TILE_CELLS // scores_per_row, 1)


def over_tiles(
    queries: DataFrame,
    n_blocks: int,
    candidates: VectorTable,
    work: Callable[[pa.Table, pa.Table], Iterable[pa.Table]],
    *columns: str,
) -> DataFrame:
    """Apply `work` to every pair of query and candidate blocks, and return its integer output `columns`.

    Candidate blocks are sorted by `vec_id`. Rows with the same `query_id` are in the same query block.
    """
    n_candidate_blocks = max(
        candidates.tiles,
        queries.sparkSession.sparkContext.defaultParallelism // n_blocks,
    )

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = (
            work(query_block, candidate_block.sort_by("vec_id"))
            if len(query_block) and len(candidate_block)
            else []
        )
        return pa.concat_tables(
            [pa.table({name: pa.array([], pa.int64()) for name in columns}), *results]
        )

    first_tile_expr = f"pmod(xxhash64(query_id), {n_blocks}) * {n_candidate_blocks}"
    query_tiles_expr = f"explode(sequence({first_tile_expr}, {first_tile_expr} + {n_candidate_blocks - 1}))"
    candidate_tiles_expr = f"explode(sequence(pmod(xxhash64(vec_id), {n_candidate_blocks}), {n_blocks * n_candidate_blocks - 1}, {n_candidate_blocks}))"
    n_partitions = min(n_blocks * n_candidate_blocks, get_shuffle_partitions(queries))
    left, right = (
        df.withColumn("tile", expr(tiles_expr))
        .repartition(n_partitions, "tile")
        .groupBy("tile")
        for df, tiles_expr in (
            (queries, query_tiles_expr),
            (candidates.table, candidate_tiles_expr),
        )
    )
    return left.cogroup(right).applyInArrow(
        process_tile, ", ".join(f"{name} long" for name in columns)
    )
