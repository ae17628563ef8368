"""A deterministic shuffle into shards with equal row counts, using only DataFrame functions.

Rows are indexed, and a keyed Feistel network permutes the indices. The network operates on a rectangular
domain of just over `n` values (Black and Rogaway, 2002). Cycle walking reapplies it to any out-of-range
index until the result is below `n`, which keeps the mapping bijective. Shard and slot then follow by
arithmetic: no sort by a random key is needed, and either can be computed from the row index alone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from certifeed.operators.columns import prevent_inlining
from certifeed.operators.numbering import assign_surrogate_id
from certifeed.workspace import materialize_with_count

FEISTEL_ROUNDS = 8


def permute_index(index: Column, n: int, seed: int) -> Column:
    """Apply a pseudorandom permutation, determined by `seed`, to the indices from 0 to `n - 1`."""
    height = math.isqrt(max(n, 1) - 1) + 1
    width = max(-(-n // height), 1)

    def apply_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, lit(width))
        right = value % width
        round_hash = pmod(
            xxhash64(lit(seed).cast("long"), round_number, right), lit(height)
        )
        return right * height + (left + round_hash) % height

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_round)

    def cycle_walk(value: Column) -> Column:
        # Cycle walking visits each out-of-range value at most once, so their count bounds the number of steps.
        steps = array_repeat(lit(True), height * width - n)
        in_range_value = aggregate(
            steps,
            value,
            lambda acc, _: when(acc < n, acc).otherwise(apply_feistel(acc)),
        )
        return when(value < n, value).otherwise(in_range_value)

    return transform(array(apply_feistel(index.cast("long"))), cycle_walk)[0]


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it. Shard row counts differ by at most one.

    Rows are indexed by `order`, nulls first, and then by a hash of all their values. Every row, including nulls
    and duplicates, therefore gets a unique position, and the result is independent of the input partitioning.
    Duplicate texts are shuffled like any others. All columns are preserved, except that existing `shard` and
    `slot` columns are overwritten. Empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    table, n = materialize_with_count(
        df.select(struct(*order).alias("key"), struct("*").alias("row"))
    )
    # The materialized row index only breaks ties between identical rows, so a range boundary can fall among them.
    with_tiebreakers = table.selectExpr(
        "*", "xxhash64(to_json(row)) AS digest", "_metadata.row_index AS copy"
    )
    numbered = assign_surrogate_id(
        with_tiebreakers, ["key", "digest", "copy"], "number", start=0
    )
    permuted = numbered.select(
        "row", prevent_inlining(permute_index(col("number"), n, seed)).alias("position")
    )
    shard = (col("position") % shards).cast("int")
    slot = expr(f"position div {shards}")
    return permuted.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(
    df: DataFrame,
    folder: str,
    shards: int,
    seed: int = 0,
    order: Sequence[str] = ("doc_id",),
) -> None:
    """Write the rows as Parquet under `shard=<n>`, each file holding a contiguous slot range in ascending order."""
    sharded = assign_shards(df, shards, seed, order).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
