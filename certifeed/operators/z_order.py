"""Multi-column clustering along a Z-order curve (Morton, 1966).

Each key is mapped to its quantile rank, and the bits of the ranks are interleaved. Consecutive rows in
that order span a narrow range of every key, so Parquet statistics let a filter on any one key skip
most row groups: with two keys and n row groups, a lookup reads about sqrt(n) of them.

Ranks are computed by binary search, with one projection per bit. Unlike a loop in a higher-order
function, these are compiled with the scan by whole-stage codegen. They must stay short: all of them become one
method, and the JVM interprets methods over 8,000 bytes instead of JIT-compiling them, which is many times slower.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

MAX_RANK_BITS = 10
# Approximate sample size for the quantiles. They affect only the data layout, never query results.
SAMPLE_ROWS = 8 << MAX_RANK_BITS


def _sql_array_literal(items: list, element_type: str) -> str:
    # A binary literal needs no escaping, and one literal is parsed far faster than hundreds.
    return f"from_json(string(X'{json.dumps(items).encode().hex()}'), 'array<{element_type}>')"


def _quantile_midpoints_sql(sorted_sample: Sequence[str], num_bins: int) -> str:
    """Split a sorted sample into `num_bins` equal-frequency bins and return their middle values as a SQL array literal."""
    return _sql_array_literal(
        [
            sorted_sample[len(sorted_sample) * (2 * i + 1) // (2 * num_bins)]
            for i in range(num_bins)
        ],
        "string",
    )


def _next_rank_bit_sql(key: str, sorted_sample: Sequence[str], known_bits: int) -> str:
    """Build the SQL that appends the next bit to a key's rank. Value and rank are non-null, so codegen omits null checks."""
    rank = f"`_{key}_{known_bits}`" if known_bits else "0"
    in_upper_half = f"{_quantile_midpoints_sql(sorted_sample, 1 << known_bits)}[{rank}] <= `_{key}_text`"
    return f"2 * {rank} + if({in_upper_half}, 1, 0) AS `_{key}_{known_bits + 1}`"


def _bit_interleave_lookup_sql(rank_bits: int, stride: int, shift: int) -> str:
    """Return a SQL array literal that maps each rank to its bits spaced `stride` apart, starting at bit `shift`."""
    lookup = [
        sum((rank >> bit & 1) << (bit * stride + shift) for bit in range(rank_bits))
        for rank in range(1 << rank_bits)
    ]
    return _sql_array_literal(lookup, "bigint")


def with_z_order(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add each row's Z-order value over the string columns `keys`. Computing the quantiles reads the table twice.

    Using ranks rather than raw bits distributes rows evenly along the curve, even if values share a prefix. There
    are about as many Z-values as rows, capped at `MAX_RANK_BITS` bits per key. Nulls rank as empty strings.
    """
    row_count = max(df.count(), 1)
    rank_bits = min(max(row_count.bit_length() // len(keys), 1), MAX_RANK_BITS)
    sample = (
        df.select(*keys).sample(min(SAMPLE_ROWS / row_count, 1.0), seed=0).toArrow()
    )
    sorted_samples = {
        key: sorted(value or "" for value in sample[key].to_pylist()) or [""]
        for key in keys
    }
    ranked = df.selectExpr(
        "*", *[f"coalesce(`{key}`, '') AS `_{key}_text`" for key in keys]
    )
    for known_bits in range(rank_bits):
        ranked = ranked.selectExpr(
            "*",
            *[_next_rank_bit_sql(key, sorted_samples[key], known_bits) for key in keys],
        )
    interleave_exprs = (
        f"{_bit_interleave_lookup_sql(rank_bits, len(keys), shift)}[`_{key}_{rank_bits}`]"
        for shift, key in enumerate(reversed(keys))
    )
    return ranked.selectExpr(
        *[f"`{column}`" for column in df.columns],
        f"{' | '.join(interleave_exprs)} AS `{output_col}`",
    )
