"""Jaccard similarity joins that generate candidate pairs and then compute their exact similarity."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from certifeed.operators.numbering import add_row_number_per_key
from certifeed.operators.skew import skew_join, skew_join_both, spread
from certifeed.session import run_concurrently
from certifeed.workspace import materialize

# Texts with similarity s share an LSH band with probability 1 - (1 - s^7)^24: over 99.6% at 0.8, 0.5% at 0.3.
NUM_BANDS = 24
HASHES_PER_BAND = 7


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams (three consecutive code points) of a text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))


def _minhash_bands(hashed_sets: pa.Array) -> pa.Array:
    """Compute `NUM_BANDS` MinHash band keys for each list of 64-bit hashes. The lists must be non-empty."""
    hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
    offsets = hashed_sets.offsets.to_numpy()
    # Multiplying by an odd number permutes the 64-bit integers.
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(NUM_BANDS, HASHES_PER_BAND), dtype=np.uint64
        )
        * 2
        + 1
    )
    band_keys = np.zeros((len(hashed_sets), NUM_BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        band_keys[:, band] += np.minimum.reduceat(
            hashes * multiplier, offsets[:-1] - offsets[0]
        )
    return pa.ListArray.from_arrays(
        np.arange(len(band_keys) + 1) * NUM_BANDS, band_keys.view(np.int64).ravel()
    )


def _with_minhash_bands(texts: DataFrame) -> DataFrame:
    """Return each distinct `text` that has at least one trigram, with its MinHash `bands`."""
    distinct_texts = spread(
        texts.toDF("text").where(length("text") >= 3).distinct(), "text"
    )
    trigram_hashes = transform(trigrams("text"), lambda trigram: xxhash64(trigram))
    return materialize(
        distinct_texts.withColumn(
            "bands", arrow_udf(_minhash_bands, ArrayType(LongType()))(trigram_hashes)
        )
    )


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find text pairs from two single-column tables whose trigram Jaccard similarity is at least `threshold`.

    Returns `left_text`, `right_text` and their exact `similarity`. Identical texts always match, and others
    with the probability documented at `NUM_BANDS`. Texts are deduplicated first, so duplicates add no comparisons.
    """
    left_bands, right_bands = run_concurrently(
        left.sparkSession,
        lambda: _with_minhash_bands(left),
        lambda: _with_minhash_bands(right),
    )
    candidates = skew_join_both(
        left_bands.selectExpr("text AS left_text", "explode(bands) AS band"),
        right_bands.selectExpr("text AS right_text", "explode(bands) AS band"),
        ["band"],
    )
    pairs = candidates.select("left_text", "right_text").distinct()
    trigram_sets = struct(
        trigrams("left_text").alias("a"), trigrams("right_text").alias("b")
    )
    overlap_sql = (
        "struct(size(array_intersect(a, b)) AS shared, size(a) + size(b) AS total)"
    )
    return (
        pairs.select("*", inline(array(trigram_sets)))
        .selectExpr("left_text", "right_text", f"inline(array({overlap_sql}))")
        .where(_meets_jaccard_threshold(threshold))
        .selectExpr(
            "left_text", "right_text", "shared / (total - shared) AS similarity"
        )
    )


def _meets_jaccard_threshold(
    threshold: Fraction, shared: str = "shared", total: str = "total"
) -> Column:
    """Check the threshold in integer arithmetic, given the intersection size (`shared`) and sum of set sizes (`total`)."""
    return expr(
        f"({shared}) * {threshold.numerator + threshold.denominator}L >= ({total}) * {threshold.numerator}L"
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least `threshold`, given rows of `set_id` and `member`.

    Returns `set_a` < `set_b`, their intersection size (`shared`) and their `similarity`. There are no false negatives.

    With each set's members sorted by ascending frequency, two similar sets must have overlapping prefixes
    (the prefix and positional filters of Xiao, Wang, Lin and Yu, 2008), so very common members generate
    no candidates. Sets are never collected into arrays, so they can be any size.
    """
    memberships = materialize(members.select("set_id", "member").distinct())
    with_frequency = skew_join(
        memberships,
        memberships.groupBy("member").agg(count("*").alias("holders")),
        ["member"],
    )
    # A member unique to one set counts towards its size and positions, but can't be in an intersection.
    ranked = materialize(
        add_row_number_per_key(with_frequency, ["set_id"], ["holders", "member"])
        .where(f"holders > 1 AND group_size >= {min_size}")
        .selectExpr(
            "member", "set_id", "group_size AS size", "group_size - place + 1 AS rest"
        )
    )

    # `rest` is the suffix length including this member: an upper bound on the overlap if this is the first match.
    # In the best case, the smaller set of a pair matches a set of equal size, and the larger a set of size `rest`.
    small_prefixes = ranked.where(
        _meets_jaccard_threshold(threshold, shared="rest", total="2 * size")
    )
    large_prefixes = ranked.where(
        _meets_jaccard_threshold(threshold, shared="rest", total="size + rest")
    )
    small_prefixes = small_prefixes.toDF("member", "small", "small_size", "small_rest")
    large_prefixes = large_prefixes.toDF("member", "large", "large_size", "large_rest")
    candidates = materialize(
        skew_join_both(small_prefixes, large_prefixes, ["member"])
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .withColumn("total", col("small_size") + col("large_size"))
        .where(_meets_jaccard_threshold(threshold, "least(small_rest, large_rest)"))
        .select("small", "large", "total")
        .distinct()
    )

    candidate_members = skew_join_both(
        candidates, ranked.selectExpr("set_id AS small", "member"), ["small"]
    )
    shared_members = candidate_members.join(
        ranked.selectExpr("set_id AS large", "member"), ["large", "member"], "left_semi"
    )
    return (
        shared_members.groupBy("small", "large", "total")
        .agg(count("*").alias("shared"))
        .where(_meets_jaccard_threshold(threshold))
        .selectExpr(
            "least(small, large) AS set_a",
            "greatest(small, large) AS set_b",
            "shared",
            "shared / (total - shared) AS similarity",
        )
    )
