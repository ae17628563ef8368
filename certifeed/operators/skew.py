"""Skew mitigation for tables in which one key or one file holds much of the data."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from certifeed.workspace import materialize

# A join key with more rows than this is split across several tasks.
HOT_KEY_ROWS = 20_000

_SCAN_NODES = {"LogicalRelation", "LocalRelation", "Project", "Filter", "Union"}


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _will_be_broadcast(table: DataFrame) -> bool:
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_full_parallelism(scan: DataFrame, share: float = 1) -> bool:
    """Return whether the selected fraction (`share`) of a scan is large enough for one full file split per core."""
    spark = scan.sparkSession
    min_bytes = (
        spark.sparkContext.defaultParallelism * spark._jconf.filesMaxPartitionBytes()
    )
    return share * estimate_size_bytes(scan) >= min_bytes


def repartition_across_cores(table: DataFrame, key: str) -> DataFrame:
    # Hash the key, or Spark would optimize this away as redundant after an earlier shuffle on the same key.
    return table.repartition(
        table.sparkSession.sparkContext.defaultParallelism, xxhash64(key)
    )


def spread(scan: DataFrame, key: str, share: float = 1) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled.

    XML compresses so well that a single file split can take minutes to parse.
    """
    return (
        scan
        if has_full_parallelism(scan, share)
        else repartition_across_cores(scan, key)
    )


def get_shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_unless_scan(table: DataFrame) -> DataFrame:
    """Materialize a table unless it is a simple scan, so that inspecting it before use doesn't compute it twice."""
    nodes = [table._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        if node.nodeName() not in _SCAN_NODES:
            return materialize(table)
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return table


def _collect_hot_keys(key_counts: DataFrame) -> pa.Table:
    """Collect the keys with too many `rows` for one task, along with the number of salt values (`pieces`) for each.

    The result is capped at the shuffle partition count. No more keys than that can exceed the average
    partition size, so none of those is missed.
    """
    num_partitions = get_shuffle_partitions(key_counts)
    num_salts = least(ceil(col("rows") / HOT_KEY_ROWS), lit(num_partitions))
    hot_keys = key_counts.where(col("rows") > HOT_KEY_ROWS).withColumn(
        "pieces", num_salts
    )
    return hot_keys.orderBy(desc("rows")).limit(num_partitions).toArrow()


def _salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: pa.Table,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row of `skewed`, and copy each hot-key row of `replicated` to all its key's salts.

    The salt is a hash of the row, so it is deterministic across task retries.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        lookup = df.sparkSession.createDataFrame(
            hot_keys.select(["key", "pieces"])
        ).toDF("_hot_key", "_pieces")
        return df.join(broadcast(lookup), xxhash64(*keys) == col("_hot_key"), "left")

    num_salts = coalesce("_pieces", lit(1))
    return (
        with_salt_count(skewed).select(
            *skewed.columns, pmod(xxhash64(*skewed.columns), num_salts).alias(name)
        ),
        with_salt_count(replicated).select(
            *replicated.columns, explode(sequence(lit(0), num_salts - 1)).alias(name)
        ),
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named key columns (inner, left, semi or anti). With `null_safe`, null matches null."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def skew_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed table (`many`) to a table with few rows per key (`few`).

    If `few` is small, Spark broadcasts it and skew is harmless. Otherwise the hot keys of `many` are
    detected first: their rows are salted, and only their matches in `few` are replicated for each salt.
    Adaptive query execution alone is not enough, as it can't split a join whose other side is an aggregate.

    Identical rows get the same salt, so deduplicate first or keep a column that distinguishes them.
    """
    if _will_be_broadcast(few):
        return join_on(many, few, keys, how, null_safe)
    many = materialize_unless_scan(many)
    hot_keys = _collect_hot_keys(
        many.groupBy(xxhash64(*keys).alias("key")).agg(count("*").alias("rows"))
    )
    if not hot_keys:
        return join_on(many, few, keys, how, null_safe)
    return join_on(
        *_salt(many, few, keys, hot_keys, "_salt"), [*keys, "_salt"], how, null_safe
    ).drop("_salt")


def skew_join_both(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join in which either side may be skewed.

    Hot keys are detected by output row count, the product of the key's counts on both sides. That can be large
    even if both tables are small, so it is always checked. Each hot key is salted on its larger side.
    """
    left, right, key_hash = (
        materialize_unless_scan(left),
        materialize_unless_scan(right),
        xxhash64(*keys).alias("key"),
    )
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    counts = tagged_keys.groupBy("key").agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )
    hot_keys = _collect_hot_keys(
        counts.selectExpr(
            "key", "double(lefts) * rights AS rows", "lefts >= rights AS split_left"
        )
    )
    salt_cols = []
    if left_hot_keys := hot_keys.filter(pc.field("split_left")):
        salt_cols.append("_left_salt")
        left, right = _salt(left, right, keys, left_hot_keys, salt_cols[-1])
    if right_hot_keys := hot_keys.filter(~pc.field("split_left")):
        salt_cols.append("_right_salt")
        right, left = _salt(right, left, keys, right_hot_keys, salt_cols[-1])
    if salt_cols:
        # Repartition explicitly: Spark sizes tasks by their input and would coalesce the salted partitions again.
        left, right = (
            df.repartition(get_shuffle_partitions(df), *keys, *salt_cols)
            for df in (left, right)
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
