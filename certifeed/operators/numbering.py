"""Global row numbers and running totals, without moving the table into a single partition.

The rows are range-partitioned and materialized, so their positions are stable across retries. Each
partition is then processed independently and offset by the total of the preceding partitions. Only
one value per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from certifeed.operators.skew import skew_join
from certifeed.workspace import materialize

# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": row_index})
    )


def _compute_partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    if len(partitioned.inputFiles()) <= 1:
        return lit(0)
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return expr(
        "array({})[_range]".format(", ".join(f"{offset}L" for offset in offsets))
    )


def assign_surrogate_id(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive ids, assigned in `order` and beginning at `start`."""
    partitioned = _partition_by_range(df, order)
    row_number = (
        _compute_partition_offset(partitioned, count("*")) + col("_place") + start
    )
    return partitioned.select(row_number.alias(output_col), *df.columns)


def add_running_total(
    df: DataFrame, order: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the non-null integer column `value_col`, including the current row."""
    partitioned = _partition_by_range(df, order)
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = _compute_partition_offset(partitioned, F.sum(value_col)) + F.sum(
        value_col
    ).over(window)
    return partitioned.select(*df.columns, running_total.alias(output_col))


def add_row_number_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number within each key (`place`) and the key's row count (`group_size`).

    Unlike a window function, this distributes a very large group across tasks.
    """
    numbered = assign_surrogate_id(df, [*keys, *order], "_number")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_number").alias("_first"), count("*").alias("group_size")
    )
    row_number = col("_number") - col("_first") + 1
    return skew_join(numbered, group_stats, keys, null_safe=True).select(
        *df.columns, row_number.alias("place"), "group_size"
    )
