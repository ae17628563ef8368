"""Data quality checks for primary keys, foreign keys and row counts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from certifeed.operators.columns import union_all
from certifeed.operators.skew import skew_join


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key that is duplicated or contains a null, with its `problem` and `row_count`.

    `extra_aggs` are additional aggregations over the violating rows.
    """
    has_null = reduce(or_, (col(key).isNull() for key in keys))
    violation_type = when(has_null, "null_key").when(col("row_count") > 1, "duplicate")
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts.withColumn("problem", violation_type).where(
        col("problem").isNotNull()
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent row."""
    return skew_join(
        child_df.where(col(key).isNotNull()),
        parent_df.select(key).distinct(),
        [key],
        "left_anti",
    )
