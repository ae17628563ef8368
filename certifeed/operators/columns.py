"""Operators that reshape a DataFrame without a shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, posexplode_outer
from pyspark.sql.types import StructField, StructType


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def add_missing_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add any missing `fields` as null columns. This operation is idempotent."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in fields
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def conform_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then `columns` in order as strings. Any of `columns` without an exact name match is null."""
    existing_cols = set(df.columns)
    return df.select(
        *keep,
        *[
            (col(name) if name in existing_cols else lit(None))
            .cast("string")
            .alias(name)
            for name in columns
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(feeds: Sequence[DataFrame], position_col: str = "feed_no") -> DataFrame:
    """Union feeds and record their 1-based order in `position_col`, since later records take precedence."""
    return union_all(
        feed.withColumn(position_col, lit(feed_no))
        for feed_no, feed in enumerate(feeds, start=1)
    )


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so that Spark can't inline it into downstream filters and lambdas."""
    return explode(array(expression))


def explode_entries(
    df: DataFrame, array_col: Column | str, *keep: Column | str
) -> DataFrame:
    """Explode an array into one row per element, with the `keep` columns, a 1-based `entry_no` and the `entry`.

    Using `posexplode_outer` plus a filter stops Spark from inferring a size predicate, which would
    evaluate a computed array two more times.
    """
    exploded_df = df.select(
        *keep, posexplode_outer(array_col).alias("entry_no", "entry")
    )
    return exploded_df.where(col("entry_no").isNotNull()).withColumn(
        "entry_no", col("entry_no") + 1
    )
