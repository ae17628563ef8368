"""Deduplication and top-N selection by key.

Every operator here performs a map-side reduction first, so even a heavily skewed key shuffles
only a few rows per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def _dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduped_df.select(*keys, "_row.*")


def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by `order`, including its null values. Key columns come first in the output."""
    return _dedupe(df, keys, order, min_by)


def dedupe_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by `order`, including its null values. Key columns come first in the output."""
    return _dedupe(df, keys, order, max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first `n` rows per key by `order`, adding their 1-based row number as `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)
