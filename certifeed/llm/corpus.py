"""Shared helpers for corpus operators: deduplicating by id, mapping over texts, and joining results back."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    max_by,
    struct,
    to_json,
)

from certifeed.llm.batches import SLICE_BYTES, release_memory, slice_text_batches
from certifeed.operators.skew import get_shuffle_partitions, spread
from certifeed.workspace import materialize_with_metrics

# A join side is broadcast only if its measured in-memory size is within this threshold.
BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD = 64
# Sending a batch to Python keeps several copies of it in memory, all outside the executor's heap.
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and deduplicate the rest, keeping the row with the greatest `order_by` per key.

    The key column is checked first, to avoid shuffling the texts when there are no duplicates.
    """
    valid_rows = rows.where(col(key).isNotNull())
    if not valid_rows.groupBy(key).count().where("count > 1").count():
        return valid_rows
    row_struct = struct("*")
    return (
        valid_rows.groupBy(key)
        .agg(max_by(row_struct, struct(order_by, to_json(row_struct))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, replacing null texts with the empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def map_texts(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to Arrow batches of about `limit` bytes of text, split at row boundaries."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(batch_fn, slice_text_batches(batches, limit))
        release_memory()

    return spread(texts, "doc_id").mapInArrow(map_partition, schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit batches sent to Python to about `ARROW_BATCH_BYTES`, unless the session sets its own limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None):
        yield
        return
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)


def materialize_join_side(
    rows: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize the narrow side of a join, and add a broadcast hint if it is small enough.

    Above `BROADCAST_BYTES` both sides are shuffled. The materialized table is then a direct input of the
    join, which lets adaptive query execution split skewed partitions. A shuffle hash join avoids sorting the
    other side but can't spill, so it is hinted only if the average partition size is within the same threshold.
    """
    table, metrics = materialize_with_metrics(
        rows, size=F.sum(lit(_ROW_OVERHEAD) + payload_bytes)
    )
    if (size_bytes := metrics["size"] or 0) <= BROADCAST_BYTES:
        return broadcast(table)
    return (
        table.hint("shuffle_hash")
        if size_bytes <= BROADCAST_BYTES * get_shuffle_partitions(table)
        else table
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose `doc_id` is in `excluded`, preserving all columns and their order."""
    join_key = make_temp_column_name()
    excluded_ids = materialize_join_side(excluded.select(col("doc_id").alias(join_key)))
    return docs.join(excluded_ids, col("doc_id") == col(join_key), "left_anti")


def make_temp_column_name() -> str:
    """Return a unique column name that won't collide with any input column."""
    return f"spare_{uuid.uuid4().hex}"


def join_annotation(
    docs: DataFrame, annotations: DataFrame, column: str, payload_bytes: Column
) -> tuple[DataFrame, str]:
    """Left join `column` from `annotations` on `doc_id` under a temporary name. Return the result and that name."""
    join_key = make_temp_column_name()
    temp_col = make_temp_column_name()
    lookup_df = materialize_join_side(
        annotations.select("doc_id", column), payload_bytes
    ).toDF(join_key, temp_col)
    return (
        docs.join(lookup_df, col("doc_id") == col(join_key), "left").drop(join_key),
        temp_col,
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text wherever `text` is not null, also updating the integer column `n_chars` if present."""
    temp_col = make_temp_column_name()
    updates = {"text": coalesce(temp_col, "text")}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = coalesce(length(temp_col), "n_chars")
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)
