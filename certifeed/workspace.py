"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several steps is written once and read back. Unlike a cache, the table survives
executor loss, lets each reader prune columns and gives the optimizer accurate size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from certifeed.filesystem import scratch_folder
from certifeed.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only a local session may leave it unset.

    In that case, a temporary directory is created and then removed on exit.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="certifeed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def get_working_folder(spark: SparkSession) -> str:
    """Return this application's current scratch directory within the shared directory."""
    return (
        _temporary_folder.get()
        or f"{get_shared_folder(spark)}/certifeed-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for scratch data."""
    return f"{get_working_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _use_working_folder(folder: str) -> Iterator[None]:
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Redirect all scratch data written in the block to a new directory, and remove it on exit.

    For data that must outlive the block, call `new_scratch_path` before entering it.
    """
    with scratch_folder(
        spark, get_working_folder(spark)
    ) as folder, _use_working_folder(folder):
        yield


@contextmanager
def passes(spark: SparkSession) -> Iterator[Callable[[], AbstractContextManager]]:
    """Yield a factory of per-iteration contexts. An iteration's scratch data is removed when the next one ends."""
    with ExitStack() as stack:

        @contextmanager
        def next_iteration() -> Iterator[None]:
            with stack.pop_all(), _use_working_folder(
                stack.enter_context(scratch_folder(spark, get_working_folder(spark)))
            ):
                yield

        yield next_iteration


def _write_and_reload(
    rows: DataFrame, path: str, split_by: str | None = None
) -> DataFrame:
    # Dictionary encoding costs more than it saves on a table that is read only a few times.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, partitionBy=split_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `rows` to Parquet, optionally partitioned by `split_by`, and read them back to truncate lineage."""
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, "table"), split_by
    )


def tidily(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate scratch data."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "table")
        with temporary_tables(rows.sparkSession):
            return _write_and_reload(operator(rows, *args, **kwargs), path)

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates during the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *aggregates))
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them during the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized_df, metrics["count"]


@contextmanager
def bucketed_table(
    spark: SparkSession, *keys: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends to a scratch table and returns it, bucketed by `keys` for shuffle-free joins."""
    table_name = f"certifeed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_folder(spark, get_working_folder(spark)) as folder:

        def append_rows(rows: DataFrame) -> DataFrame:
            writer = rows.repartition(num_buckets, *keys).write.bucketBy(
                num_buckets, *keys
            )
            writer.saveAsTable(table_name, format="parquet", mode="append", path=folder)
            return spark.table(table_name)

        try:
            yield append_rows
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
