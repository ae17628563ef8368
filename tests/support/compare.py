"""Helpers to compare Spark results with expected rows as multisets, and to inspect and control query plans."""

import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from certifeed.operators import skew


def _normalize_value(cell):
    if isinstance(cell, float):
        return float(f"{cell:.9g}")
    if isinstance(cell, dict):
        return tuple(map(_normalize_value, cell.values()))
    return (
        tuple(map(_normalize_value, cell)) if isinstance(cell, (list, tuple)) else cell
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows and their nested values as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_rows(result: DataFrame | pa.Table, expected_rows: Iterable) -> None:
    actual = Counter(collect_rows(result))
    expected = Counter(map(_normalize_value, expected_rows))
    unexpected = sorted((actual - expected).elements(), key=repr)
    missing = sorted((expected - actual).elements(), key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


def _with_plan_capture(write_method):
    def wrapper(writer: DataFrameWriter, *args, **kwargs):
        if (plans := _plans.get()) is not None:
            plans.append(executed_plan(writer._df))
        return write_method(writer, *args, **kwargs)

    return wrapper


def capture_write_plans():
    """Patch `DataFrameWriter` so that `written_plans` can capture the writes made within this context."""
    patched_methods = {
        name: _with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    return patch.multiple(DataFrameWriter, **patched_methods)


@contextmanager
def written_plans():
    """Yield a list that collects the physical plan of every table written in the block, including intermediate ones."""
    token = _plans.set([])
    try:
        yield _plans.get()
    finally:
        _plans.reset(token)


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, job_group)
    try:
        yield job_ids
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def treated_as_large(spark):
    """Simulate large tables: disable auto-broadcast joins and partition coalescing, and lower the hot-key threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch.object(skew, "HOT_KEY_ROWS", 5):
        yield
