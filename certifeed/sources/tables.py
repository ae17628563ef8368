"""Read the tables of a data folder, stored either as `<name>.parquet` or in a store rooted at that folder."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from certifeed.filesystem import Location
from certifeed.operators.columns import add_missing_columns
from certifeed.operators.skew import has_full_parallelism, repartition_across_cores
from certifeed.registry.schema import SCHEMAS, STORE_TABLES
from certifeed.sinks.store import Store, Version
from certifeed.workspace import new_scratch_path


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a single store version, filling any missing schema columns with nulls."""
    published = Store(spark, data_dir).current()
    return [
        (
            add_missing_columns(published.table(name), SCHEMAS[name])
            if name in published
            else spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
        )
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def stream_files(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read a landing table, which may not exist yet, as a file stream. `options` are passed to the file source."""
    # A glob pattern lets the source monitor a single file as well as a folder.
    glob_pattern = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder)) + f"/{{{name}.parquet}}"
    )
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob_pattern)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a landing table like `stream_files`, repartitioning a small table's micro-batches across all cores."""
    stream = stream_files(spark, data_dir, name, **options)
    location = Location(spark, f"{data_dir}/{name}.parquet")
    is_large = location.exists() and has_full_parallelism(
        read_table(spark, data_dir, name)
    )
    return stream if is_large else repartition_across_cores(stream, stream.columns[0])


def discover_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = STORE_TABLES
) -> Version:
    """Return the folder's published tables, plus any of `names` stored there as plain Parquet."""
    draft = Store(spark, data_dir).begin()
    for name in names:
        if name not in draft and Location(spark, f"{data_dir}/{name}.parquet").exists():
            draft.adopt(name, f"{data_dir}/{name}.parquet")
    return draft


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder."""
    return Store(spark, new_scratch_path(spark, "store"))


def shallow_clone_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Store:
    """Shallow-clone the folder's store tables into a new store at `root`, or into a scratch store by default.

    Data files are immutable, so the clone can reference the source's files without copying any data.
    """
    source = discover_tables(spark, data_dir)
    clone = Store(spark, root) if root else create_scratch_store(spark)
    draft = clone.begin()
    for name in source.names():
        draft.share(name, source)
    draft.publish()
    return clone
