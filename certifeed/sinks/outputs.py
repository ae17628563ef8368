"""Writers for plain Parquet tables. Existing directories are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from certifeed.workspace import new_scratch_path


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str] = (), split_by: Sequence[str] = ()
) -> None:
    """Write a new table, partitioned by the `split_by` columns.

    With `keys`, each file holds one sorted key range, so a filter on the first key can skip nearly
    all row groups and pages using their statistics. Make the last key a unique column to spread a
    skewed value across several files.
    """
    if keys:
        df = df.repartitionByRange(*keys).sortWithinPartitions(*split_by, *keys)
    df.write.parquet(path, partitionBy=list(split_by) or None)


def write_output(
    df: DataFrame, path: str | None = None, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's output to `path` (a new scratch directory by default) and read it back."""
    path = path or new_scratch_path(df.sparkSession, "output")
    write_clustered(df, path, cluster_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
