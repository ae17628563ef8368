"""Store tables that are hash-bucketed by key, with one directory per bucket.

A merge exposes these directories to Spark as a bucketed table, so the join shuffles only the incoming
rows. Buckets that no incoming key hashes to are neither read nor written: the next version references
their existing directories. Deletes and key lookups prune buckets in the same way. Any other reader can
treat the directories as plain Parquet.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from certifeed.filesystem import Location, scratch_folder
from certifeed.operators.merge import ACTION, KEEP
from certifeed.operators.skew import estimate_size_bytes, materialize_unless_scan
from certifeed.sinks.store import Draft, Version, read_folders
from certifeed.workspace import get_working_folder

BUCKET_BYTES = 32 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
# Rebucket a table once its target bucket count reaches this multiple of its current count.
_REBUCKET_FACTOR = 8


class BucketLayout(NamedTuple):
    """A table's bucket count (0 if unbucketed) and the directories of its non-empty buckets."""

    count: int
    folders: dict[int, str]


def get_bucket_layout(version: Version, name: str, key: str) -> BucketLayout:
    """Infer a table's bucket layout from its directory names."""
    matches = [
        re.fullmatch(rf"(?s).*\.by-{key}-(\d+)/bucket=(\d+)", path)
        for path in version.paths(name)
    ]
    if not matches or not all(matches):
        return BucketLayout(0, {})
    return BucketLayout(
        int(matches[0][1]), {int(match[2]): match[0] for match in matches}
    )


def _choose_bucket_count(size: int) -> int:
    return min(max(1 << (size // BUCKET_BYTES).bit_length(), MIN_BUCKETS), MAX_BUCKETS)


def _bucket_id(key: str, count: int) -> Column:
    """Return the bucket ID Spark assigns to a key in both bucketed tables and hash shuffles."""
    return pmod(F.hash(key), lit(count)).alias("bucket")


def _split_buckets_by_keys(
    keys: DataFrame, key: str, buckets: BucketLayout
) -> tuple[dict[int, str], dict[int, str]]:
    """Split the bucket directories into those that `keys` hash to and the rest."""
    bucket_ids = {
        bucket
        for (bucket,) in keys.select(_bucket_id(key, buckets.count))
        .distinct()
        .collect()
    }
    remaining = dict(buckets.folders)
    return {
        bucket: remaining.pop(bucket)
        for bucket in sorted(bucket_ids & remaining.keys())
    }, remaining


def read_matching_buckets(
    version: Version, name: str, key: str, keys: DataFrame
) -> DataFrame:
    """Read only the buckets that may contain a `key` value from `keys`, or the whole table if unbucketed."""
    if not (buckets := get_bucket_layout(version, name, key)).count:
        return version.table(name)
    matched, _ = _split_buckets_by_keys(keys, key, buckets)
    return read_folders(version.spark, version.schema(name), list(matched.values()))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"certifeed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _location(path: str) -> str:
    return "LOCATION '{}'".format(re.sub(r"(['\\])", r"\\\1", path))


@contextmanager
def _open_bucketed_table(
    spark: SparkSession, schema: StructType, key: str, buckets: BucketLayout
) -> Iterator[DataFrame]:
    with scratch_folder(
        spark, get_working_folder(spark)
    ) as root, _temporary_table_name(spark) as name:
        layout_ddl = f"PARTITIONED BY (bucket int) CLUSTERED BY ({key}) INTO {buckets.count} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {layout_ddl} {_location(root)}"
        )
        if partitions := [
            f"PARTITION (bucket = {bucket}) {_location(path)}"
            for bucket, path in buckets.folders.items()
        ]:
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")
        yield spark.table(name).drop("bucket")


def _write_buckets(
    draft: Draft,
    name: str,
    key: str,
    count: int,
    rows: DataFrame,
    kept: Mapping[int, str],
) -> list[str]:
    """Write `rows` to new buckets without a shuffle, stage them with the `kept` buckets, and return the new paths."""
    output_dir = draft.folder(f"{name}.by-{key}-{count}")
    writer = (
        rows.select("*", _bucket_id(key, count))
        .write.partitionBy("bucket")
        .bucketBy(count, key)
        .sortBy(key)
    )
    with _temporary_table_name(draft.spark) as temp_table:
        writer.saveAsTable(temp_table, format="parquet", path=output_dir)
    new_paths = [
        f"{output_dir}/{child}"
        for child in Location(draft.spark, output_dir).children()
        if child.startswith("bucket=")
    ]
    draft.register(name, [*kept.values(), *new_paths], rows.drop(ACTION).schema)
    return new_paths


def replace_in_buckets(draft: Draft, name: str, key: str, rows: DataFrame) -> None:
    """Stage `rows` as a full replacement, choosing the bucket count from the table's current size."""
    num_buckets = _choose_bucket_count(estimate_size_bytes(draft.table(name)))
    _write_buckets(
        draft, name, key, num_buckets, rows.repartition(num_buckets, key), kept={}
    )


def rewrite_near(
    draft: Draft,
    name: str,
    key: str,
    keys: DataFrame,
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Stage a rewrite of only the buckets matching `keys`. `change` must not alter keys or rows with other keys."""
    if not (buckets := get_bucket_layout(draft, name, key)).count:
        replace_in_buckets(draft, name, key, change(draft.table(name)))
        return
    matched, unchanged = _split_buckets_by_keys(keys, key, buckets)
    updated_df = change(
        read_folders(draft.spark, draft.schema(name), list(matched.values()))
    )
    _write_buckets(
        draft,
        name,
        key,
        buckets.count,
        updated_df.repartition(buckets.count, key),
        unchanged,
    )


def merge_in_buckets(
    draft: Draft,
    name: str,
    key: str,
    source: DataFrame,
    merge_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Stage the result of a merge on the primary `key` and return the change set for the whole table.

    `merge_fn` takes the target rows, the source and the number of `buckets`, and must not delete rows. A
    table that is unbucketed or has outgrown its bucket count is rebucketed with a one-time shuffle.
    """
    spark = draft.spark
    schema = draft.schema(name)
    source = materialize_unless_scan(source)
    desired_buckets = _choose_bucket_count(
        max(estimate_size_bytes(draft.table(name)), estimate_size_bytes(source))
    )
    num_buckets, bucket_paths = (
        get_bucket_layout(draft, name, key)
        if draft.paths(name)
        else (desired_buckets, {})
    )
    if desired_buckets < _REBUCKET_FACTOR * num_buckets:
        matched, unchanged = _split_buckets_by_keys(
            source, key, BucketLayout(num_buckets, bucket_paths)
        )
        target_context = _open_bucketed_table(
            spark, schema, key, BucketLayout(num_buckets, matched)
        )
    else:
        num_buckets = desired_buckets
        unchanged = {}
        target_context = nullcontext(
            draft.table(name).repartition(desired_buckets, key)
        )
    with target_context as target_df:
        changes_df = merge_fn(target_df, source, buckets=num_buckets)
        written_df = read_folders(
            spark,
            changes_df.schema,
            _write_buckets(draft, name, key, num_buckets, changes_df, unchanged),
        )
    return written_df.union(
        read_folders(spark, schema, list(unchanged.values())).withColumn(
            ACTION, lit(KEEP)
        )
    )
