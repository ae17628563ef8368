"""Scan XML files and ZIP archives of any size, landed or on a file system, into the row format of `documents`.

A file within the split size is parsed by a single task. A larger one is parsed in parallel:

1. Unless it is already a plain file, it is spooled to the shared folder.
2. Its segments are pre-scanned in parallel to determine each part's ancestor elements.
3. Each part is parsed with those ancestors prepended. It yields the records that start in it, reading past
   its end to complete the last one.

Rows and rejections are the same either way, regardless of the part boundaries.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import IO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    struct,
    when,
)

from certifeed.filesystem import scratch_folder
from certifeed.operators.columns import union_all
from certifeed.sources.archives import OK
from certifeed.sources.documents import (
    ILL_FORMED,
    NO_RECORDS,
    XmlRecordSplitter,
    cut_whole_archives,
    cut_whole_files,
    is_record,
)
from certifeed.sources.files import (
    Segment,
    flat_map_files,
    list_files,
    segment_bytes,
    create_segments_df,
    estimate_num_partitions,
)
from certifeed.sources.spool import spool_archives, spool_files
from certifeed.sources.xml_cuts import split_documents
from certifeed.workspace import (
    materialize,
    materialize_with_metrics,
    get_working_folder,
)

# Approximate compression ratio of an export. Only used to decide whether an archive is worth parsing in parallel.
_COMPRESSION_RATIO = 16
_PART_SCHEMA = (
    "part bigint, fault_at bigint, has_version boolean, feed_version string, record_count bigint, "
    "record_no bigint, xml string"
)


def part_rows(
    stream: IO[bytes],
    start: int,
    end: int | None,
    prolog: int,
    ancestors: bytes,
    any_depth: bool,
) -> Iterator[tuple]:
    """Yield a part's records, numbered from 1, followed by its summary row."""
    splitter = XmlRecordSplitter(any_depth)
    for record in splitter.records_of_part(stream, start, end, prolog, ancestors):
        yield start, None, None, None, None, *record
    yield start, splitter.fault_at, splitter.has_version, splitter.version, splitter.count, None, None


def aggregate_part_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the part summaries into one row per document."""
    is_well_formed = count("fault_at") == 0
    record_count = F.sum("record_count")
    return summaries.groupBy(*keys).agg(
        when(~is_well_formed, ILL_FORMED)
        .when(record_count > 0, OK)
        .otherwise(NO_RECORDS)
        .alias("status"),
        when(
            is_well_formed, min_by("feed_version", struct(~col("has_version"), "part"))
        ).alias("feed_version"),
        when(is_well_formed, record_count).alias("record_count"),
    )


def _scan_in_parts(members: DataFrame, any_depth: bool) -> DataFrame:
    """Parse each `source` document of `size` bytes in parallel. Rows without a `source` pass through as document rows."""
    members, metrics = materialize_with_metrics(
        members, size=expr("coalesce(sum(size), 0)")
    )
    documents = members.where("source IS NOT NULL").drop("status")
    spark = members.sparkSession
    keys = documents.drop("size").columns
    split_size = segment_bytes(spark, metrics["size"])
    num_partitions = estimate_num_partitions(spark, metrics["size"])
    parts = documents.drop("size").join(
        split_documents(documents, split_size, num_partitions), "source"
    )
    partitioned_parts = parts.repartitionByRange(
        num_partitions, "file_id", "source", "start"
    )
    parse_part = partial(part_rows, any_depth=any_depth)
    rows = materialize(
        flat_map_files(
            partitioned_parts,
            parse_part,
            _PART_SCHEMA,
            "start",
            "end",
            "prolog",
            "ancestors",
        )
    )

    summaries = rows.where(~is_record())
    document_window = Window.partitionBy("file_id", "source")
    offsets = summaries.select(
        "file_id",
        "source",
        "part",
        (
            F.sum("record_count").over(document_window.orderBy("part"))
            - col("record_count")
        ).alias("before"),
        F.min("fault_at").over(document_window).alias("first_fault"),
    ).where("first_fault IS NULL OR part <= first_fault")
    # Safe to broadcast: with one summary per task, this is no larger than Spark's own list of splits.
    records = rows.where(is_record()).join(
        broadcast(offsets), ["file_id", "source", "part"]
    )
    numbered_records = records.select(
        *keys, expr("before + record_no AS record_no"), "xml"
    )
    return union_all(
        [
            numbered_records,
            aggregate_part_summaries(summaries, keys),
            members.where("source IS NULL"),
        ]
    )


def _scan(
    files: DataFrame,
    compression_ratio: int,
    scan_whole_files: Callable[[DataFrame], DataFrame],
    spool: Callable[[DataFrame, str], DataFrame] | None,
    any_depth: bool,
) -> DataFrame:
    spark = files.sparkSession
    size = (length("content") if "content" in files.columns else col("size")).cast(
        "bigint"
    ) * compression_ratio
    total_size, max_size = files.agg(F.sum(size), F.max(size)).first()
    split_size = segment_bytes(spark, total_size or 0)
    if (max_size or 0) <= split_size:
        return scan_whole_files(files.drop("size"))
    small_file_rows = scan_whole_files(
        files.where(size.isNull() | (size <= split_size)).drop("size")
    )
    large_files = files.where(size > split_size)
    with scratch_folder(spark, get_working_folder(spark)) as folder:
        in_place_columns = {"member_no": lit(0), "source": col("path")}
        large_file_rows = _scan_in_parts(
            (
                spool(large_files.drop("size"), folder)
                if spool
                else large_files.withColumns(in_place_columns)
            ),
            any_depth,
        )
    return small_file_rows.union(large_file_rows.select(*small_file_rows.columns))


def scan_xml_files(files: DataFrame, any_depth: bool = True) -> DataFrame:
    """Split plain XML files into records, matched either at any depth or only as children of the root.

    Each file must have either `content`, or a `path` and a `size`.
    """
    spool = spool_files if "content" in files.columns else None
    return _scan(
        files, 1, partial(cut_whole_files, any_depth=any_depth), spool, any_depth
    )


def scan_xml_archives(
    archives: DataFrame, any_depth: bool = True, first_only: bool = True
) -> DataFrame:
    """Split the first XML member of each archive, or all of them, into records like `scan_xml_files`."""
    scan_whole_files = partial(
        cut_whole_archives, any_depth=any_depth, first_only=first_only
    )
    return _scan(
        archives,
        _COMPRESSION_RATIO,
        scan_whole_files,
        partial(spool_archives, first_only=first_only),
        any_depth,
    )


def scan_listed_files(
    spark: SparkSession,
    listed: Sequence[Segment],
    any_depth: bool = True,
    first_only: bool = True,
) -> DataFrame:
    """Split already listed files into records. '.zip' files are read as archives."""
    scans = []
    for is_archive in sorted({file.path.endswith(".zip") for file in listed}) or [
        False
    ]:
        matching_files = [
            file for file in listed if file.path.endswith(".zip") == is_archive
        ]
        files = create_segments_df(spark, matching_files).selectExpr(
            "file_id", "path", "end AS size"
        )
        scan = (
            partial(scan_xml_archives, first_only=first_only)
            if is_archive
            else scan_xml_files
        )
        scans.append(scan(files, any_depth))
    return union_all(scans)


def scan_xml_records(
    spark: SparkSession,
    paths: Sequence[str],
    any_depth: bool = True,
    first_only: bool = True,
) -> DataFrame:
    """Split the files at `paths` into records, numbering the files in input order. '.zip' files are read as archives."""
    return scan_listed_files(spark, list_files(spark, paths), any_depth, first_only)
