"""Files as a DataFrame: `file_id` in load order, `path` and, for landed files, the bytes in `content`.

A file without `content` is streamed from its path by the task that needs it, so it can be of any size.
If it has a `source`, that is the path of the copy to read.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from certifeed.filesystem import Location, locate_in_task, qualify_paths
from certifeed.operators.skew import spread
from certifeed.sources.tables import read_table

CHUNK_BYTES = 1 << 20
# A task flushes its buffered rows to Spark at roughly this size, regardless of the file size.
BATCH_BYTES = 8 << 20
_CELL_BYTES = 16
# Up to this many files are looked up sequentially on the driver, which is faster than launching a job.
MAX_DRIVER_LOOKUP_FILES = 64


class Segment(NamedTuple):
    """A byte range of a file, from `start` (inclusive) to `end` (exclusive)."""

    file_id: int
    path: str
    start: int
    end: int


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _stat_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_infos = (
            file_system.get_file_info(path)
            for file_system, path in map(locate_in_task, batch["path"].to_pylist())
        )
        sizes = pa.array(
            [info.size if info.is_file else None for info in file_infos], pa.int64()
        )
        yield pa.record_batch({"place": batch["place"], "size": sizes})


def _get_file_sizes(spark: SparkSession, locations: Sequence[str]) -> list[int | None]:
    """Return each file's size in bytes, or None for a directory or missing file. Long lists are looked up on executors."""
    if len(locations) <= MAX_DRIVER_LOOKUP_FILES:
        return [Location(spark, location).file_size() for location in locations]
    paths_df = spark.createDataFrame(
        pa.table({"place": range(len(locations)), "path": locations})
    )
    return (
        paths_df.mapInArrow(_stat_file_batches, "place bigint, size bigint")
        .toArrow()
        .sort_by("place")["size"]
        .to_pylist()
    )


def find_files(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[Segment], list[str]]:
    """Return one segment per existing file, numbered in input order, and the paths that are not files."""
    locations = qualify_paths(spark, paths)
    files = []
    missing = []
    for path, location, size in zip(
        paths, locations, _get_file_sizes(spark, locations)
    ):
        if size is None:
            missing.append(path)
        else:
            files.append(Segment(len(files) + 1, location, 0, size))
    return files, missing


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[Segment]:
    """Return one segment per file like `find_files`, but raise `FileNotFoundError` if any is missing."""
    files, missing = find_files(spark, paths)
    if missing:
        raise FileNotFoundError(f"{missing[0]} is not a file")
    return files


def segment_bytes(spark: SparkSession, total: int) -> int:
    """Return the split size for `total` bytes: small enough to use all cores, and capped at Spark's own split size."""
    bytes_per_core = math.ceil(total / spark.sparkContext.defaultParallelism)
    return min(max(bytes_per_core, CHUNK_BYTES), spark._jconf.filesMaxPartitionBytes())


def estimate_num_partitions(spark: SparkSession, total: int) -> int:
    return max(
        math.ceil(total / spark._jconf.filesMaxPartitionBytes()),
        spark.sparkContext.defaultParallelism,
    )


def split_files(spark: SparkSession, files: Sequence[Segment]) -> list[Segment]:
    """Split files into segments no larger than the split size."""
    split_size = segment_bytes(spark, sum(file.end for file in files))
    return [
        file._replace(start=start, end=min(start + split_size, file.end))
        for file in files
        for start in range(0, max(file.end, 1), split_size)
    ]


def create_segments_df(
    spark: SparkSession, segments: Sequence[Segment], **columns: pa.Array
) -> DataFrame:
    """Create a DataFrame of segments and any extra `columns`, with a partition count based on their total size."""
    segment_type = pa.struct(
        {
            "file_id": pa.int64(),
            "path": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
    table = pa.table(
        {
            **dict(zip(Segment._fields, pa.array(segments, segment_type).flatten())),
            **columns,
        }
    )
    num_partitions = min(
        estimate_num_partitions(
            spark, sum(segment.end - segment.start for segment in segments)
        ),
        max(len(segments), 1),
    )
    indexed_df = spark.createDataFrame(
        table.append_column("task", pa.array(range(len(segments)), pa.int32()))
    )
    return indexed_df.repartitionById(num_partitions, "task").drop("task")


def chunks(stream: IO[bytes], length: float = math.inf) -> Iterator[bytes]:
    """Yield chunks from the stream's current position until EOF or until `length` bytes have been read."""
    while length > 0 and (chunk := stream.read(min(CHUNK_BYTES, length))):
        length -= len(chunk)
        yield chunk


def parent_dir(path: Column | str) -> Column:
    """Return the path before its last '/', or ''."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def route_files_by_name(path: Column, rules: Mapping[str, str]) -> Column:
    """Return the target of the first keyword in `rules` that the path contains, or null if none matches."""
    return coalesce(
        *[when(path.contains(keyword), target) for keyword, target in rules.items()]
    )


class StorageReadError(Exception):
    """A file system read failed. The file itself may be valid, so the task fails and Spark retries it."""


class _StorageReader(io.RawIOBase):
    """A reader that distinguishes I/O failures from corrupt content, for which decompressors also raise `OSError`."""

    def __init__(self, location: str):
        file_system, path = locate_in_task(location)
        self._location = location
        self._file = file_system.open_input_file(path)
        self.readable, self.seekable = self._file.readable, self._file.seekable
        self.seek, self.close = self._file.seek, self._file.close

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageReadError(
                f"could not read {self._location}: {error}"
            ) from error


def _open(files: pa.RecordBatch, row: int) -> IO[bytes]:
    if "content" in files.column_names:
        return io.BufferedReader(
            pa.BufferReader(files["content"][row].as_buffer() or b"")
        )
    location = files["source" if "source" in files.column_names else "path"][
        row
    ].as_py()
    return io.BufferedReader(_StorageReader(location), CHUNK_BYTES)


def flat_map_files(
    files: DataFrame,
    read: Callable[..., Iterable[tuple]],
    schema: str,
    *arg_columns: str,
) -> DataFrame:
    """Flat-map each file to the rows that `read` yields, given the file's stream and the values of `arg_columns`.

    The file's other columns are passed through.
    """
    passthrough_fields = [
        field for field in files.schema if field.name not in ("content", *arg_columns)
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    row_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(row_schema).types
    output_names = [*passthrough_names, *row_schema.names]

    def build_batch(
        passthrough: pa.RecordBatch, file_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), arrow_types)
        ]
        return pa.record_batch(
            [*passthrough.take(file_indices).columns, *columns], output_names
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(passthrough_names)
            file_indices = []
            rows = []
            buffered_bytes = 0
            for file_index in range(len(batch)):
                with _open(batch, file_index) as stream:
                    for row in read(
                        stream,
                        *[batch[name][file_index].as_py() for name in arg_columns],
                    ):
                        file_indices.append(file_index)
                        rows.append(row)
                        buffered_bytes += sum(
                            len(cell) if isinstance(cell, (str, bytes)) else _CELL_BYTES
                            for cell in row
                        )
                        if buffered_bytes >= BATCH_BYTES:
                            yield build_batch(passthrough, file_indices, rows)
                            file_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(passthrough, file_indices, rows)

    partitioned_files = (
        spread(files, "file_id") if "content" in files.columns else files
    )
    return partitioned_files.mapInArrow(
        read_partition, StructType([*passthrough_fields, *row_schema.fields])
    )
